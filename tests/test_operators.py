"""Relational operators on small hand-built rows, including hot keys, NULL keys and repeats."""

import datetime as dt
import itertools
from collections import Counter

from pyspark.sql import functions as F

from mdflow.operators import junk, relational as rel, sessions
from mdflow.operators.graph import connected_components
from mdflow.plans import matching
from mdflow.plans.merges import current_ids
from mdflow.sinks.tables import merge_upsert


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_skew_join_equals_plain_join_for_every_join_type(spark):
    left = spark.createDataFrame(
        [(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(900, None), (901, "absent")],
        "id long, k string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k0", 3), ("k3", 4), (None, 5)], "k string, v long")
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = rel.skew_join(left, right, ["k"], how, hot_rows=50, salts=8)
        assert rows(salted) == rows(left.join(right, ["k"], how)), how


def test_hot_keys_ignores_null_keys(spark):
    df = spark.createDataFrame([(None,)] * 10 + [("a",)] * 10 + [("b",)], "k string")
    assert [r.k for r in rel.hot_keys(df, ["k"], 5).collect()] == ["a"]


def test_sampled_hot_keys_find_a_large_key_and_the_join_stays_exact(spark):
    # One key holds two thirds of 300,000 rows; every other key is unique.
    left = spark.range(300_000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
        F.col("id"))
    assert [r.k for r in rel.hot_keys(left, ["k"], 20_000).collect()] == ["hot"]
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), ("absent", 4)], "k string, v long")
    for how in ("inner", "left_anti"):
        salted = rel.skew_join(left, right, ["k"], how, hot_rows=20_000, salts=8)
        plain = left.join(right, ["k"], how)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_keep_first_orders_with_nulls_last(spark):
    df = spark.createDataFrame([(1, None, 1), (1, "b", 1), (1, "a", 0), (2, None, 1)], "k long, v string, act int")
    got = rel.keep_first(df, ["k"], [F.col("act") != 1, F.col("v").isNull(), F.col("v")])
    assert rows(got) == Counter({(1, "b", 1): 1, (2, None, 1): 1})


def test_balanced_buckets_small_case(spark):
    df = spark.createDataFrame([(i, 10) for i in range(1, 5)], "id long, w long")
    got = rel.balanced_buckets(df, "id", F.col("w"), 2).orderBy("id").collect()
    assert [r.bucket for r in got] == [0, 0, 1, 1]
    bounds = rel.bucket_bounds(rel.balanced_buckets(df, "id", F.col("w"), 3), "id", "weight").collect()
    covered = sorted(itertools.chain.from_iterable(range(b.first_key, b.last_key + 1) for b in bounds))
    assert covered == [1, 2, 3, 4]


def test_surrogate_keys_are_dense_and_follow_order(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(days=i % 5), i) for i in range(40)], "t timestamp_ntz, x long")
    got = rel.assign_surrogate_keys(df, ["t"], 100).collect()
    assert sorted(r.sk for r in got) == list(range(100, 140))
    by_key = sorted(got, key=lambda r: r.sk)
    assert all(a.t <= b.t for a, b in zip(by_key, by_key[1:]))


def test_union_priority_keeps_lowest_tier(spark):
    t1 = spark.createDataFrame([(1, 1, "a")], "rid long, tier int, key string")
    t2 = spark.createDataFrame([(1, 2, "b"), (2, 2, "c")], "rid long, tier int, key string")
    assert rows(rel.union_priority([t1, t2], "rid")) == Counter({(1, 1, "a"): 1, (2, 2, "c"): 1})


def ts(h):
    return dt.datetime(2024, 1, 1, h)


def test_session_pairing_small_case(spark):
    ev = spark.createDataFrame([
        (1, "LOGON", 7, "U", "o", ts(1)), (2, "LOGON", 7, "U", "o", ts(2)),
        (3, "LOGOFF", 7, "U", "o", ts(3)), (4, "LOGOFF", 7, "U", "o", ts(4)),
        (5, "LOGOFF", 8, "U", None, ts(1)), (6, "LOGON", 8, "U", None, ts(2)),
        (6, "LOGON", 8, "U", None, ts(2)), (7, "LOGON", 9, "SYS", "o", ts(1))],
        "event_id long, event_kind string, session_id long, db_user string, os_user string, event_ts timestamp_ntz")
    for c in ("host", "ip_address", "terminal", "module"):
        ev = ev.withColumn(c, F.lit(None).cast("string"))
    out = {r.event_id: r.logoff_ts for r in sessions.session_audit(ev).collect()}
    assert out == {1: None, 2: ts(4), 6: None}


def test_merge_upsert_keeps_description_when_change_has_none(spark):
    target = spark.createDataFrame([("S", "P", "1", "d"), ("S", "Q", "2", "e")], "a string, p string, v string, d string")
    changes = spark.createDataFrame([("S", "P", None, None), ("S", "R", "3", None)], "a string, p string, v string, d string")
    got = rows(merge_upsert(target, changes, ["a", "p"], ["d"]))
    assert got == Counter({("S", "P", None, "d"): 1, ("S", "Q", "2", "e"): 1, ("S", "R", "3", None): 1})


def test_junk_rule_sets_differ_on_spanning_words_and_null_last_name(spark):
    df = spark.createDataFrame([
        ("Testa", "Ann", None, "R1"), (None, "Ann", None, "R2"), ("Smith", "Jo3", None, "R3"),
        ("Blood", "Bank", None, "R4"), ("Lee", "Kim", None, None), ("TEST", "Kim", None, "R5")],
        "last_name string, first_name string, middle_name string, legacy_id_1 string")
    df = df.withColumn("legacy_id_2", F.lit(None).cast("string")).withColumn("secondary_id", F.lit(None).cast("string"))
    exact = [r.k for r in df.select(junk.junk_flags("exact")["kept"].alias("k")).collect()]
    sub = [r.k for r in df.select(junk.junk_flags("substring")["kept"].alias("k")).collect()]
    assert exact == [True, False, False, True, False, False]
    assert sub == [False, True, False, False, False, False]


def test_connected_components_follow_chains(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("d", "a"), ("x", "y"), ("y", "x"), ("b", "c")],
                                  "s string, t string")
    got = {r.vertex: r.component for r in connected_components(edges, "s", "t").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_connected_components_with_salted_hub_match_union_find(spark):
    # A hub vertex with many edges, a long chain, a self loop and NULL ends.
    pairs = [(0, i) for i in range(1, 60)] + [(100 + i, 101 + i) for i in range(30)] + [(200, 200)]
    pairs += [(None, 5), (7, None), (140, 130), (59, 61)]
    edges = spark.createDataFrame(pairs, "s long, t long")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v) for v in parent}
    got = {r.vertex: r.component for r in connected_components(edges, "s", "t", hot_rows=5).collect()}
    assert got == want


def test_connected_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "s long, t long")
    assert {r.component for r in connected_components(edges, "s", "t").collect()} == {0}


def test_block_pairs_split_hot_blocks_exactly(spark):
    people = [(i, f"E{i:03d}", "SMITH" if i < 40 else f"N{i}", dt.date(1990, 1, 1), "F", None, None, None)
              for i in range(60)] + [(100, "E005", "SMITH", dt.date(1990, 1, 1), "F", None, None, None)]
    df = spark.createDataFrame(people, "rid long, ent_id string, last_name string, birth_date date, sex string, "
                                       "first_name string, middle_name string, ssn string")
    fields = ["last_name", "first_name", "middle_name", "sex", "birth_date", "ssn"]
    parts = ("last_name", "birth_date", "sex")

    def pairs(block_rows):
        out = matching.block_pairs(df, parts, fields, block_rows).select("l.rid", "r.rid")
        return Counter(tuple(r) for r in out.collect())

    split, whole = pairs(7), pairs(10_000)
    assert split == whole
    smiths = [p for p in people if p[2] == "SMITH"]
    expected = sum(1 for a, b in itertools.permutations(smiths, 2) if a[1] < b[1])
    assert sum(whole.values()) == expected


def test_generators(spark):
    from mdflow.operators import generators as gen
    assert [r.n for r in gen.generate_rows(spark, 3).collect()] == [1, 2, 3]
    assert gen.generate_rows(spark, 0).count() == 0
    assert [r.value for r in gen.generate_strings(spark, 2, "ab").collect()] == ["aa", "ab", "ba", "bb"]
    got = gen.generate_strings(spark, 2, partitions=4)
    assert got.count() == 39 ** 2 and got.distinct().count() == 39 ** 2
    df = spark.createDataFrame([(3,), (0,), (-1,)], "n int")
    assert [r[0] for r in df.select(gen.sequence_per_row(F.col("n"))).collect()] == [[1, 2, 3], [], []]


def test_project_conform_and_optional_filters(spark):
    from pyspark.sql import types as T
    from mdflow.operators.projection import filter_optional_params, project_conform
    df = spark.createDataFrame([("a", "X"), ("b", None)], "src string, kind string")
    target = T.StructType([T.StructField("dst", T.StringType()), T.StructField("absent", T.LongType()),
                           T.StructField("stamp", T.StringType())])
    out = project_conform(df, target, {"src": "dst"}, {"stamp": "me"}).collect()
    assert [tuple(r) for r in out] == [("a", None, "me"), ("b", None, "me")]
    assert filter_optional_params(df, kind="x").count() == 1
    assert filter_optional_params(df, strict=False, kind="x").count() == 2
    assert filter_optional_params(df, kind=None).count() == 2


def test_first_present_takes_the_first_non_null_in_order(spark):
    from mdflow.operators.projection import first_present
    df = spark.createDataFrame([("a", "b", "c"), (None, "b", "c"), (None, None, "c"), (None, None, None),
                                ("", None, "c")], "x string, y string, z string")
    got = [r[0] for r in df.select(first_present("x", F.col("y"), "z")).collect()]
    assert got == ["a", "b", "c", None, ""]


def test_daily_transfer_rows_take_time_from_minute_folders(spark):
    from mdflow.plans.transfers import sent_file_rows
    # Made-up landed files in minute-named folders.
    rows = [(1, "/in/202401021530", "a.txt", dt.datetime(2024, 1, 3), bytearray(b"x\ny\n")),
            (2, "/in/202401030001", "b.txt", dt.datetime(2024, 1, 3), bytearray(b"z")),
            (3, "/in/calc", "c.txt", dt.datetime(2024, 1, 2), bytearray(b""))]
    df = spark.createDataFrame(rows, "file_id long, directory string, file_name string, modified_ts timestamp_ntz, "
                                     "content binary")
    got = [tuple(r) for r in sent_file_rows(df, dt.date(2024, 1, 2)).collect()]
    assert got == [(1, "/in/202401021530", "a.txt", 4, 2, dt.datetime(2024, 1, 2, 15, 30))]


def test_master_variants(spark):
    from mdflow.plans import person as P
    cols = ("objid long, ent_id string, id_value string, id_type string, authority_id long, last_name string, "
            "first_name string, middle_name string, sex string, birth_date date, street string, "
            "other_designation string, city string, state string, zip string")
    d = dt.date(1980, 1, 1)
    stage = spark.createDataFrame([
        (1, "E1", "S1", "SS", 100, "Ray", "Ann", None, "F", d, "1 A St", None, "X", "AA", None),
        (1, "E1", "L1", "MR", 201, "Ray", "Ann", None, "F", d, "1 A St", None, "X", "AA", None),
        (1, "E1", "P2", "MR", 302, "Ray", "Ann", None, "F", d, "1 A St", None, "X", "AA", None),
        (1, "E1", "P3", "MR", 303, "Ray", "Ann", None, "F", d, "1 A St", None, "X", "AA", None),
        (1, "E1", "L1", "MR", 201, "Ray", "Ann", None, "F", d, "2 B St", None, "Y", "AA", None),
        (2, "E2", "L9", "MR", 201, "Blood", "Bank", None, "M", d, None, None, None, None, None)], cols)
    split = {r.street: r for r in P.person_master_variant(stage, "split").collect() if r.ent_id == "E1"}
    assert split["1 A St"].secondary_id_1 is None and split["1 A St"].secondary_id_2 == "P2"
    assert split["1 A St"].secondary_id_3 == "P3" and "target_id" not in P.person_master_variant(stage, "split").columns
    inactive = P.person_master_variant(stage, "inactive").collect()
    assert [(r.ent_id, r.street) for r in inactive if r.ent_id == "E1"] == [("E1", "1 A St")]
    build = P.person_master_variant(stage, "build").collect()
    assert {r.ent_id for r in build} == {"E1"}
    contacts = spark.createDataFrame([], "record_num long, ent_id string, " + ", ".join(
        f"{c} string" for c in P.CONTACT_COLUMNS))
    dim = P.dim_person(P.person_master_variant(stage, "split"), contacts).collect()
    assert {r.secondary_id for r in dim if r.ent_id == "E1"} == {"P2", None}


def test_either_key_join_with_hot_keys_matches_brute_force(spark):
    # Facts: a hot local id, a hot enterprise id, NULL keys, repeats, and rows matching on both keys.
    facts = ([(f"f{i}", "L1", f"E{i % 4}") for i in range(40)] + [(f"g{i}", None, "E9") for i in range(30)]
             + [("h1", "L2", "E2"), ("h1", "L2", "E2"), ("h2", None, None), ("h3", "L7", "E7"), ("h4", "L3", None)])
    masters = [("L1", "E0"), ("L2", "E2"), ("L2", "E5"), (None, "E9"), ("L3", "E3"), ("L4", None)]
    f = spark.createDataFrame(facts, "fid string, fl string, fe string")
    m = spark.createDataFrame(masters, "ml string, me string")
    got = Counter(tuple(r) for r in rel.either_key_join(f, m, ("fl", "ml"), ("fe", "me"), hot_rows=10)
                  .select("fid", "fl", "fe", "ml", "me").collect())
    want = Counter()
    for fid, fl, fe in facts:
        hits = [(ml, me) for ml, me in masters
                if (fl is not None and fl == ml) or (fe is not None and fe == me)]
        for ml, me in hits or [(None, None)]:
            want[(fid, fl, fe, ml, me)] += 1
    assert got == want


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    chain = [(f"E{i:03d}", f"E{i + 1:03d}") for i in range(60)]
    merges = spark.createDataFrame([(a, b, None) for a, b in chain], "retired_ent_id string, surviving_ent_id string, merged_ts timestamp_ntz")
    current, groups = current_ids(merges), connected_components(spark.createDataFrame(chain, "src string, dst string"))
    assert {r.current for r in current.collect()} == {"E060"} and {r.component for r in groups.collect()} == {"E000"}
    for df in (current, groups):
        assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 80
