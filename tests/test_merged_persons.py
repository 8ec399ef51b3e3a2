import os
from collections import Counter, defaultdict

from mdflow.catalog import SCHEMAS, read_table
from mdflow.jobs import ops, person, registry
from mdflow.plans.matching import open_pairs
from mdflow.plans.merges import current_ids
from mdflow.plans.person import DIM_COLUMNS, MASTER_ID_COLUMNS


def low(values):
    """A sort key in which NULL is least."""
    return [(v is not None, v if v is not None else "") for v in values]


def test_one_record_for_each_person_after_all_merges(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    current = {r.id: r.current for r in current_ids(spark.read.parquet(f"{tables}/merge_log.parquet")).collect()}
    people = defaultdict(list)
    for r in person.dim_person(spark, tables).collect():
        if r.ent_id is not None:
            people[current.get(r.ent_id, r.ent_id)].append(r)
    rest = [c for c in DIM_COLUMNS if c not in ("ent_id", *MASTER_ID_COLUMNS)]
    want = {}
    for ent, rows in people.items():
        best = max(rows, key=lambda r: (r.ent_id == ent, low(r[c] for c in rest)))
        ids = {c: max((r[c] for r in rows if r[c] is not None), default=None) for c in MASTER_ID_COLUMNS}
        want[ent] = (*[ent if c == "ent_id" else ids[c] if c in ids else best[c] for c in DIM_COLUMNS], len({r.ent_id for r in rows}))
    got = person.consolidate_persons(spark, tables).collect()
    assert {r.ent_id: tuple(r) for r in got} == want and len(got) == len(want)
    assert any(len({r.ent_id for r in rows}) > 1 for rows in people.values())


def test_encounters_have_the_record_of_their_admission(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    history = defaultdict(list)
    for v in registry.registry_history(spark, tables).collect():
        history[v.mrn].append(v)
    columns = ["last_name", "first_name", "address1", "address2", "city", "state", "zip", "phone", "valid_from"]
    want = Counter()
    for f in read_table(spark, tables, "encounter_facts").collect():
        local = f.mrn[1:] if f.mrn and f.filename.startswith("adt_b_") else f.mrn
        fits = [v for v in history.get(local, []) if v.valid_from <= f.admit_dt and (v.valid_to is None or v.valid_to > f.admit_dt)]
        assert len(fits) <= 1
        want[(f.source_system_cd, f.enc_num, f.mrn, f.admit_dt, f.filename, *[fits[0][c] if fits else None for c in columns])] += 1
    got = Counter(map(tuple, registry.encounters_at_admission(spark, tables).collect()))
    assert got == want and any(r[-1] for r in got)


def test_work_list_has_unsettled_pairs_in_connected_groups(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    reviews = spark.read.schema(SCHEMAS["match_reviews"]).parquet(f"{tables}/match_reviews.parquet").collect()
    pair = lambda a, b: (min(a, b), max(a, b)) if a and b and a != b else None
    scores = {(r.ent_id_a, r.ent_id_b): r.score for r in ops.duplicate_scores(spark, tables).collect() if r.ent_id_a and r.ent_id_b}
    waiting = Counter(pair(r.ent_id, r.match_ent_id) for r in reviews if r.verified == 0)
    different = {pair(r.ent_id, r.match_ent_id) for r in reviews if r.verified == 2}
    clusters = {r.ent_id: r.cluster_id for r in ops.cluster_verified_matches(spark, tables).collect()}
    current = {r.id: r.current for r in current_ids(spark.read.parquet(f"{tables}/merge_log.parquet")).collect()}
    same = lambda known, p: known.get(p[0], p[0]) == known.get(p[1], p[1])
    left = {p for p in {*scores, *waiting} - {None} - different if not same(clusters, p) and not same(current, p)}
    group = {i: i for p in left for i in p}
    changed = True
    while changed:
        changed = False
        for a, b in left:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    got = ops.review_worklist(spark, tables).collect()
    assert {tuple(r) for r in got} == {(*p, scores.get(p), waiting[p], group[p[0]]) for p in left} and len(got) == len(left)


def test_settled_pairs_are_left_out_and_connect_nothing(spark):
    scores = spark.createDataFrame([(a, b, 9) for a, b in ("AB", "BC", "CD", "EF", "GH", "HI")], "ent_id_a string, ent_id_b string, score int")
    reviews = spark.createDataFrame([("C", "B", 2), ("E", "X", 1), ("X", "F", 1), ("J", "I", 0), ("I", "J", 0), ("I", "", 0), ("K", None, 0), ("K", "K", 0)],
                                    "ent_id string, match_ent_id string, verified int")
    merges = spark.createDataFrame([("Z", "G", None), ("Z", "H", None)], "surviving_ent_id string, retired_ent_id string, merged_ts timestamp_ntz")
    got = {tuple(r) for r in open_pairs(scores, reviews, merges).collect()}
    assert got == {("A", "B", 9, 0, "A"), ("C", "D", 9, 0, "C"), ("H", "I", 9, 0, "H"), ("I", "J", None, 2, "H")}
