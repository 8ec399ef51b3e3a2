"""Registry snapshots and encounter facts: change capture, orphans and reconciliation.

Snapshot history is keyed by load time. The two newest load times are a
small summary fetched first, so every later read filters on literals and a
partitioned history prunes to just those loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdflow.catalog import PERSON_COLUMNS
from mdflow.operators.projection import project_conform
from mdflow.operators.relational import either_key_join, skew_join, union_all

COMPARED_COLUMNS = [name for name, _ in PERSON_COLUMNS]
CDC_COLUMNS = ["mrn", *COMPARED_COLUMNS]


def newest_loads(history: DataFrame, load_col: str = "load_dt", k: int = 2) -> list:
    """The ``k`` greatest distinct load times, newest first (a small summary)."""
    rows = history.select(load_col).distinct().orderBy(F.col(load_col).desc()).limit(k).collect()
    return [r[0] for r in rows]


def top2_snapshots(history: DataFrame, load_col: str = "load_dt") -> DataFrame:
    """One row: the newest and second-newest distinct load times (NULL when absent)."""
    top = history.select(load_col).filter(F.col(load_col).isNotNull()).distinct() \
        .orderBy(F.col(load_col).desc()).limit(2)
    return top.agg(F.max(load_col).alias("load_dt1"),
                   F.when(F.count(F.lit(1)) == 2, F.min(load_col)).alias("load_dt2"))


def load_rows(history: DataFrame, load_dt, load_col: str = "load_dt") -> DataFrame:
    if load_dt is None:
        return history.filter(F.lit(False))
    return history.filter(F.col(load_col) == F.lit(load_dt))


def latest_snapshot(history: DataFrame, load_col: str = "load_dt") -> DataFrame:
    """All rows of the newest load, repeats and NULL keys kept."""
    loads = newest_loads(history, load_col, 1)
    return load_rows(history, loads[0] if loads else None, load_col)


def snapshot_cdc(history: DataFrame, key: str = "mrn", compare: list[str] | None = None,
                 load_col: str = "load_dt") -> DataFrame:
    """Inserts (``I``) and updates (``U``) of the newest load against the one before.

    ``I``: a non-NULL key of the newest load absent from the previous load.
    ``U``: for each pair of a newest and a previous row with the same non-NULL
    key, the newest row when any compared column differs (NULL-safe). Deletes
    are not reported; with a single load every keyed row is an insert.
    """
    compare = compare or COMPARED_COLUMNS
    loads = newest_loads(history, load_col, 2)
    new = load_rows(history, loads[0] if loads else None, load_col).filter(F.col(key).isNotNull())
    new = new.select(key, *compare)
    if len(loads) < 2:
        return new.withColumn("chg_type", F.lit("I"))
    prev = load_rows(history, loads[1], load_col).filter(F.col(key).isNotNull()).select(key, *compare)
    inserts = new.join(prev.select(key), key, "left_anti").withColumn("chg_type", F.lit("I"))
    p = prev.select(*[F.col(c).alias(f"_p_{c}") for c in [key, *compare]])
    pairs = new.join(p, new[key] == p[f"_p_{key}"], "inner")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in compare])
    updates = pairs.filter(~same).select(key, *compare).withColumn("chg_type", F.lit("U"))
    return inserts.unionByName(updates)


def orphan_encounters(facts: DataFrame, snapshot: DataFrame, strip_prefix: bool = False,
                      hot_rows: int = 1_000_000) -> DataFrame:
    """Facts whose local id (optionally without its first character) matches no snapshot id."""
    key = F.substring(F.col("mrn"), 2, 1 << 30) if strip_prefix else F.col("mrn")
    keys = snapshot.select(F.col("mrn").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    tagged = facts.withColumn("_k", key)
    return skew_join(tagged, keys, ["_k"], "left_anti", hot_rows).drop("_k")


def either_key_matches(facts: DataFrame, snapshot: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Fact-to-registry pairs matching on local id, or on SSN when both are present."""
    f = facts.select("enc_num", F.col("mrn").alias("fact_mrn"), F.col("ssn").alias("fact_ssn"))
    m = snapshot.select(F.col("mrn").alias("master_mrn"), F.col("ssn").alias("master_ssn"))
    j = either_key_join(f, m, ("fact_mrn", "master_mrn"), ("fact_ssn", "master_ssn"), hot_rows)
    mrn_eq = F.coalesce(F.col("fact_mrn") == F.col("master_mrn"), F.lit(False))
    ssn_eq = F.coalesce(F.col("fact_ssn") == F.col("master_ssn"), F.lit(False))
    matched = (F.when(mrn_eq & ssn_eq, "BOTH").when(mrn_eq, "LOCAL").when(ssn_eq, "SSN"))
    return j.select("enc_num", "fact_mrn", "fact_ssn", "master_mrn", "master_ssn",
                    matched.alias("matched_by"))


# Target layout of conformed encounters; attending_id has no source column.
ENCOUNTER_TARGET = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("enterprise_id", T.StringType()),
    T.StructField("local_id", T.StringType()), T.StructField("enc_num", T.StringType()),
    T.StructField("admit_ts", T.TimestampNTZType()), T.StructField("attending_id", T.StringType()),
    T.StructField("loaded_dt", T.TimestampNTZType()), T.StructField("loaded_by", T.StringType())])

REPORT_COLUMNS = ["source_system_cd", "filename", "enc_num", "fact_ent_id", "fact_mrn",
                  "master_ent_id", "master_local_id", "issue"]


def _anti_route(facts: DataFrame, master_keys: DataFrame, key_col: str, hot_rows: int) -> DataFrame:
    keys = master_keys.select(F.col(key_col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    # Project first: the salt hashes every column of the join's left side.
    f = facts.select("source_system_cd", "filename", "enc_num", F.col("ent_id").alias("fact_ent_id"),
                     F.col("mrn").alias("fact_mrn"), F.col("mrn").alias("_k"))
    orphans = skew_join(f, keys, ["_k"], "left_anti", hot_rows)
    return orphans.select("source_system_cd", "filename", "enc_num", "fact_ent_id", "fact_mrn",
                          F.lit(None).cast("string").alias("master_ent_id"),
                          F.lit(None).cast("string").alias("master_local_id"),
                          F.lit("LOCAL_MISSING").alias("issue"))


def _either_route(facts: DataFrame, dim: DataFrame, fact_local: Column, hot_rows: int) -> DataFrame:
    f = facts.select("source_system_cd", "filename", "enc_num", F.col("ent_id").alias("fact_ent_id"),
                     F.col("mrn").alias("fact_mrn"), fact_local.alias("_fact_local"))
    m = dim.select(F.col("ent_id").alias("master_ent_id"), F.col("legacy_id_1").alias("master_local_id"))
    j = either_key_join(f, m, ("_fact_local", "master_local_id"), ("fact_ent_id", "master_ent_id"), hot_rows)
    issue = (F.when(F.col("master_ent_id").isNull() & F.col("master_local_id").isNull(), "NEITHER")
             .when(F.coalesce((F.col("master_ent_id") != F.col("fact_ent_id"))
                              & F.col("master_local_id").isNotNull(), F.lit(False)), "ENTERPRISE_MISMATCH")
             .when(F.coalesce(F.col("master_local_id") != F.col("_fact_local"), F.lit(False)),
                   "LOCAL_MISMATCH"))
    return j.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(*REPORT_COLUMNS)


def reconcile_encounters(facts: DataFrame, snapshot: DataFrame, dim: DataFrame,
                         hot_rows: int = 1_000_000) -> DataFrame:
    """Facts whose master ids are absent from, or conflict with, the person master.

    Routes by source and file name: SRC1 facts must find their local id in the
    newest registry load, SRC2 facts in the dimension's first legacy id
    (``LOCAL_MISSING`` otherwise). SRC3 and SRC4 ``adt_a_``/``adt_c_`` files,
    and SRC4 ``adt_b_`` files with the first character of the local id
    dropped, are matched to the dimension on local id or enterprise id, and
    each joined pair is classified: no master ids (no match) ``NEITHER``,
    differing enterprise ids ``ENTERPRISE_MISMATCH``, differing local ids
    ``LOCAL_MISMATCH``. Other facts are not routed.
    """
    src = F.col("source_system_cd")
    name = F.col("filename")
    stripped = (src == "SRC4") & name.startswith("adt_b_")
    either = (src == "SRC3") | ((src == "SRC4") & (name.startswith("adt_a_") | name.startswith("adt_c_"))) | stripped
    # Both either-key routes share one join; adt_b files compare the local id without its prefix.
    routed = facts.filter(either).withColumn(
        "_local", F.when(stripped, F.substring(F.col("mrn"), 2, 1 << 30)).otherwise(F.col("mrn")))
    return union_all([
        _anti_route(facts.filter(src == "SRC1"), snapshot, "mrn", hot_rows),
        _anti_route(facts.filter(src == "SRC2"), dim, "legacy_id_1", hot_rows),
        _either_route(routed, dim, F.col("_local"), hot_rows),
    ])


def conform_encounters(facts: DataFrame, loaded_by: str, as_of) -> DataFrame:
    """Facts in the target layout with source, load time and loader stamps."""
    staged = facts.withColumn("source", F.upper(F.trim(F.col("source_system_cd"))))
    return project_conform(staged, ENCOUNTER_TARGET,
                           renames={"ent_id": "enterprise_id", "mrn": "local_id", "admit_dt": "admit_ts"},
                           constants={"loaded_dt": as_of, "loaded_by": loaded_by})



def record_history(snapshots: DataFrame, load_col: str = "load_dt", key: str = "mrn") -> DataFrame:
    """One row per key and version: a longest run of consecutive loads with the same record.

    ``valid_to`` is the first load after the run, NULL if the run reaches the
    newest one. Of several rows of a key in one load the latest update counts,
    of equals the greatest values in column order. Rows without a key are left out.
    """
    fields = [c for c in snapshots.columns if c not in (load_col, key)]
    kept = snapshots.filter(F.col(key) != "").groupBy(load_col, key).agg(
        F.max(F.struct(F.col("last_update_dt").alias("_latest"), *fields)).alias("_r"))
    in_order = Window.orderBy(load_col)  # one row per load
    loads = snapshots.select(load_col).dropna().distinct().select(
        load_col, F.row_number().over(in_order).alias("_n"), F.lead(load_col).over(in_order).alias("_next"))
    by_key = Window.partitionBy(key).orderBy("_n")
    same = (F.lag("_n").over(by_key) == F.col("_n") - 1) & F.lag("_r").over(by_key).eqNullSafe(F.col("_r"))
    versions = kept.join(loads, load_col).withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_version", F.sum("_new").over(by_key))
    runs = versions.groupBy(key, "_version").agg(
        F.first("_r").alias("_r"), F.min(load_col).alias("valid_from"), F.max(F.struct("_n", "_next")).alias("_end"))
    return runs.select(key, *[F.col(f"_r.{c}").alias(c) for c in fields], "valid_from", F.col("_end._next").alias("valid_to"))


def records_at(facts: DataFrame, history: DataFrame, at: str = "admit_dt", key: str = "_local_id", hot_rows: int = 1_000_000) -> DataFrame:
    """``facts`` with ``_record``, the version of :func:`record_history` that was valid at the time ``at``; NULL if there was none.

    ``history`` has mrn, valid_from, valid_to and the columns wanted. A key has no more versions than there were loads, so
    they travel as one list, and the join only has to match keys.
    """
    versions = history.groupBy(F.col("mrn").alias(key)).agg(F.collect_list(F.struct(*[c for c in history.columns if c != "mrn"])).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= F.col(at)) & F.coalesce(v["valid_to"] > F.col(at), F.lit(True)))
    return skew_join(facts, versions, [key], "left", hot_rows).withColumn("_record", F.get(valid, F.lit(0))).drop("_versions", key)
