"""Operational jobs: parameters, session audit, surrogate keys, logs and matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.catalog import SCHEMAS, read_table, table_path, work_path
from mdflow.jobs.person import _dim
from mdflow.operators.projection import filter_trailing_days
from mdflow.operators.relational import assign_surrogate_keys as number_rows
from mdflow.operators.sessions import session_audit as pair_sessions
from mdflow.plans import matching as M
from mdflow.sinks.tables import load_full_refresh, merge_upsert, read_current, write_version

PARAM_SCHEMA = SCHEMAS["param_changes"]
PARAM_KEYS = ["app_schema", "parameter"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Net effect of a batch of parameter changes, one row per (schema, upper(parameter)).

    Changes apply in ascending ``chg_date``; among equal dates the greater
    value, then the greater description, applies later (NULLs first). The
    last change sets value and date; the description is the last non-NULL
    one. Both are ``max`` aggregates over a struct ordered that way, so the
    merge aggregates partially and needs no sort of the change log.
    """
    keyed = changes.withColumn("parameter", F.upper("parameter"))
    order = F.struct("chg_date", "value", "description")
    return keyed.groupBy(*PARAM_KEYS).agg(
        F.max(order).alias("_last"),
        F.max(F.when(F.col("description").isNotNull(), order)).alias("_desc")).select(
        *PARAM_KEYS, F.col("_last.value").alias("value"), F.col("_last.chg_date").alias("chg_date"),
        F.col("_desc.description").alias("description"))


def merge_param_changes(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert parameter change requests into the parameter table, as a new table version."""
    target_dir = table_dir or work_path(spark, "parameters")
    current = read_current(spark, target_dir, PARAM_SCHEMA)
    changes = latest_changes(read_table(spark, tables_dir, "param_changes"))
    merged = merge_upsert(current, changes.select(*PARAM_SCHEMA.fieldNames()), PARAM_KEYS, ["description"])
    write_version(spark, merged, target_dir)
    return read_current(spark, target_dir, PARAM_SCHEMA)


def param_lookup_default(spark: SparkSession, tables_dir: str, scope: str = "APP000_03",
                         name: str = "log_level", default: str = "1") -> DataFrame:
    """Every session event with a parameter's current value, or the default when missing or NULL."""
    params = merge_param_changes(spark, tables_dir)
    # Keys are unique in the parameter table, so the lookup side has at most one row.
    one = params.filter((F.col("app_schema") == scope) & (F.col("parameter") == name.upper())).select(
        F.col("app_schema").alias("_scope"), F.col("parameter").alias("_name"), "value")
    events = read_table(spark, tables_dir, "session_events").select(
        "event_id", F.lit(scope).alias("_scope"), F.lit(name.upper()).alias("_name"))
    j = events.join(F.broadcast(one), ["_scope", "_name"], "left")
    return j.select("event_id", F.coalesce("value", F.lit(default)).alias("value"))


def session_audit(spark: SparkSession, tables_dir: str, excluded: tuple[str, ...] = ("SYS", "SYSTEM", "DBSNMP"),
                  table_dir: str | None = None) -> DataFrame:
    """Logons paired with the logoffs that closed them, written to the sessions table."""
    sessions = pair_sessions(read_table(spark, tables_dir, "session_events"), excluded)
    target = table_dir or work_path(spark, "sessions")
    write_version(spark, sessions, target)
    return read_current(spark, target, sessions.schema)


def recent_sessions(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2024, 12, 31),
                    days: float = 30.0) -> DataFrame:
    """Session events at or after ``as_of`` minus ``days`` (no upper bound)."""
    events = read_table(spark, tables_dir, "session_events")
    return filter_trailing_days(events, "event_ts", days, as_of).select(
        "event_id", "event_kind", "session_id", "db_user", "event_ts")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Every parameter change with a unique key, increasing with its change date."""
    changes = read_table(spark, tables_dir, "param_changes")
    return number_rows(changes, ["chg_date"], start)


def _match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person dimension's matching columns with row ids; only these are stored."""
    fields = dict.fromkeys(["ent_id", *(p for parts in M.TIERS for p in parts), *M.SCORE_WEIGHTS])
    return M.with_row_ids(_dim(spark, tables_dir).select(*fields))


def duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records sharing a tier's match key, each in its lowest tier."""
    return M.duplicate_candidates(_match_rows(spark, tables_dir))


def duplicate_scores(spark: SparkSession, tables_dir: str, block_rows: int = 5000) -> DataFrame:
    """Weighted agreement score of every pair of people sharing a tier key."""
    return M.duplicate_scores(_match_rows(spark, tables_dir), block_rows=block_rows)


def cluster_verified_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of enterprise ids linked by reviewer-confirmed matches."""
    return M.verified_clusters(read_table(spark, tables_dir, "match_reviews"))


def learn_match_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-agreement weights estimated from reviewer verdicts on past pairs."""
    return M.learn_match_weights(read_table(spark, tables_dir, "match_reviews"), _dim(spark, tables_dir))


def review_worklist(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Work list for reviewers: unsettled pairs of possible duplicates, written as a table; connected pairs share a group."""
    reviews, merges = read_table(spark, tables_dir, "match_reviews"), spark.read.parquet(table_path(tables_dir, "merge_log"))
    return load_full_refresh(spark, M.open_pairs(duplicate_scores(spark, tables_dir), reviews, merges), table_dir or work_path(spark, "review_worklist"))
