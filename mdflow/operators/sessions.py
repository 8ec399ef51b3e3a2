"""Pairing logon and logoff events into session rows.

A logoff closes the logon rows of its (session, database user, OS user) key
that have the latest logon time not after the logoff; several logons tied at
that time all close, a later logoff overwrites an earlier one, and a logoff
with no earlier logon does nothing. This is an as-of join, expressed as two
windows: the first finds the logon that each event belongs to, the second the
last logoff of each logon. Keys include the session id, so no single key dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SYSTEM_USERS = ("SYS", "SYSTEM", "DBSNMP")
SESSION_KEYS = ["session_id", "db_user", "os_user"]
SESSION_COLUMNS = ["event_id", "session_id", "db_user", "os_user", "logon_ts", "logoff_ts",
                   "host", "ip_address", "terminal", "module"]


def clean_events(events: DataFrame, excluded: tuple[str, ...] | list[str] = SYSTEM_USERS) -> DataFrame:
    """Drop excluded users and redelivered copies (rows equal in ``event_id`` are copies)."""
    kept = events.filter(~F.col("db_user").isin(list(excluded))) if excluded else events
    return kept.dropDuplicates(["event_id"])


def pair_sessions(events: DataFrame) -> DataFrame:
    """One row per logon with the time of the logoff that closed it, or NULL while open."""
    is_logon = F.col("event_kind") == "LOGON"
    by_key = (Window.partitionBy(*SESSION_KEYS).orderBy("event_ts")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # Rows of one key are together already, so the second window needs no further shuffle.
    by_logon = Window.partitionBy(*SESSION_KEYS, "_target")
    marked = events.withColumn("_target", F.max(F.when(is_logon, F.col("event_ts"))).over(by_key)).withColumn(
        "logoff_ts", F.max(F.when(F.col("event_kind") == "LOGOFF", F.col("event_ts"))).over(by_logon))
    return marked.filter(is_logon).withColumnRenamed("event_ts", "logon_ts").select(*SESSION_COLUMNS)


def session_audit(events: DataFrame, excluded: tuple[str, ...] | list[str] = SYSTEM_USERS) -> DataFrame:
    return pair_sessions(clean_events(events, excluded))
