"""Structured Streaming jobs: file arrivals, log threshold, registry landing,
encounter deduplication, session audit and object version history.

Each stream reads new rows of a table folder, writes to a Parquet sink with a
checkpoint (so a restart neither repeats nor skips input), and is run here
with ``availableNow`` so it processes what has arrived and stops. Sinks are
append-only files; the session table, which needs updates, is kept as an
append-only log of versioned session rows plus a compaction to the current
rows, which is exact whatever the batching or arrival order.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from mdflow.catalog import REGISTRY_FIELDS, SCHEMAS, work_path
from mdflow.operators.sessions import SESSION_COLUMNS, SESSION_KEYS, SYSTEM_USERS
from mdflow.sources import flat
from mdflow.plans.transfers import transfer_rows
from mdflow.sources.files import file_lines


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """New rows of a table as a stream.

    A table stored as a folder streams every file that lands in the folder;
    a table stored as a single ``<name>.parquet`` file is one micro-batch.
    """
    from mdflow.sinks import fs
    path = os.path.join(tables_dir, f"{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_to_sink(stream: DataFrame, sink_dir: str, checkpoint_dir: str, partition_by: list[str] | None = None) -> None:
    """Append a stream to a Parquet folder, processing everything available, then stop."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start(sink_dir)
    query.awaitTermination()


def _dirs(spark: SparkSession, label: str, out_dir: str | None) -> str:
    return out_dir or work_path(spark, label)


def file_arrivals(files: DataFrame) -> DataFrame:
    """Arrival log rows: size as stored, line count after gzip decoding, arrival time."""
    return transfer_rows(files).withColumnRenamed("transfer_date", "arrival_ts")


def stream_file_arrivals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log every newly landed file; returns the log after all available files arrived."""
    run = _dirs(spark, "file_arrivals", out_dir)
    log = os.path.join(run, "log")
    run_to_sink(file_arrivals(stream_table(spark, tables_dir, "inbound_files")), log, os.path.join(run, "_ck"))
    return spark.read.parquet(log)


def event_level() -> F.Column:
    """Log level of an event: ``error`` 2, ``view`` 0, anything else 1 (case-sensitive)."""
    t = F.col("event_type")
    return F.when(t == "error", 2).when(t == "view", 0).otherwise(1).cast("int")


def log_threshold(events: DataFrame, threshold: int, run_dt: dt.datetime, module: str) -> DataFrame:
    """Process-log rows of events at or above a level threshold, with run context."""
    leveled = events.withColumn("level", event_level())
    return leveled.filter(F.col("level") >= threshold).select(
        "event_id", F.col("ts").alias("log_dt"), "user_id", "level", F.col("event_type").alias("log_msg"),
        F.lit(run_dt).cast("timestamp_ntz").alias("run_dt"), F.lit(module).alias("module"))


def stream_log_threshold(spark: SparkSession, tables_dir: str, threshold: int = 1,
                         run_dt: dt.datetime = dt.datetime(2024, 1, 31), module: str | None = None,
                         out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append events at or above the threshold to the process log as they stream in."""
    run = _dirs(spark, "process_log", out_dir)
    log = os.path.join(run, "log")
    rows = log_threshold(stream_table(spark, tables_dir, "events", max_files), threshold, run_dt,
                         module if module is not None else __name__)
    run_to_sink(rows, log, os.path.join(run, "_ck"))
    return spark.read.parquet(log)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
REGISTRY_SCHEMA = T.StructType([f for f in SCHEMAS["registry_snapshots"].fields if f.name != "load_dt"])


def registry_rows(files: DataFrame) -> DataFrame:
    """The lines of the registry files among ``files``, parsed; those that cannot be loaded have a reason."""
    lines = file_lines(files.filter(F.col("directory") == "/data/inbound/registry"), ["file_id", "directory"])
    return flat.parse_quoted(lines, REGISTRY_SCHEMA, ",")


def stream_registry_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land registry files into a typed table and quarantine rejected lines, exactly once.

    Parsing is per file and stateless, so the result does not depend on how
    files are grouped into batches; each sink keeps its own checkpoint.
    """
    run = _dirs(spark, "registry_landing", out_dir)

    parsed = registry_rows(stream_table(spark, tables_dir, "inbound_files"))
    landed = flat.loaded(parsed).select("file_id", "rec_num", *REGISTRY_FIELDS)
    run_to_sink(landed, os.path.join(run, "landed"), os.path.join(run, "_ck_landed"))
    run_to_sink(flat.rejected(parsed), os.path.join(run, "quarantine"), os.path.join(run, "_ck_quarantine"))
    return spark.read.schema(landed.schema).parquet(os.path.join(run, "landed"))


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of every column, each led by its length or a NULL mark, so that only equal rows match."""
    texts = [F.col(c).cast("string") for c in df.columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("n")) for t in texts]), 256)


def stream_encounter_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest encounter facts as a stream, keeping each distinct row exactly once.

    Deduplication state holds one fingerprint per distinct row and has no
    lateness bound, so a copy arriving arbitrarily late is still dropped. It is
    kept on disk by RocksDB rather than in executor memory.
    """
    run = _dirs(spark, "encounter_dedup", out_dir)
    facts = stream_table(spark, tables_dir, "encounter_facts")
    cols = facts.columns
    distinct = facts.withColumn("_fp", row_fingerprint(facts)).dropDuplicates(["_fp"]).select(*cols)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        run_to_sink(distinct, os.path.join(run, "facts"), os.path.join(run, "_ck"))
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.schema(SCHEMAS["encounter_facts"]).parquet(os.path.join(run, "facts"))


# Session audit as a stateful stream.

SESSION_UPDATE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("session_id", T.LongType()),
    T.StructField("db_user", T.StringType()), T.StructField("os_user", T.StringType()),
    T.StructField("logon_ts", T.TimestampNTZType()), T.StructField("logoff_ts", T.TimestampNTZType()),
    T.StructField("host", T.StringType()), T.StructField("ip_address", T.StringType()),
    T.StructField("terminal", T.StringType()), T.StructField("module", T.StringType()),
    T.StructField("version", T.LongType())])
_ATTRIBUTES = ["logon_ts", "host", "ip_address", "terminal", "module"]
SESSION_STATE = "events binary, version long"
#: How a state keeps an event. ``session`` is a digest of the session's key, ``event`` the number of a logon or the time of a logoff.
EVENT = np.dtype([("session", "S16"), ("at", "<i8"), ("event", "<i8"), ("logon", "?")])
#: Sessions are dealt into so many groups with one state each, as a call of Python costs far more than the few events of a session.
SESSION_GROUPS = 4096
OPEN = np.iinfo(np.int64).min


def closing_times(logons: np.ndarray, logoffs: np.ndarray) -> np.ndarray:
    """The last logoff from each of the sorted logon times up to the next later one, or OPEN."""
    after = np.append(logons, np.iinfo(np.int64).max)[np.searchsorted(logons, logons, "right")]
    last = np.append(OPEN, logoffs)[np.searchsorted(logoffs, after, "left")]
    return np.where(last >= logons, last, OPEN)


def session_ends(sessions: np.ndarray, at: np.ndarray, logon: np.ndarray) -> np.ndarray:
    """The closing time of each logon, or OPEN, from the events of many sessions."""
    times, rank = np.unique(at, return_inverse=True)
    size = len(times) + 1
    place = sessions * size + rank + 1  # by session, then by time
    starts = np.union1d(place[logon], sessions * size)  # each session starts with one more logon, which keeps it apart from the one before
    closed = closing_times(starts, np.unique(place[~logon]))[np.searchsorted(starts, place[logon])]
    return np.where(closed == OPEN, OPEN, times[closed % size - 1])


def _session_state(key, batches, state):
    """Add a batch to a group of sessions: which logons each has and when, and the times of its logoffs."""
    known, version = (np.frombuffer(state.get[0], EVENT), state.get[1] + 1) if state.exists else (np.empty(0, EVENT), 1)
    rows = pd.concat(batches, ignore_index=True)
    came = np.empty(len(rows), EVENT)
    came["session"], came["logon"] = rows["session"].to_numpy("S16"), rows["event_kind"] == "LOGON"
    came["at"] = rows["event_ts"].to_numpy("datetime64[us]").astype(np.int64)
    came["event"] = np.where(came["logon"], rows["event_id"], came["at"])
    events = np.concatenate([known, came])
    session = np.unique(events["session"], return_inverse=True)[1]
    row = np.arange(len(events)) - len(known)  # in the batch; negative for events known before
    row_of = np.zeros(len(events), np.int64)
    row_of[session[len(known):]] = row[len(known):]
    # What was delivered before is left out.
    new = ~pd.DataFrame({"session": session, "event": events["event"], "logon": events["logon"]}).duplicated().to_numpy()
    events, session, row = events[new], session[new], row[new]
    state.update((events.tobytes(), version))

    logon, old = events["logon"], row < 0
    before = np.full(len(events), OPEN)
    before[old & logon] = session_ends(session[old], events["at"][old], logon[old])
    after = session_ends(session, events["at"], logon)
    changed = ~old[logon] | (after != before[logon])
    event, session, row, after = events["event"][logon][changed], session[logon][changed], row[logon][changed], after[changed]
    # A session that changed has an event in the batch, which has its key.
    out = rows.rename(columns={"event_ts": "logon_ts"}).iloc[np.where(row < 0, row_of[session], row)].reset_index(drop=True)
    out.loc[row < 0, _ATTRIBUTES] = None
    # OPEN is the same number as no time.
    yield out.assign(event_id=event, logoff_ts=after.astype("datetime64[us]"), version=version)[SESSION_UPDATE_SCHEMA.fieldNames()]


def session_updates(events: DataFrame, excluded=SYSTEM_USERS, groups: int = SESSION_GROUPS) -> DataFrame:
    """What a batch of events changes: each new session, and each one whose end is another now.

    State per (session, database user, OS user) is the number and time of each logon and the times of
    the logoffs, so an event that comes late still finds the sessions it ends or splits. Only a new
    session's row has its logon time and origin; later rows bring its end. Sessions are dealt into
    ``groups`` by a hash, and a checkpoint holds for one number of groups.
    """
    kept = events.filter(~F.col("db_user").isin(list(excluded))) if excluded else events
    digest = F.unhex(F.left(row_fingerprint(kept.select(*SESSION_KEYS)), F.lit(32)))
    dealt = kept.filter(F.col("event_kind").isin("LOGON", "LOGOFF")).select(
        "*", digest.alias("session"), F.pmod(F.xxhash64(*SESSION_KEYS), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInPandasWithState(
        _session_state, SESSION_UPDATE_SCHEMA, SESSION_STATE, "append", GroupStateTimeout.NoTimeout)


def current_sessions(updates: DataFrame) -> DataFrame:
    """Each session of an update log with its origin and its newest end."""
    origin = F.max(F.when(F.col("logon_ts").isNotNull(), F.struct(*_ATTRIBUTES))).alias("_origin")
    ended = F.max_by("logoff_ts", "version").alias("logoff_ts")
    return updates.groupBy("event_id", *SESSION_KEYS).agg(origin, ended).select("*", "_origin.*").select(*SESSION_COLUMNS)


def stream_session_audit(spark: SparkSession, tables_dir: str, excluded=SYSTEM_USERS,
                         out_dir: str | None = None) -> DataFrame:
    """Keep the sessions table current as logon and logoff events stream in."""
    from mdflow.sinks.tables import read_current, write_version
    run = _dirs(spark, "session_stream", out_dir)
    updates_dir = os.path.join(run, "updates")
    run_to_sink(session_updates(stream_table(spark, tables_dir, "session_events"), excluded),
                updates_dir, os.path.join(run, "_ck"))
    current = current_sessions(spark.read.schema(SESSION_UPDATE_SCHEMA).parquet(updates_dir))
    table = os.path.join(run, "sessions")
    write_version(spark, current, table)
    return read_current(spark, table, current.schema)


# Object version history: each delivery of a file of a listed type is a new
# version of that object, stored line by line.

VERSION_TYPES = ("csv", "txt")


def object_type(name: F.Column) -> F.Column:
    """Type of a landed object: the file extension, ignoring a trailing ``.gz``."""
    return F.regexp_extract(F.regexp_replace(name, r"\.gz$", ""), r"\.([^.]+)$", 1)


def version_history(changes: DataFrame, types=VERSION_TYPES, user: str = "loader") -> DataFrame:
    """All lines of every changed object of a listed type, stamped with change time and user."""
    typed = changes.withColumn("type", object_type(F.col("file_name"))).filter(F.col("type").isin(list(types)))
    lines = file_lines(typed, ["file_id", "directory", "file_name", "type", "modified_ts"])
    return lines.select(
        F.col("modified_ts").alias("change_date"), F.lit(user).alias("username"),
        F.col("directory").alias("owner"), F.col("file_name").alias("name"), "type",
        F.col("rec_num").alias("line"), F.col("line").alias("text"), "file_id")


def stream_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the lines of each newly delivered file of a listed type to the version history."""
    run = _dirs(spark, "version_history", out_dir)
    history = os.path.join(run, "history")
    run_to_sink(version_history(stream_table(spark, tables_dir, "inbound_files")), history,
                os.path.join(run, "_ck"))
    return spark.read.parquet(history)
