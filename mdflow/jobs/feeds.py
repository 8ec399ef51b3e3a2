"""Outbound feeds, the log of sent files, stored queries and re-keyed facts."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.catalog import read_table, table_path, work_path
from mdflow.functions.render import render_columns
from mdflow.plans.merges import rekeyed
from mdflow.plans.transfers import sent_file_rows
from mdflow.sinks.published import publish_lines, safe_name
from mdflow.sinks.tables import load_full_refresh, refresh_materialized as refresh, write_version

STATE = ["outbound_file_id", "ready_flag", "generated_filename", "recs_in_file", "status"]
HISTORY = "outbound_file_id long, run_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, status string, recs_in_file long, err_msg string"
MASK = "mm-dd-yyyy hh24:mi:ss"


def feed_lines(facts: DataFrame, feeds: DataFrame) -> DataFrame:
    """(outbound_file_id, value, unsafe): the lines of every feed; unsafe if a value holds a line break or the delimiter."""
    fields = render_columns(facts, MASK, MASK)
    facts = facts.select(F.col("source_system_cd").alias("_source"), F.to_date("admit_dt").alias("_day"), F.array(*fields).alias("_fields"))
    day = (F.coalesce(F.col("_day") >= F.col("extract_dt"), F.col("extract_dt").isNull())
           & F.coalesce(F.col("_day") <= F.col("thru_dt"), F.col("thru_dt").isNull()))
    mark = F.coalesce("delimiter", F.lit(""))
    unsafe = F.exists("_fields", lambda v: F.coalesce(v.contains("\r") | v.contains("\n") | ((mark != "") & v.contains(mark)), F.lit(False)))
    values = F.transform("_fields", lambda v: F.coalesce(v, F.lit("")))
    # Spark takes an array for small, however many fields it has, and would send all facts to every executor.
    return facts.join(F.broadcast(feeds), (F.col("_source") == F.col("source_system_cd")) & day).select(
        "outbound_file_id", F.call_function("array_join", values, mark).alias("value"), unsafe.alias("unsafe"))


def send_feeds(lines: DataFrame, feeds: DataFrame, directory: str) -> DataFrame:
    """Write one named file for each of ``feeds`` (outbound_file_id, name, compress) and return (outbound_file_id, lines, cause).

    ``lines`` (outbound_file_id, value, unsafe) is computed once, whatever the number of feeds. A feed with an
    unsafe value, or a name that no file can have, gets no file and a cause; the others are published together.
    If that fails, all of them get its cause.
    """
    spark = lines.sparkSession
    stored = load_full_refresh(spark, lines, os.path.join(directory, "lines"))
    counted = stored.groupBy("outbound_file_id").agg(F.count("*").alias("lines"), F.max("unsafe").alias("unsafe"))
    cause = F.when(~safe_name(F.col("name")), F.concat(F.lit("no file can have the name "), F.coalesce("name", F.lit("NULL")))).when(
        F.col("unsafe"), "a value holds a line break or the delimiter")
    checked = feeds.join(counted, "outbound_file_id", "left").select(
        "outbound_file_id", "name", "compress", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), cause.alias("cause"))
    checked = load_full_refresh(spark, checked, os.path.join(directory, "checked"))
    failure = None
    try:
        publish_lines(stored.select(F.col("outbound_file_id").alias("key"), "value"),
                      checked.filter("cause IS NULL").select(F.col("outbound_file_id").alias("key"), "name", "compress"), os.path.join(directory, "files"))
    except (PySparkException, OSError) as error:
        failure = str(error)[:1000] or type(error).__name__
    return checked.select("outbound_file_id", "lines", F.coalesce("cause", F.lit(failure).cast("string")).alias("cause"))


def run_feeds(facts: DataFrame, feeds: DataFrame, run: str, run_date: dt.date = dt.date(2025, 1, 1), vendor_cd: str | None = None,
              file_type: str | None = None, frequency: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Send the due ``feeds``; the feed table as it is then, and (outbound_file_id, start_ts, end_ts, lines, cause) of those sent or failed.

    All feeds are sent in one pass over the facts, so they share their start and end.
    """
    spark, table = facts.sparkSession, os.path.join(run, "outbound_feeds")
    due = (F.col("active_flag") == "Y") & (F.col("ready_flag") == "Y")
    for column, wanted in (("vendor_cd", vendor_cd), ("file_type", file_type), ("frequency", frequency)):
        if wanted is not None:
            due = due & (F.col(column) == wanted.upper())
    feeds = feeds.withColumn("_due", F.coalesce(due, F.lit(False)))
    write_version(spark, feeds.withColumn("status", F.when(F.col("_due"), "RUNNING").otherwise(F.col("status"))).drop("_due"), table)
    day = F.date_format(F.coalesce("thru_dt", "extract_dt", F.lit(run_date)), "yyyyMMdd")
    named = feeds.filter("_due").withColumn("name", F.replace("filename_spec", F.lit("YYYYMMDD"), day))
    started = dt.datetime.now()
    sent = send_feeds(feed_lines(facts, named), named.select("outbound_file_id", "name", F.col("compress_flag").eqNullSafe("Y").alias("compress")), run)
    stamp = lambda t: F.lit(t).cast("timestamp_ntz")
    log = load_full_refresh(spark, sent.select(
        "outbound_file_id", stamp(started).alias("start_ts"), stamp(dt.datetime.now()).alias("end_ts"), "lines", "cause"), os.path.join(run, "log"))
    done = F.col("_due") & F.col("cause").isNull()
    state = feeds.drop("start_transfer_tm", "end_transfer_tm").join(log, "outbound_file_id", "left").withColumns({
        "ready_flag": F.when(done, "N").otherwise(F.col("ready_flag")),
        "generated_filename": F.when(done, F.replace("filename_spec", F.lit("YYYYMMDD"), day)).otherwise(F.col("generated_filename")),
        "recs_in_file": F.when(done, F.col("lines")).otherwise(F.col("recs_in_file")),
        "status": F.when(done, "COMPLETED").when(F.col("_due"), "FAILED").otherwise(F.col("status")),
        "start_transfer_tm": F.col("start_ts"), "end_transfer_tm": F.col("end_ts")}).drop("_due", "start_ts", "end_ts", "lines", "cause")
    return load_full_refresh(spark, state, table), log


def run_outbound_feeds(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 1, 1), vendor_cd: str | None = None,
                       file_type: str | None = None, frequency: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Send every due feed and return the feed table with its new state.

    Each sent feed is one file under its generated name, empty if no fact belongs to it. A feed
    with a value that its file could not hold fails alone and stays ready.
    """
    facts, feeds = read_table(spark, tables_dir, "encounter_facts"), spark.read.parquet(table_path(tables_dir, "outbound_feeds"))
    state, _ = run_feeds(facts, feeds, out_dir or work_path(spark, "outbound_feeds"), run_date, vendor_cd, file_type, frequency)
    return state.select(*STATE)


#: One run for each frequency, and one for whatever is still due.
DEFAULT_RUNS = ({"frequency": "DAILY"}, {"frequency": "WEEKLY"}, {"frequency": "MONTHLY"}, {})


def feed_run_history(spark: SparkSession, tables_dir: str, runs: Sequence[dict] = DEFAULT_RUNS, out_dir: str | None = None) -> DataFrame:
    """One row for each run and feed due in it: when it was sent, how many lines, or why it failed.

    Each of ``runs`` holds the arguments of one run, which starts from the feed table that the one before
    it left. Its rows are added to the stored history, and earlier ones stay as they are.
    """
    out = out_dir or work_path(spark, "feed_runs")
    history = os.path.join(out, "history")
    facts, feeds = read_table(spark, tables_dir, "encounter_facts"), spark.read.parquet(table_path(tables_dir, "outbound_feeds"))
    for number, arguments in enumerate(runs, 1):
        feeds, log = run_feeds(facts, feeds, os.path.join(out, f"run-{number}"), **arguments)
        log.select("outbound_file_id", F.lit(number).cast("long").alias("run_id"), "start_ts", "end_ts",
                   F.when(F.col("cause").isNull(), "COMPLETED").otherwise("FAILED").alias("status"),
                   F.when(F.col("cause").isNull(), F.col("lines")).alias("recs_in_file"), F.col("cause").alias("err_msg")).write.mode("append").parquet(history)
    return spark.read.schema(HISTORY).parquet(history) if runs else spark.createDataFrame([], HISTORY)


def log_sent_files(spark: SparkSession, tables_dir: str, day: dt.date | None = None, log_dir: str | None = None) -> DataFrame:
    """Size, line count and transfer time of the archived copies of sent files, appended to the transfer log."""
    rows = sent_file_rows(spark.read.parquet(table_path(tables_dir, "sent_files")), day)
    batch = os.path.join(log_dir or work_path(spark, "transfer_log"), f"run={dt.datetime.now():%Y%m%d%H%M%S%f}")
    rows.write.parquet(batch)
    return spark.read.schema(rows.schema).parquet(batch)


def encounter_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and different visits of each source and admission day."""
    facts = read_table(spark, tables_dir, "encounter_facts")
    return facts.groupBy("source_system_cd", F.to_date("admit_dt").alias("admit_day")).agg(
        F.count("*").alias("deliveries"), F.countDistinct("enc_num").alias("visits"))


#: Stored queries by name.
STORED_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {"encounter_volume": encounter_volume}


def refresh_materialized(spark: SparkSession, tables_dir: str, name: str = "encounter_volume", out_dir: str | None = None) -> DataFrame:
    """Recompute a stored query in full and return its materialized table; an unknown name is an error."""
    if name not in STORED_QUERIES:
        raise ValueError(f"no stored query is named {name!r}")
    return refresh(spark, STORED_QUERIES[name](spark, tables_dir), os.path.join(out_dir or work_path(spark, "materialized"), name))


def rekey_merged_encounters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encounter facts under the enterprise id that each person has after all merges."""
    facts = read_table(spark, tables_dir, "encounter_facts")
    merges = spark.read.parquet(table_path(tables_dir, "merge_log"))
    written = load_full_refresh(spark, rekeyed(facts, merges), out_dir or work_path(spark, "rekeyed_facts"))
    return written.select("enc_num", "ent_id", "current_ent_id")
