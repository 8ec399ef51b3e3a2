"""Loading of landed files into one table for each folder, each content once.

A store holds, for every run, the lines it loaded and rejected, and a log of the
files it has seen. The log is written last and names the run's folder, so lines
of a run that broke off are never read, and its files are taken again by the next one.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.catalog import read_table, work_path
from mdflow.jobs.files import PARSERS
from mdflow.sinks import fs
from mdflow.sinks.tables import load_full_refresh, read_current
from mdflow.sources import flat
from mdflow.sources.files import file_bytes, file_lines, file_text, line_count

LOG = ("file_id long, first_file_id long, status string, num_of_recs long, loaded_recs long, rejected_recs long, "
       "directory string, digest string, modified_ts timestamp_ntz, run string")
REPORT = ["file_id", "first_file_id", "status", "num_of_recs", "loaded_recs", "rejected_recs"]


def _log(spark: SparkSession, store: str) -> DataFrame:
    return read_current(spark, os.path.join(store, "log"), spark.createDataFrame([], LOG).schema)


def landed_table(spark: SparkSession, store: str, directory: str, rejects: bool = False) -> DataFrame | None:
    """The loaded lines of a folder's files, or the rejected ones with the reason; None before the first run."""
    kind = os.path.join(os.path.basename(directory), "rejected" if rejects else "loaded")
    runs = [r.run for r in _log(spark, store).select("run").distinct().collect()]
    paths = [path for path in (os.path.join(store, run, kind) for run in runs) if fs.exists(spark, path)]
    return spark.read.parquet(*paths) if paths else None


def load_files(files: DataFrame, store: str) -> DataFrame:
    """Load those of ``files`` that the store has not seen, and return what became of every file it knows.

    Files are taken by time of delivery, of equals by file_id. A file with the content of an earlier one of its
    folder is REPEATED and adds nothing; gzip files are compared by what they hold. Files of other folders are SKIPPED.
    """
    spark, run = files.sparkSession, f"run-{uuid.uuid4().hex}"
    before = _log(spark, store)
    new = files.join(before.select("file_id"), "file_id", "left_anti")
    seen = new.select("file_id", "directory", "modified_ts", F.sha2(file_bytes(F.col("file_name"), F.col("content")), 256).alias("digest"),
                      line_count(file_text(F.col("file_name"), F.col("content"))).alias("num_of_recs"))
    seen = load_full_refresh(spark, seen, os.path.join(store, run, "seen"))
    known = ["file_id", "directory", "modified_ts", "digest"]
    first = before.select(*known).unionByName(seen.select(*known)).groupBy("directory", "digest").agg(
        F.min(F.struct("modified_ts", "file_id")).alias("_first")).select("directory", "digest", F.col("_first.file_id").alias("first_file_id"))
    status = F.when(F.col("first_file_id") != F.col("file_id"), "REPEATED").when(F.col("directory").isin(*PARSERS), "LOADED").otherwise("SKIPPED")
    seen = load_full_refresh(spark, seen.join(first, ["directory", "digest"]).withColumn("status", status), os.path.join(store, run, "judged"))
    to_load, counts = seen.filter("status = 'LOADED'").select("file_id"), []
    for directory, parse in PARSERS.items():
        lines = file_lines(new.filter(F.col("directory") == directory).join(to_load, "file_id", "left_semi"), ["file_id", "directory", "file_name"])
        target = os.path.join(store, run, os.path.basename(directory))
        parsed = load_full_refresh(spark, parse(lines), os.path.join(target, "parsed"))
        flat.loaded(parsed).write.parquet(os.path.join(target, "loaded"))
        flat.rejected(parsed).write.parquet(os.path.join(target, "rejected"))
        counts.append(parsed.groupBy("file_id").agg(F.count_if(F.col("reason").isNull()).alias("loaded_recs"), F.count("reason").alias("rejected_recs")))
    none = F.lit(0).cast("long")
    done = seen.join(reduce(DataFrame.unionByName, counts), "file_id", "left").withColumns(
        {"loaded_recs": F.coalesce("loaded_recs", none), "rejected_recs": F.coalesce("rejected_recs", none), "run": F.lit(run)})
    return load_full_refresh(spark, before.unionByName(done), os.path.join(store, "log")).select(*REPORT)


def load_landed_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load every landed file into its folder's table once, and report the lines loaded and rejected of each."""
    return load_files(read_table(spark, tables_dir, "inbound_files"), store or work_path(spark, "landed_files"))
