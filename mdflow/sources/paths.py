"""Path-based text scans with exact per-file record numbers, and file listing.

``spark.read.text`` splits large files across tasks. Record numbers are made
exact without a global sort: each split's rows are counted, the per-split
counts (one row per split, a table bounded by the number of splits) are
prefix-summed per file, and each row adds its position within the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str], line_sep: str | None = None) -> DataFrame:
    """Lines of text files with ``file_path``, ``file_name``, 1-based ``rec_num`` and ``line``.

    Line ends are LF, CRLF or CR unless ``line_sep`` is given; gzip files are
    decoded by extension (one task per compressed file).
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    raw = reader.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("line"))
    # One row per split.
    splits = raw.groupBy("file_path", "_block").agg(
        F.count("*").alias("_cnt"), F.min("_rid").alias("_first"))
    w = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    joined = raw.join(splits.select("file_path", "_block", "_offset", "_first"), ["file_path", "_block"])
    rec = (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long")
    return joined.select("file_path", "file_name", rec.alias("rec_num"), "line")


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Files under ``path`` as (path, name, size, modified time), without reading content.

    ``pattern`` is a regular expression that must match somewhere in the name.
    Empty files and names starting with ``_`` or ``.`` are not listed by Spark.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
          .select(F.col("path"), F.col("_metadata.file_name").alias("file_name"),
                  F.col("length").alias("size_bytes"),
                  F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts")))
    return df.filter(F.col("file_name").rlike(pattern)) if pattern else df
