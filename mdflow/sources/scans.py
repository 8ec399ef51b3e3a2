"""Scans of files on shared storage: delimited, quoted, all-string, fixed-width and whole files.

These read paths (files, folders or globs) with Spark's text and binary
sources, so large uncompressed files are split across tasks; record numbers
stay exact per file (see :func:`mdflow.sources.paths.read_lines`). Gzip files
are decoded by their extension, one task per file. The parsers are the same
as for landed-file rows, so both paths load and reject the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdflow.sources import flat
from mdflow.sources.paths import read_lines


def _lines(spark: SparkSession, paths, line_sep: str | None) -> DataFrame:
    lines = read_lines(spark, paths, line_sep)
    return lines.withColumn("line", F.regexp_replace("line", "\r$", "")) if line_sep == "\n" else lines


def scan_delimited(spark: SparkSession, paths, schema: T.StructType, sep: str = ",", line_sep: str | None = "\n",
                   date_mask: str = "mm/dd/yyyy", ts_mask: str = "mm-dd-yyyy hh24:mi:ss",
                   max_lengths: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed scan with no quoting: (loaded rows, rejected lines), keyed by file path and record number."""
    parsed = flat.parse_delimited(_lines(spark, paths, line_sep), schema, sep, date_mask, ts_mask, max_lengths)
    return flat.loaded(parsed), _rejects(parsed)


def scan_quoted(spark: SparkSession, paths, schema: T.StructType, sep: str = ",", line_sep: str | None = "\n",
                date_mask: str = "mm/dd/yyyy", ts_mask: str = "mm-dd-yyyy hh24:mi:ss") -> tuple[DataFrame, DataFrame]:
    """Typed scan of optionally double-quoted fields: (loaded rows, rejected lines)."""
    parsed = flat.parse_quoted(_lines(spark, paths, line_sep), schema, sep, date_mask, ts_mask)
    return flat.loaded(parsed), _rejects(parsed)


def scan_like_table(spark: SparkSession, paths, template: DataFrame, sep: str = ",", header: bool = False,
                    line_sep: str | None = "\n") -> DataFrame:
    """All-string landing scan named after an existing table's columns, with record numbers."""
    parsed = flat.parse_like_table(_lines(spark, paths, line_sep), template.columns, sep, header)
    return flat.loaded(parsed)


def scan_fixed_width(spark: SparkSession, paths, fields: list[tuple[str, int, int]], skip_lines: int = 0,
                     line_sep: str | None = "\n") -> tuple[DataFrame, DataFrame]:
    """Fixed-width scan at 1-based inclusive positions: (loaded rows, rejected lines)."""
    parsed = flat.parse_fixed_width(_lines(spark, paths, line_sep), fields, skip_lines)
    return flat.loaded(parsed), _rejects(parsed)


def _rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_path", "file_name", "rec_num", "line", "reason")


def ingest_binary_files(spark: SparkSession, paths, description: str | None = None) -> DataFrame:
    """Each file as one row: folder, name, description, size, modified time and bytes."""
    df = spark.read.format("binaryFile").load(paths)
    return df.select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("directory"),
        F.col("_metadata.file_name").alias("file_name"), F.lit(description).cast("string").alias("description"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts"),
        F.col("content"))


def ingest_text_files(spark: SparkSession, paths) -> DataFrame:
    """Each text file as one value (gzip decoded by extension)."""
    return spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("text"))
