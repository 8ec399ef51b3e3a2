"""Jobs over landed files: scans, rejects, line counts, storage and file extracts.

Landed files are rows of ``inbound_files`` (key, folder, name, time, bytes).
Parsing happens on the lines of each file; each file is decoded in one task
and the lines of all files are processed in parallel.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdflow.catalog import REGISTRY_FIELDS, SCHEMAS, read_table, work_path
from mdflow.functions.dates import parse_date, parse_timestamp_or_date_prefix
from mdflow.functions.tables import register_transforms
from mdflow.functions.text import replace_literal, strip_line_breaks
from mdflow.operators.relational import balanced_buckets as balance
from mdflow.operators.relational import bucket_bounds as bounds
from mdflow.sinks.files import export_typed_snapshot as typed_snapshot
from mdflow.sinks.published import publish_contents
from mdflow.sinks.text import delimited_lines, write_lines
from mdflow.plans.transfers import transfer_rows
from mdflow.sources import flat
from mdflow.sources.files import decode_files, file_lines, file_text, line_count, split_lines
from mdflow.sources.layouts import (CALC_DIR, CALC_MAX_LENGTHS, CALC_SCHEMA, PERSON_LIST_DIR,
                                    PERSON_LIST_FIELDS, PERSON_LIST_SKIP, REGISTRY_DIR)
from mdflow.sources.paths import read_lines

REGISTRY_SCHEMA = T.StructType([f for f in SCHEMAS["registry_snapshots"].fields if f.name != "load_dt"])


def _files(spark: SparkSession, tables_dir: str, directory: str | None = None) -> DataFrame:
    files = read_table(spark, tables_dir, "inbound_files")
    return files.filter(F.col("directory") == directory) if directory else files


def _lines(spark: SparkSession, tables_dir: str, directory: str | None = None,
           keep: list[str] | None = None) -> DataFrame:
    return file_lines(_files(spark, tables_dir, directory), keep or ["file_id", "directory"])


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file as (file_id, rec_num, line), empty lines included."""
    return _lines(spark, tables_dir, None, ["file_id"])


#: How the lines of each folder's files become typed rows.
PARSERS = {
    CALC_DIR: lambda lines: flat.parse_delimited(lines, CALC_SCHEMA, ",", max_lengths=CALC_MAX_LENGTHS),
    REGISTRY_DIR: lambda lines: flat.parse_quoted(lines, REGISTRY_SCHEMA, ",", date_mask="mm/dd/yyyy", ts_mask="mm-dd-yyyy hh24:mi:ss"),
    PERSON_LIST_DIR: lambda lines: flat.parse_fixed_width(lines, PERSON_LIST_FIELDS, PERSON_LIST_SKIP),
}


def parse_calc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PARSERS[CALC_DIR](_lines(spark, tables_dir, CALC_DIR))


def parse_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PARSERS[REGISTRY_DIR](_lines(spark, tables_dir, REGISTRY_DIR))


def parse_person_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PARSERS[PERSON_LIST_DIR](_lines(spark, tables_dir, PERSON_LIST_DIR, ["file_id", "directory", "file_name"]))


def _land(spark: SparkSession, parsed: DataFrame, run: str) -> DataFrame:
    """Write a parse once, send its rejects to a bad-record folder, return loaded rows."""
    parsed_dir = os.path.join(run, "parsed")
    parsed.write.parquet(parsed_dir)
    stored = spark.read.parquet(parsed_dir)
    flat.rejected(stored).write.parquet(os.path.join(run, "bad"))
    return flat.loaded(stored)


def exact_sum(a: str, b: str) -> Column:
    """Sum of two decimal(38,10) columns with all ten fraction digits; NULL if it does not fit.

    Spark gives a sum of two such columns only nine. Numbers with up to 27 whole
    digits are added as decimal(37,10), whose sum has ten; larger ones as whole
    numbers of ten-billionths.
    """
    narrow = [F.col(c).try_cast("decimal(37,10)") for c in (a, b)]
    units = [F.replace(F.col(c).cast("decimal(38,10)").cast("string"), F.lit("."), F.lit("")).cast("decimal(38,0)") for c in (a, b)]
    total = F.try_add(*units).cast("string")
    digits = F.lpad(F.replace(total, F.lit("-"), F.lit("")), 39, "0")
    text = F.concat(F.when(total.startswith("-"), "-").otherwise(""), F.left(digits, F.lit(29)), F.lit("."), F.right(digits, F.lit(10)))
    return F.coalesce((narrow[0] + narrow[1]).cast("decimal(38,10)"), text.try_cast("decimal(38,10)"))


def scan_calc_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed calc rows with ``calc = c1 + c2``; unloadable lines go to the bad-record output."""
    run = out_dir or work_path(spark, "scan_calc_files")
    rows = _land(spark, parse_calc(spark, tables_dir), run)
    return rows.select("file_id", "rec_num", "c1", "c2", "c3", exact_sum("c1", "c2").alias("calc"))


#: Rows and exact sum of each calc file.
CONTROL_TOTALS = """
SELECT file_id, count(*) AS recs, CAST(sum(calc) AS DECIMAL(38, 10)) AS calc_total
FROM with_calc(TABLE(SELECT file_id, c1, c2 FROM calc_lines))
GROUP BY file_id
"""


def run_sql_report(spark: SparkSession, tables_dir: str, statement: str = CONTROL_TOTALS) -> DataFrame:
    """The result of a caller's SQL text over the loaded lines of the calc files.

    The statement reads them as ``calc_lines`` (file_id, rec_num, c1, c2, c3) and may call the row
    transforms of :mod:`mdflow.functions.tables` on any table or subselect.
    """
    register_transforms(spark)
    flat.loaded(parse_calc(spark, tables_dir)).select("file_id", "rec_num", "c1", "c2", "c3").createOrReplaceTempView("calc_lines")
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.dropTempView("calc_lines")


def scan_quoted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed registry rows from quoted comma-separated files; rejects to the bad-record output."""
    run = out_dir or work_path(spark, "scan_quoted")
    rows = _land(spark, parse_registry(spark, tables_dir), run)
    return rows.select("file_id", "rec_num", *REGISTRY_FIELDS)


def scan_like_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-string registry rows named after the snapshot table's columns, no quote handling."""
    lines = _lines(spark, tables_dir, REGISTRY_DIR, ["file_id"])
    return flat.loaded(flat.parse_like_table(lines, list(REGISTRY_FIELDS), ","))


def scan_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width person lists cut into 37 fields, with record numbers and file names."""
    rows = flat.loaded(parse_person_list(spark, tables_dir))
    return rows.select("file_id", "rec_num", "file_name", *[n for n, _, _ in PERSON_LIST_FIELDS])


def scan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unloadable line of the calc, registry and person-list files, with its origin."""
    parts = [flat.rejected(p).select("file_id", "directory", "rec_num", "line", "reason")
             for p in (parse_calc(spark, tables_dir), parse_registry(spark, tables_dir),
                       parse_person_list(spark, tables_dir))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth dates and update times of the all-string registry scan parsed under the masks."""
    rows = scan_like_table(spark, tables_dir)
    return rows.select("file_id", "rec_num", F.col("dob").alias("dob_text"),
                       parse_date("dob", "mm/dd/yyyy").alias("dob"),
                       parse_timestamp_or_date_prefix("last_update_dt").alias("upd"))


def explode_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry lines split on every comma into one row per non-empty token."""
    lines = _lines(spark, tables_dir, REGISTRY_DIR, ["file_id"])
    tokens = lines.select("file_id", "rec_num", F.posexplode(F.split("line", ",", -1)).alias("_p", "token"))
    return tokens.filter(F.col("token") != "").select(
        "file_id", "rec_num", (F.col("_p") + 1).cast("int").alias("pos"), "token")


def rebuild_file_text(spark: SparkSession, tables_dir: str, prefix: str = "", terminator: str = "\n") -> DataFrame:
    """One document per file from its lines in order, each followed by the terminator."""
    lines = scan_lines(spark, tables_dir)
    ordered = F.array_sort(F.collect_list(F.struct("rec_num", "line")))
    body = F.array_join(F.transform(ordered, lambda x: F.concat(x["line"], F.lit(terminator))), "")
    return lines.groupBy("file_id").agg(F.concat(F.lit(prefix), body).alias("text"))


def file_line_counts(spark: SparkSession, tables_dir: str, directory: str | None = None) -> DataFrame:
    """Lines per landed file (LF-terminated, a final unterminated line counted)."""
    files = decode_files(_files(spark, tables_dir, directory).select("file_id", "file_name", "content"))
    return files.select("file_id", "file_name", line_count(F.col("text")).alias("line_count"))


def transfer_log(spark: SparkSession, tables_dir: str, transfer_date: dt.datetime | None = None,
                 log_dir: str | None = None) -> DataFrame:
    """Append size, line count and transfer time of every landed file to the transfer log."""
    rows = transfer_rows(_files(spark, tables_dir), transfer_date)
    target = log_dir or work_path(spark, "transfer_log")
    rows.write.mode("append").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def file_inventory(spark: SparkSession, tables_dir: str, directory: str = REGISTRY_DIR,
                   pattern: str = r"^registry_full_\d{8}\.csv") -> DataFrame:
    """Files of exactly one folder whose name matches a regular expression somewhere."""
    files = _files(spark, tables_dir, directory)
    return files.filter(F.col("file_name").rlike(pattern)).select(
        "file_id", "file_name", F.length("content").cast("long").alias("size_bytes"), "modified_ts")


DEFAULT_RETENTION_DAYS = {CALC_DIR: 21, REGISTRY_DIR: 21, PERSON_LIST_DIR: 180}


def retention_expired_files(spark: SparkSession, tables_dir: str,
                            as_of: dt.datetime = dt.datetime(2025, 1, 1),
                            retention_days: dict[str, float] | None = None) -> DataFrame:
    """Files strictly older than their folder's retention period; reported, never deleted."""
    policy = retention_days or DEFAULT_RETENTION_DAYS
    # The policy is configuration: one row per folder, a small broadcast table.
    pol = spark.createDataFrame([(k, float(v)) for k, v in policy.items()], "directory string, days double")
    files = _files(spark, tables_dir).select("file_id", "directory", "file_name", "modified_ts")
    j = files.join(F.broadcast(pol), "directory", "inner")
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(secs=F.col("days") * 86400)
    return j.filter(F.col("modified_ts") < limit).select("file_id", "directory", "file_name", "modified_ts")


def ingest_files(spark: SparkSession, tables_dir: str, description: str = "landed file",
                 store_dir: str | None = None) -> DataFrame:
    """Append each landed file to the stored-files table with bytes, text and a sequence key.

    ``seq`` continues after the store's greatest key and increases with
    ``file_id``: it is the file id shifted by a constant, so it needs no sort.
    """
    store = store_dir or work_path(spark, "stored_files")
    files = _files(spark, tables_dir)
    schema = T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("seq", T.LongType()),
        T.StructField("directory", T.StringType()), T.StructField("file_name", T.StringType()),
        T.StructField("description", T.StringType()), T.StructField("content_bytes", T.BinaryType()),
        T.StructField("content_text", T.StringType())])
    from mdflow.sinks import fs
    existing = spark.read.schema(schema).parquet(store) if fs.exists(spark, store) else None
    top = existing.agg(F.max("seq")).first()[0] if existing is not None else None
    low = files.agg(F.min("file_id")).first()[0] or 0
    base = (top + 1) if top is not None else 1
    rows = files.select(
        "file_id", (F.col("file_id") - F.lit(low) + F.lit(base)).cast("long").alias("seq"),
        "directory", "file_name", F.lit(description).alias("description"),
        F.col("content").alias("content_bytes"),
        file_text(F.col("file_name"), F.col("content")).alias("content_text"))
    rows.write.mode("append").parquet(store)
    return spark.read.schema(schema).parquet(store)


def replace_text(spark: SparkSession, tables_dir: str, what: str = "\r\n", with_: str = "\n") -> DataFrame:
    """Literal replacement in each file's text, and the text with all line breaks removed."""
    files = _files(spark, tables_dir)
    text = file_text(F.col("file_name"), F.col("content"))
    base = files.select("file_id", text.alias("content_text"))
    return base.select("file_id", replace_literal("content_text", what, with_).alias("replaced"),
                       strip_line_breaks("content_text").alias("flat"))


def number_file_lines(spark: SparkSession, tables_dir: str, directory: str = CALC_DIR, sep: str = ",",
                      header: bool = False, col_name: str = "rec_num", out_dir: str | None = None) -> DataFrame:
    """Rewrite each file of a folder with a running number and separator before each line.

    With a header, the first line gets ``col_name`` instead and is not
    counted. One numbered file is written per input file.
    """
    lines = _lines(spark, tables_dir, directory, ["file_id"])
    n = F.col("rec_num") - (1 if header else 0)
    lead = F.when(F.lit(header) & (F.col("rec_num") == 1), F.lit(col_name)).otherwise(n.cast("string"))
    numbered = lines.select("file_id", "rec_num", F.concat(lead, F.lit(sep), F.col("line")).alias("line"))
    target = out_dir or work_path(spark, "numbered_files")
    (numbered.repartition("file_id").sortWithinPartitions("file_id", "rec_num")
     .select("file_id", F.col("line").alias("value"))
     .write.partitionBy("file_id").text(target))
    back = read_lines(spark, target, line_sep="\n")
    fid = F.regexp_extract("file_path", r"file_id=(\d+)", 1).cast("long")
    return back.select(fid.alias("file_id"), "rec_num", "line")


def export_lob_files(spark: SparkSession, tables_dir: str, directory: str | None = None,
                     suffix_ts: dt.datetime | None = None, key: int | None = None) -> DataFrame:
    """Write each selected file's bytes to its own file and read them back."""
    files = _files(spark, tables_dir)
    if key is not None:
        files = files.filter(F.col("file_id") == key)
    suffix = "_" + suffix_ts.strftime("%Y%m%d%H%M%S") if suffix_ts else ""
    named = files.select("file_id", F.concat(F.col("file_name"), F.lit(suffix)).alias("name"), "content")
    written = publish_contents(named, directory or work_path(spark, "lob_files"), "file_id", "name", "content")
    return written.contents().select(F.col("key").alias("file_id"), F.col("name").alias("written_name"), "bytes")


def export_typed_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unload the landed files with their bytes to Parquet and reload them, types intact."""
    return typed_snapshot(spark, _files(spark, tables_dir), out_dir or work_path(spark, "typed_snapshot"))


def export_compressed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gzip extract of the contact table, and gzip copies of uncompressed landed files.

    Files whose names end with ``.gz`` or start with ``archive`` are left out
    of the recompression. Returns the lines read back from the written files.
    """
    run = out_dir or work_path(spark, "export_compressed")
    contacts = read_table(spark, tables_dir, "person_contacts")
    extract_dir = os.path.join(run, "contacts")
    write_lines(spark, contacts.select(delimited_lines(contacts, "|").alias("value")), extract_dir,
                compression="gzip")
    files = _files(spark, tables_dir).filter(
        ~F.col("file_name").endswith(".gz") & ~F.col("file_name").startswith("archive"))
    named = files.select("file_id", F.concat("file_name", F.lit(".gz")).alias("name"), "content")
    written = publish_contents(named, os.path.join(run, "files"), "file_id", "name", "content", compress=True)
    part1 = read_lines(spark, extract_dir, line_sep="\n").select(F.lit("contacts").alias("source"), "line")
    decoded = written.contents().select(F.regexp_replace("name", r"\.gz$", "").alias("source"), file_text(F.col("name"), F.col("bytes")).alias("text"))
    return part1.unionByName(split_lines(decoded, keep_cr=True).select("source", "line"))


def balanced_buckets(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Landed files split in file_id order into ``n`` contiguous buckets of near-equal bytes."""
    sizes = _files(spark, tables_dir).select("file_id", F.length("content").alias("size"))
    return balance(sizes, "file_id", F.col("size"), n).select("file_id", "weight", "bucket")


def bucket_bounds(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """First key, last key, total weight and row count of each balanced bucket."""
    return bounds(balanced_buckets(spark, tables_dir, n), "file_id", "weight").select(
        "bucket", "first_key", "last_key", "total_weight", "rows")
