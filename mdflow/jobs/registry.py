"""Registry snapshot and encounter jobs: loads, change capture, orphans, feeds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.catalog import REGISTRY_FIELDS, SCHEMAS, read_table, shared_dir, work_path
from mdflow.functions.dates import format_value
from mdflow.functions.ids import decrypt_deterministic, encrypt_deterministic, stable_id
from mdflow.functions.text import token
from mdflow.jobs.feeds import feed_lines, send_feeds
from mdflow.jobs.person import _dim
from mdflow.plans import registry as R
from mdflow.plans.matching import best_matches
from mdflow.sinks.tables import load_append_snapshot as append_load
from mdflow.sinks.tables import RefreshedTable, load_full_refresh, read_current, read_history, read_versions, write_version

SNAPSHOT_SCHEMA = SCHEMAS["registry_snapshots"]


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry_snapshots")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "encounter_facts")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest registry load."""
    return R.latest_snapshot(_snapshots(spark, tables_dir))


def top2_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two newest distinct registry load times as one row."""
    return R.top2_snapshots(_snapshots(spark, tables_dir))


def registry_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each registry record, with the loads between which it was valid."""
    return load_full_refresh(spark, R.record_history(_snapshots(spark, tables_dir)), out_dir or work_path(spark, "registry_versions"))


def link_registry_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matching enterprise id for every person of the newest registry load."""
    records = R.latest_snapshot(_snapshots(spark, tables_dir)).select(
        "mrn", "last_name", "first_name", "middle_name", F.col("gender").alias("sex"), F.col("dob").alias("birth_date"), "ssn")
    return best_matches(records, _dim(spark, tables_dir)).select("mrn", "ent_id", "score", "tied")


def snapshot_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts and updates between the two newest registry loads."""
    return R.snapshot_cdc(_snapshots(spark, tables_dir))


def orphan_encounters(spark: SparkSession, tables_dir: str, strip_prefix: bool = False) -> DataFrame:
    """Encounter facts whose local id is absent from the newest registry load."""
    facts = _facts(spark, tables_dir).select("source_system_cd", "enc_num", "mrn", "ent_id", "filename")
    return R.orphan_encounters(facts, R.latest_snapshot(_snapshots(spark, tables_dir)), strip_prefix)


def either_key_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts matched to the newest registry load on local id or SSN."""
    return R.either_key_matches(_facts(spark, tables_dir), R.latest_snapshot(_snapshots(spark, tables_dir)))


def reconcile_encounters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the facts, then write and return the report of absent or conflicting master ids."""
    run = out_dir or work_path(spark, "reconcile_encounters")
    facts = _facts(spark, tables_dir)
    facts_dir = os.path.join(run, "facts")
    write_version(spark, facts, facts_dir)
    loaded = read_current(spark, facts_dir, facts.schema)
    # The dimension feeds three joins: write it once instead of recomputing it per join.
    dim_dir = os.path.join(run, "dim")
    dim = _dim(spark, tables_dir).select("ent_id", "legacy_id_1")
    write_version(spark, dim, dim_dir)
    report = R.reconcile_encounters(loaded, R.latest_snapshot(_snapshots(spark, tables_dir)),
                                    read_current(spark, dim_dir, dim.schema))
    report_dir = os.path.join(run, "orphans")
    write_version(spark, report, report_dir)
    return read_current(spark, report_dir, report.schema)


def encounters_at_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every encounter with the registry record that was valid when the patient was admitted."""
    wanted = ["last_name", "first_name", "address1", "address2", "city", "state", "zip", "phone", "valid_from"]
    delivered = ["source_system_cd", "enc_num", "mrn", "admit_dt", "filename"]
    local = F.when(F.col("filename").startswith("adt_b_"), F.substring("mrn", 2, 1 << 30)).otherwise(F.col("mrn"))
    # Rows without a local id get one that nobody has, so that they do not meet in one task.
    facts = _facts(spark, tables_dir).select(*delivered, F.coalesce(local, F.concat(F.lit("\0"), "enc_num")).alias("_local_id"))
    history = R.record_history(_snapshots(spark, tables_dir)).select("mrn", *wanted, "valid_to")
    return R.records_at(facts, history).select(*delivered, *[F.col(f"_record.{c}") for c in wanted])


def conform_encounters(spark: SparkSession, tables_dir: str, loaded_by: str = "mdflow",
                       as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Facts conformed to the target layout with source and load stamps."""
    return R.conform_encounters(_facts(spark, tables_dir), loaded_by, as_of)


def _ensure_history(spark: SparkSession, tables_dir: str, history_dir: str) -> DataFrame:
    """The snapshot history table, first copied from the registry snapshots when it does not exist yet."""
    from mdflow.sinks import fs
    copied = history_dir.rstrip("/") + ".copied"
    if not fs.exists(spark, copied):  # a copy that broke off is done again, load by load
        snaps = _snapshots(spark, tables_dir)
        snaps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_dt").parquet(history_dir)
        fs.write_text(spark, copied, "")
    return read_history(spark, history_dir, SNAPSHOT_SCHEMA)


def _loads(history: DataFrame) -> list:
    # One row per load time: a small summary.
    return sorted((r[0] for r in history.select("load_dt").distinct().collect()), reverse=True)


def load_append_snapshot(spark: SparkSession, tables_dir: str, load_dt: dt.datetime | None = None,
                         history_dir: str | None = None) -> DataFrame:
    """Append the newest load again under a later load time; earlier loads stay.

    The history is a table partitioned by load time; a rerun with the same
    load time replaces that partition rather than adding it twice.
    """
    history = history_dir or work_path(spark, "registry_history")
    current = _ensure_history(spark, tables_dir, history)
    loads = _loads(current)
    stamp = load_dt or (loads[0] + dt.timedelta(days=1) if loads else dt.datetime(2025, 1, 1, 2))
    source = next((t for t in loads if t != stamp), None)
    if source is not None and stamp <= source:
        raise ValueError("load_dt must be later than every existing load")
    shared_dir(spark)
    latest = R.load_rows(current, source).checkpoint(eager=True)
    append_load(spark, latest, history, stamp)
    return read_history(spark, history, SNAPSHOT_SCHEMA)


def expire_table_versions(spark: SparkSession, tables_dir: str, keep: int = 2, out_dir: str | None = None) -> DataFrame:
    """Replace a table by each registry load in turn, remove all but its newest ``keep`` versions, and return what is left to read."""
    snaps, target = _snapshots(spark, tables_dir), out_dir or work_path(spark, "registry_current")
    table = RefreshedTable(spark, target)
    for load in reversed(_loads(snaps)):
        table.replace(R.load_rows(snaps, load))
    table.expire(keep)
    return read_versions(spark, target, SNAPSHOT_SCHEMA)


DEFAULT_KEY = bytes(range(32))


def encrypt_identifiers(spark: SparkSession, tables_dir: str, key: bytes = DEFAULT_KEY) -> DataFrame:
    """SSNs encrypted deterministically with a caller key, and decrypted back."""
    snaps = _snapshots(spark, tables_dir)
    enc = snaps.select("load_dt", "mrn", encrypt_deterministic("ssn", key).alias("ssn_enc"))
    return enc.select("load_dt", "mrn", "ssn_enc", decrypt_deterministic("ssn_enc", key).alias("ssn_back"))


def stable_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SSNs replaced by an unsalted, repeatable SHA-1 pseudonym."""
    return _snapshots(spark, tables_dir).select("load_dt", "mrn", stable_id("ssn").alias("ssn_id"))


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth dates, load times and update times under the extract masks."""
    s = _snapshots(spark, tables_dir)
    return s.select(
        "mrn", format_value("dob", "mm-dd-yyyy").alias("dob_us"),
        format_value("dob", "mm/dd/yyyy").alias("dob_slash"),
        format_value("dob", "yyyy-mm-dd").alias("dob_iso"),
        format_value("dob", "yyyymmdd").alias("dob_compact"),
        format_value("load_dt", "yyyymmddhh24mi").alias("load_min"),
        format_value("load_dt", "yyyymmddhh24miss").alias("load_sec"),
        format_value("last_update_dt", "mm-dd-yyyy hh24:mi:ss").alias("upd"))


DEFAULT_GENDER_LABELS = {"F": "Female", "M": "Male"}


def recode_values(spark: SparkSession, tables_dir: str, mapping: dict[str, str] | None = None,
                  default: str = "Unknown") -> DataFrame:
    """Gender codes recoded to labels, with a default for unknown and NULL codes."""
    mapping = mapping or DEFAULT_GENDER_LABELS
    label = None
    for code, text in mapping.items():
        label = (F.when(F.col("gender") == code, F.lit(text)) if label is None
                 else label.when(F.col("gender") == code, F.lit(text)))
    label = label.otherwise(F.lit(default)) if label is not None else F.lit(default)
    return _snapshots(spark, tables_dir).select("mrn", "gender", label.alias("gender_label"))


def filename_tokens(spark: SparkSession, tables_dir: str, sep: str = "_", n: int = 3) -> DataFrame:
    """The n-th separator-delimited piece of every encounter file name."""
    return _facts(spark, tables_dir).select("enc_num", "filename", token("filename", sep, n).alias("token"))


# Outbound feeds of encounter extracts: id, source filter, file-name spec,
# separator, active, ready, extract date, through date, gzip.
DEFAULT_FEEDS = [
    (1, "SRC1", "src1_enc_YYYYMMDD.txt", "|", True, True, dt.date(2024, 12, 31), None, False),
    (2, "SRC2", "src2_enc_YYYYMMDD.txt", ",", True, True, dt.date(2024, 12, 31), dt.date(2024, 12, 15), True),
    (3, "SRC3", "src3_enc_YYYYMMDD.txt", "|", True, False, dt.date(2024, 12, 31), None, False),
    (4, "SRC4", "src4_enc_YYYYMMDD.dat", "|", False, True, dt.date(2024, 12, 31), None, False),
    (5, "SRC5", "src5_enc_YYYYMMDD.txt", "\t", True, True, dt.date(2024, 12, 30), None, True),
]
FEED = ("outbound_file_id long, source_system_cd string, filename_spec string, delimiter string, active boolean, ready boolean, "
        "extract_dt date, thru_dt date, compress boolean")


def vendor_feeds(spark: SparkSession, tables_dir: str, feeds: list[tuple] | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Write each active, ready feed's extract under its dated name and record name, count and status.

    All extracts are written in one pass over the facts. A feed whose file cannot be
    written, for one because a value holds its separator, is marked FAILED with
    the cause, and the others are sent; feeds not active or not ready give no
    row and keep their state.
    """
    run = out_dir or work_path(spark, "vendor_feeds")
    name = F.concat(F.replace("filename_spec", F.lit("YYYYMMDD"), F.date_format(F.coalesce("thru_dt", "extract_dt"), "yyyyMMdd")),
                    F.when(F.col("compress"), ".gz").otherwise(""))
    ready = spark.createDataFrame(DEFAULT_FEEDS if feeds is None else feeds, FEED).filter("active AND ready").withColumn("name", name)
    undated = ready.withColumns({c: F.lit(None).cast("date") for c in ("extract_dt", "thru_dt")})
    started = dt.datetime.now()
    sent = send_feeds(feed_lines(_facts(spark, tables_dir), undated), ready.select("outbound_file_id", "name", "compress"), run)
    status = sent.join(ready, "outbound_file_id").select(
        "outbound_file_id", F.col("name").alias("generated_filename"), F.when(F.col("cause").isNull(), F.col("lines")).otherwise(0).alias("recs_in_file"),
        F.when(F.col("cause").isNull(), "COMPLETED").otherwise("FAILED").alias("status"), F.lit(started).cast("timestamp_ntz").alias("start_transfer_tm"),
        F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("end_transfer_tm"), "cause")
    return load_full_refresh(spark, status, os.path.join(run, "feed_status")).select("outbound_file_id", "generated_filename", "recs_in_file", "status")
