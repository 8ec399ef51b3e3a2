"""Declared schemas of the warehouse tables, table readers and the shared work area.

Every table is read with a declared schema and never inferred. Jobs that write
intermediate or output files put them under the session's shared checkpoint
folder (``spark.checkpoint.dir``), which on a cluster is a shared file system
that every executor and the driver can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_B = T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 14 person columns shared by registry loads and encounter facts.
PERSON_COLUMNS = (
    ("last_name", _S), ("first_name", _S), ("middle_name", _S), ("gender", _S),
    ("dob", _D), ("address1", _S), ("address2", _S), ("city", _S), ("state", _S),
    ("zip", _S), ("phone", _S), ("ssn", _S), ("last_update_dt", _TS), ("alias_name", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "persons": _schema(
        ("objid", _L), ("ent_id", _S), ("active_flag", _I), ("pseudo_person_flag", _I),
        ("sex_code_id", _L), ("birth_date", _D), ("created_ts", _TS)),
    "person_identifiers": _schema(
        ("objid", _L), ("id_value", _S), ("id_type", _S), ("authority_id", _L),
        ("active_flag", _I)),
    "person_names": _schema(
        ("objid", _L), ("name_type", _S), ("current_flag", _I), ("last_name", _S),
        ("first_name", _S), ("middle_name", _S), ("prefix", _S), ("suffix", _S),
        ("created_ts", _TS)),
    "person_addresses": _schema(
        ("objid", _L), ("addr_type", _S), ("current_flag", _I), ("street", _S),
        ("other_designation", _S), ("city", _S), ("state_code_id", _L), ("zip", _S)),
    "code_values": _schema(
        ("code_id", _L), ("category", _S), ("code", _S), ("description", _S)),
    "person_contacts": _schema(
        ("record_num", _L), ("ent_id", _S), ("mrn", _S), ("phone", _S),
        ("email_address", _S), ("phone_business", _S), ("phone_cell", _S),
        ("ethnicity", _S), ("primary_language", _S), ("race", _S),
        ("emerg_contact_name", _S), ("emerg_contact_phone", _S), ("updated_ts", _TS)),
    "match_reviews": _schema(
        ("match_id", _L), ("ent_id", _S), ("match_ent_id", _S), ("total_score", _I),
        ("sufficient_score", _I), ("action", _S), ("verified", _I), ("created_ts", _TS),
        ("system_id", _S), ("msg_control_id", _S)),
    "registry_snapshots": _schema(("load_dt", _TS), ("mrn", _S), *PERSON_COLUMNS),
    "encounter_facts": _schema(
        ("source_system_cd", _S), ("ent_id", _S), ("mrn", _S), *PERSON_COLUMNS,
        ("enc_num", _S), ("admit_dt", _TS), ("filename", _S)),
    "session_events": _schema(
        ("event_id", _L), ("event_kind", _S), ("session_id", _L), ("db_user", _S),
        ("os_user", _S), ("event_ts", _TS), ("received_ts", _TS), ("host", _S),
        ("ip_address", _S), ("terminal", _S), ("module", _S)),
    "inbound_files": _schema(
        ("file_id", _L), ("directory", _S), ("file_name", _S), ("modified_ts", _TS),
        ("content", _B)),
    "param_changes": _schema(
        ("app_schema", _S), ("parameter", _S), ("value", _S), ("chg_date", _TS),
        ("description", _S)),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S),
        ("value", T.DoubleType()), ("props", _S)),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
}

# Snapshot columns in table order without the load time: the registry file layout.
REGISTRY_FIELDS = tuple(
    f.name for f in SCHEMAS["registry_snapshots"].fields if f.name != "load_dt")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh private folder; a cluster
    session without one is a configuration error, because a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="mdflow-")
    sc.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared work area for one run's output."""
    return os.path.join(shared_dir(spark), "mdflow-work", f"{label}-{uuid.uuid4().hex}")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work area, and read from there.

    Unlike a checkpoint, which keeps its plan's estimate, this tells Spark the real size. A loop that joins its
    own result needs that: each join multiplies the estimates, so their digits would double in every round.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
