"""Table maintenance on plain Parquet: atomic full refresh, snapshot history and upserts.

Parquet folders have no transactions, so a table here is a folder of
immutable versions plus numbered pointer files, of which the last names the live
one. A writer produces a complete new version (Spark's commit leaves
``_SUCCESS``) and only then adds a pointer, so at every moment a failed run
leaves the previous contents readable. One writer per table is assumed.

Snapshot history is different: it is partitioned by load time and written
with dynamic partition overwrite, so re-running a load replaces exactly that
load's partition and keeps the others.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdflow.sinks import fs

POINTER = "_CURRENT-"


def write_version(spark: SparkSession, df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table and make it current."""
    name = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    version_dir = os.path.join(table_dir, "versions", name)
    df.write.mode("errorifexists").parquet(version_dir)
    if not fs.exists(spark, os.path.join(version_dir, "_SUCCESS")):
        raise OSError(f"version {version_dir} was not committed")
    last = _pointers(spark, table_dir)[-1:]
    number = int(last[0][len(POINTER):]) + 1 if last else 1
    fs.write_text(spark, os.path.join(table_dir, f"{POINTER}{number:012d}"), name)
    return version_dir


def _pointers(spark: SparkSession, table_dir: str) -> list[str]:
    return [n for n in fs.list_names(spark, table_dir) if n.startswith(POINTER) and n[len(POINTER):].isdigit()]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the live version; None before the first write, an error if no write was ever completed."""
    pointers = _pointers(spark, table_dir)
    if not pointers:
        if fs.exists(spark, os.path.join(table_dir, "versions")):
            raise OSError(f"{table_dir} has versions, but none was completed")
        return None
    return os.path.join(table_dir, "versions", fs.read_text(spark, os.path.join(table_dir, pointers[-1])).strip())


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The live version of a table, or an empty table of ``schema`` before the first write."""
    version = current_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version)


def read_versions(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All versions that can still be read, in one scan: version, counted from 1, and the columns of ``schema``."""
    numbers = {fs.read_text(spark, os.path.join(table_dir, p)).strip(): int(p[len(POINTER):]) for p in _pointers(spark, table_dir)}
    numbered = T.StructType([T.StructField("version", T.IntegerType()), *schema.fields])
    if not numbers:
        return spark.createDataFrame([], numbered)
    rows = spark.read.schema(schema).parquet(*[os.path.join(table_dir, "versions", name) for name in numbers])
    version = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.element_at(F.split("_metadata.file_path", "/"), -2)]
    return rows.select(version.alias("version"), *schema.fieldNames())


class RefreshedTable:
    """A table that one run replaces again and again, and that it cleans up behind itself."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark, self.table_dir = spark, table_dir
        self._made: dict[str, str] = {}  # pointer and folder of the versions that this object wrote, oldest first

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as the whole content of the table."""
        folder = write_version(self.spark, df, self.table_dir)
        self._made[_pointers(self.spark, self.table_dir)[-1]] = folder

    def expire(self, keep: int = 2) -> None:
        """Remove for good what this object wrote, but for the newest ``keep`` versions of the table.

        A version first loses its pointer and then its data, the oldest one first. So a clean-up that
        breaks off leaves no version that is listed but damaged, and the next one goes on with it. Kept
        versions are never touched, and whoever reads one goes on undisturbed.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        newest = sorted({*_pointers(self.spark, self.table_dir), *self._made})[-keep:]
        for pointer, folder in [m for m in self._made.items() if m[0] not in newest]:
            fs.delete(self.spark, os.path.join(self.table_dir, pointer))
            fs.delete(self.spark, folder)
            del self._made[pointer]


def load_full_refresh(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Replace the table's contents with ``df`` atomically and return the new contents."""
    write_version(spark, df, table_dir)
    return read_current(spark, table_dir, df.schema)


def refresh_materialized(spark: SparkSession, query: DataFrame, table_dir: str) -> DataFrame:
    """Recompute a stored query in full and make the result the table's current version."""
    return load_full_refresh(spark, query, table_dir)


def load_append_snapshot(spark: SparkSession, df: DataFrame, history_dir: str, load_dt,
                         load_col: str = "load_dt") -> None:
    """Add ``df`` to a history table as the load at ``load_dt``.

    Earlier loads stay; writing the same ``load_dt`` again replaces that load.
    """
    rows = df.drop(load_col) if load_col in df.columns else df
    stamped = rows.withColumn(load_col, F.lit(load_dt).cast("timestamp_ntz"))
    (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(load_col).parquet(history_dir))


def read_history(spark: SparkSession, history_dir: str, schema: T.StructType,
                 load_col: str = "load_dt") -> DataFrame:
    """Read a snapshot history with its declared schema, load time as ``timestamp_ntz``."""
    ordered = T.StructType([f for f in schema.fields if f.name != load_col]
                           + [T.StructField(load_col, T.TimestampNTZType())])
    df = spark.read.schema(ordered).parquet(history_dir)
    return df.select(*schema.fieldNames())


def merge_upsert(target: DataFrame, changes: DataFrame, keys: list[str],
                 keep_if_null: list[str] | None = None) -> DataFrame:
    """Upsert ``changes`` (at most one row per key) into ``target``.

    A matched key takes every change column, NULLs included, except the
    ``keep_if_null`` columns, which keep the target's value when the change
    has NULL. Unmatched changes are inserted; untouched target rows stay.
    """
    keep_if_null = set(keep_if_null or [])
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_t"))
    c = changes.select(*[F.col(x).alias(f"c_{x}") for x in cols], F.lit(True).alias("_c"))
    cond = [F.col(f"t_{k}") == F.col(f"c_{k}") for k in keys]
    j = t.join(c, cond, "full")
    out = []
    for name in cols:
        tv, cv = F.col(f"t_{name}"), F.col(f"c_{name}")
        if name in keys:
            v = F.coalesce(cv, tv)
        elif name in keep_if_null:
            v = F.when(F.col("_c").isNotNull(), F.coalesce(cv, tv)).otherwise(tv)
        else:
            v = F.when(F.col("_c").isNotNull(), cv).otherwise(tv)
        out.append(v.alias(name))
    return j.select(*out)
