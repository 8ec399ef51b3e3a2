"""One file per row, and typed binary unload and reload.

Writing a value per file has no Spark sink, so each task writes its rows'
files itself inside ``mapInPandas``: to a temporary name first, then renamed,
so a retried task never leaves a half-written file. The target folder is a path
or the uri of a file system that every executor can reach (a shared mount,
``hdfs://``, ``s3://``). The job returns a manifest of what was written; it is built from the files, not from
the task, so it reflects what is committed.
"""

from __future__ import annotations

import gzip
import uuid

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or uri, and the path on it."""
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")


def write_row_files(df: DataFrame, directory: str, name_col: str, content_col: str,
                    gzip_content: bool = False) -> DataFrame:
    """Write each row's binary ``content_col`` to ``directory/<name_col>``.

    Names with path separators are rejected. Returns (name, written_bytes).
    """

    def write(batches):
        store, target = file_system(directory)
        store.create_dir(target, recursive=True)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf[name_col], pdf[content_col]):
                if name is None or "/" in name or "\\" in name or name in (".", ".."):
                    raise ValueError(f"unsafe file name: {name!r}")
                data = bytes(content) if content is not None else b""
                if gzip_content:
                    data = gzip.compress(data, mtime=0)
                final = f"{target}/{name}"
                tmp = f"{final}.tmp-{uuid.uuid4().hex}"
                with store.open_output_stream(tmp, compression=None) as fh:
                    fh.write(data)
                store.move(tmp, final)
                sizes.append(len(data))
            yield pd.DataFrame({"written_name": pdf[name_col], "written_bytes": sizes})

    out = df.select(F.col(name_col), F.col(content_col))
    return out.mapInPandas(write, "written_name string, written_bytes long")


def read_binary_files(spark: SparkSession, directory: str, pattern: str | None = None) -> DataFrame:
    """Files of a folder with their bytes: (file_name, bytes)."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(directory).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("content").alias("bytes"))


def export_typed_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Unload to Parquet in parallel and reload with the same schema; types and bytes kept."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
