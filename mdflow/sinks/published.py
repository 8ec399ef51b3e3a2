"""Named files that appear all at once.

Spark names the files it writes itself. Where readers expect a file under a given
name, tasks write it into a hidden folder and return one row for each file. When
all have ended, one rename makes the folder visible, together with the list of its
files. A run that stops earlier leaves nothing to be seen, and a repeated task
replaces its own files only.

Every export is a new folder, and in it every file has a folder of its own, named
by its key. So neither an earlier export nor a second file of the same name is ever
overwritten. Folders may be paths or uris of any file system that all executors reach.
"""

from __future__ import annotations

import gzip
import os
import posixpath
import shutil
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.sinks import fs
from mdflow.sinks.files import file_system

LISTED = "key long, name string, path string, size long"
PARTS = "parts"


@dataclass(frozen=True)
class Export:
    """A published folder and the (key, name, path, size) of its files."""

    folder: str
    files: DataFrame

    def contents(self) -> DataFrame:
        """The files with their bytes."""
        found = self.files.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.folder)
        empty = F.when(F.col("size") == 0, F.lit(b""))  # Spark skips files without bytes
        return self.files.join(found.select("path", "content"), "path", "left").withColumn("bytes", F.coalesce("content", empty)).drop("content")


def safe_name(name: Column) -> Column:
    """Whether a file can have this name: not null or empty, and no step to another folder."""
    return F.coalesce(~name.rlike(r"[/\\\x00]") & ~name.isin("", ".", ".."), F.lit(False))


def _put(folder: str, key: int, name: str, fill: Callable) -> tuple[int, str, str, int]:
    """Write ``folder``/``key``/``name`` under a hidden name first; its row in the list."""
    if not name or name in (".", "..") or set(name) & {"/", "\\", "\0"}:
        raise ValueError(f"unsafe file name: {name!r}")
    store, root = file_system(folder)
    target = posixpath.join(root, str(key))
    store.create_dir(target, recursive=True)
    hidden, final = (posixpath.join(target, n) for n in (f".{uuid.uuid4().hex}", name))
    with store.open_output_stream(hidden, compression=None) as out:
        fill(out)
    store.move(hidden, final)
    return int(key), name, f"{key}/{name}", store.get_file_info(final).size


def _publish(spark: SparkSession, directory: str, write: Callable[[str], DataFrame]) -> Export:
    """Run ``write``, which returns the list of the files it puts in the folder it is given, and make them visible."""
    name = f"export-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    hidden, final = os.path.join(directory, f"_{name}"), os.path.join(directory, name)
    write(hidden).write.parquet(os.path.join(hidden, "_files"))
    fs.delete(spark, os.path.join(hidden, PARTS))
    fs.rename(spark, hidden, final)
    listed = spark.read.schema(LISTED).parquet(os.path.join(final, "_files"))
    return Export(final, listed.withColumn("path", F.concat(F.lit(fs.qualified(spark, final) + "/"), "path")))


def publish_contents(files: DataFrame, directory: str, key: str, name: str, content: str, compress: bool = False) -> Export:
    """Write the bytes of each row to a file of its own, gzip-compressed on request.

    Keys are whole numbers and unique; a null content gives an empty file.
    """

    def write(folder: str) -> DataFrame:
        def put(batches):
            for batch in batches:
                contents = [bytes(c) if c is not None else b"" for c in batch["content"]]
                yield pd.DataFrame([_put(folder, k, n, lambda out, c=c: out.write(gzip.compress(c, mtime=0) if compress else c))
                                    for k, n, c in zip(batch["key"], batch["name"], contents, strict=True)], columns=["key", "name", "path", "size"])

        return files.select(F.col(key).alias("key"), F.col(name).alias("name"), F.col(content).alias("content")).mapInPandas(put, LISTED)

    return _publish(files.sparkSession, directory, write)


def publish_lines(lines: DataFrame, files: DataFrame, directory: str) -> Export:
    """Write each of ``files`` (key, name, compress) with its ``lines`` (key, value).

    All tasks write parts of all files, compressed where asked. Then one task for
    each file joins its parts as they are, which gzip allows. A file without lines is empty.
    """
    spark = lines.sparkSession

    def write(folder: str) -> DataFrame:
        parts_dir = os.path.join(folder, PARTS)
        for compress, codec in ((True, "gzip"), (False, "none")):
            chosen = files.filter(F.col("compress") == compress).select("key")
            lines.join(chosen, "key", "left_semi").select("key", "value").write.option("compression", codec).partitionBy("key").text(
                os.path.join(parts_dir, codec))
        parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(parts_dir)
        parts = parts.select("path", F.regexp_extract("path", r"/key=(-?\d+)/[^/]*$", 1).cast("long").alias("key"))
        listed = files.join(parts.groupBy("key").agg(F.sort_array(F.collect_list("path")).alias("parts")), "key", "left")

        def put(batches):
            for batch in batches:
                rows = []
                for key, name, compress, paths in zip(batch["key"], batch["name"], batch["compress"], batch["parts"], strict=True):
                    def fill(out, paths=paths, compress=compress):
                        for path in paths if paths is not None else ():
                            store, at = file_system(path)
                            with store.open_input_stream(at, compression=None) as part:
                                shutil.copyfileobj(part, out, 8 << 20)
                        if paths is None and compress:
                            out.write(gzip.compress(b"", mtime=0))

                    rows.append(_put(folder, key, name, fill))
                yield pd.DataFrame(rows, columns=["key", "name", "path", "size"])

        return listed.select("key", "name", "compress", "parts").repartition(spark.sparkContext.defaultParallelism, "key").mapInPandas(put, LISTED)

    return _publish(spark, directory, write)

