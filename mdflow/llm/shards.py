"""Texts dealt to shards of bounded size, for jobs that pass over the corpus several times."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdflow.llm.tables import saved

FACTOR = 6364136223846793005


@dataclass(frozen=True)
class Sharded:
    """``rows`` has key, n_bytes, digest, row, copies and first for each text; exact copies share
    ``first``, and copies is null for texts that are too short to take part. ``texts`` has shard,
    row, key and content of those that do. ``skipped`` names, for each shard, the copies to leave out."""

    rows: DataFrame
    texts: DataFrame
    skipped: DataFrame
    shards: int


def deal_texts(docs: DataFrame, key: str, text: str, least_bytes: int, shard_bytes: int, size: Column | None = None) -> Sharded:
    """A shard is drawn from a hash of the key and the text, so copies of one text spread over all shards.

    ``size`` may measure the text ``content``; ``rows`` then has it as size.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), content.alias("content")).withColumn(
        "n_bytes", F.octet_length("content").cast("long")).withColumn(
        "digest", F.sha2("content", 256)).withColumn("row", F.xxhash64("key", "digest"))
    measured = [] if size is None else [size.alias("size")]
    small = saved(rows.select("key", "n_bytes", "digest", "row", *measured), "text-rows")
    shards = max(1, -(-small.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0] // shard_bytes))
    takes_part = F.col("n_bytes") >= least_bytes
    copies = saved(small.filter(takes_part).groupBy("digest").agg(F.count("*").alias("copies"), F.min("row").alias("first")), "text-copies")
    counted = small.join(copies, "digest", "left")
    skipped = rows_by_shard(counted.filter("copies > 1 AND row != first"), shards)
    return Sharded(counted, rows.filter(takes_part).select(_shard(shards), "row", "key", "content"), skipped, shards)


def _shard(shards: int) -> Column:
    """Another hash than ``row``, so that rows with one number are only mistaken for another if they also share a shard."""
    return F.pmod(F.xxhash64(F.lit(1), "key", "digest"), F.lit(shards)).cast("int").alias("shard")


def rows_by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """(shard, names): the 64-bit numbers of ``rows`` for each shard, joined with their high bytes first."""
    return rows.groupBy(_shard(shards)).agg(F.unhex(F.array_join(F.collect_set(F.lpad(F.hex("row"), 16, "0")), "")).alias("names"))


def kept_texts(texts: pd.DataFrame, skipped: bytes) -> pd.DataFrame:
    """The texts of a shard without the copies to leave out, always in the same order."""
    return texts[~texts["row"].isin(np.frombuffer(skipped, ">i8"))].drop_duplicates("row").sort_values("row")


def bucket_borders(buckets: int) -> np.ndarray:
    """Where 64-bit names are parted to fall into ``buckets`` equal ranges."""
    return np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
