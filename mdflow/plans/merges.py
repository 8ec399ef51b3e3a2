"""Today's enterprise id of every id that merges have retired.

A merge says that one id became another. Merges form chains, and at times run in
a circle. Chains are followed by doubling: after k rounds each id knows where
2^k steps lead and which of the merges on the way is the latest, so long chains
take few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.catalog import saved
from mdflow.operators.relational import skew_join


def counting_merges(merges: DataFrame) -> DataFrame:
    """(id, next, ts): the merge that counts for each retired id: the latest, of equals the least surviving id."""
    present = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    rows = merges.filter(present("retired_ent_id") & present("surviving_ent_id") & (F.col("retired_ent_id") != F.col("surviving_ent_id")))
    latest = rows.groupBy("retired_ent_id", "surviving_ent_id").agg(F.max("merged_ts").alias("ts"))
    best = latest.groupBy("retired_ent_id").agg(F.max("ts").alias("ts"))
    return (latest.join(best.withColumnRenamed("ts", "last"), "retired_ent_id").filter(F.col("ts").eqNullSafe(F.col("last")))
            .groupBy(F.col("retired_ent_id").alias("id")).agg(F.min("surviving_ent_id").alias("next"), F.first("ts").alias("ts")))


def _later(a: str, b: str) -> F.Column:
    """The merge (ts, id) that decides a circle: the later one, of equals the one with the least id."""
    a, b = F.col(a), F.col(b)
    tie = a["ts"].eqNullSafe(b["ts"]) & (a["id"] <= b["id"])
    return F.when(b.isNull() | tie | (b["ts"].isNull() & a["ts"].isNotNull()) | F.coalesce(a["ts"] > b["ts"], F.lit(False)), a).otherwise(b)


def current_ids(merges: DataFrame) -> DataFrame:
    """(id, current) for every retired id. Ids in a circle, or leading into one, get the surviving id of its latest merge."""
    steps = saved(counting_merges(merges).select("id", "next", F.struct("ts", F.col("next").alias("id")).alias("best")), "merges")
    reach, count = 1, steps.count()
    while True:
        onward = steps.select(F.col("id").alias("_at"), F.col("next").alias("_next"), F.col("best").alias("_best"))
        joined = steps.join(onward, F.col("next") == F.col("_at"), "left")
        if reach > count:  # whoever can still go on is in a circle, and has seen all of it from there
            return joined.select("id", F.when(F.col("_at").isNull(), F.col("next")).otherwise(F.col("_best.id")).alias("current"))
        steps = saved(joined.select("id", F.coalesce("_next", "next").alias("next"), _later("best", "_best").alias("best")), "merges")
        reach *= 2


def rekeyed(facts: DataFrame, merges: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """``facts`` with current_ent_id; ids that were never retired, and NULL, stay."""
    ids = current_ids(merges).select(F.col("id").alias("_id"), "current")
    # A row without an id gets one that nobody has, so that such rows do not meet in one task.
    own = F.coalesce("ent_id", F.concat(F.lit("\0"), F.xxhash64(*facts.columns).cast("string")))
    return skew_join(facts.withColumn("_id", own), ids, ["_id"], "left", hot_rows).withColumn(
        "current_ent_id", F.coalesce("current", "ent_id")).drop("_id", "current")


def consolidated(people: DataFrame, merges: DataFrame, ids: list[str]) -> DataFrame:
    """One row for each current id that rows of ``people`` lead to, and entities, the number of ids that they came under.

    Each of ``ids`` is the greatest among a person's rows. All other columns are those of one
    row: rows under the current id come first, then the greatest values in column order, NULL least.
    """
    rest = [c for c in people.columns if c not in ("ent_id", *ids)]
    rows = rekeyed(people.filter(F.col("ent_id").isNotNull()), merges)
    best = F.max(F.struct((F.col("ent_id") == F.col("current_ent_id")).alias("_own"), *rest)).alias("_best")
    found = rows.groupBy(F.col("current_ent_id").alias("_current")).agg(best, *[F.max(c).alias(c) for c in ids], F.countDistinct("ent_id").alias("entities"))
    value = lambda c: F.col("_current").alias(c) if c == "ent_id" else F.col(c) if c in ids else F.col(f"_best.{c}")
    return found.select(*[value(c) for c in people.columns], "entities")
