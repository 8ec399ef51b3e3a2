"""Relational building blocks: joins, first-row-per-key, pivots and unions.

Design rules that hold throughout:

* Which side of a join is broadcast is left to Spark, which knows the sizes.
* A key that may hold a large share of the rows (a placeholder id, one busy
  person) is never left to one task: hot keys are found with a cheap
  pre-aggregation and salted (:func:`skew_join`), and "first row per key" is a
  partial aggregation (:func:`keep_first`) instead of a window over the group.
* NULL-safe semantics are explicit: ``eqNullSafe`` where NULLs must match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdflow.catalog import shared_dir


def hot_keys(df: DataFrame, keys: list[str], min_rows: int,
             expected_hits: int = 100, seed: int = 17) -> DataFrame:
    """Keys holding about ``min_rows`` rows or more, found by a partial aggregation.

    When ``min_rows`` is large the keys are counted on a Bernoulli sample of
    ``expected_hits / min_rows`` of the rows, so a key at the threshold is
    expected ``expected_hits`` times and is kept from half that; the sample
    keeps the pre-aggregation from shuffling every distinct key of a
    high-cardinality column. Salting a key that is not hot, or missing one
    just under the threshold, changes only how work is spread, never the
    join's result. There are at most as many hot keys as ``min_rows`` goes into
    the rows. Keys with a NULL part are never hot (they match nothing).
    """
    fraction = expected_hits / min_rows if min_rows > 0 else 1.0
    if fraction < 1.0:
        df, min_rows = df.sample(False, fraction, seed), max(1, expected_hits // 2)
    counts = df.groupBy(*keys).count()
    for k in keys:
        counts = counts.filter(F.col(k).isNotNull())
    return counts.filter(F.col("count") >= min_rows).select(*keys)


def skew_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
              hot_rows: int = 1_000_000, salts: int = 32, hot: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``keys`` that splits hot left-side keys across ``salts`` tasks.

    Left rows of a hot key get a deterministic salt from a hash of the row (so
    a retried task reproduces it); right rows of that key are replicated once
    per salt. Every left row still meets every matching right row exactly
    once, so inner, left, semi and anti joins keep their exact results.
    The salt hashes every column of ``left``, so project it to the columns
    the result needs before calling, or the scan reads them all. ``hot`` may
    pass a key list (from :func:`hot_keys`) shared by several joins on the
    same input; any list keeps the result exact.
    """
    if hot is None:
        hot = hot_keys(left, keys, hot_rows)
    hot = hot.withColumn("_hot", F.lit(True))
    salt_expr = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts))
    lft = (left.join(hot, keys, "left")
           .withColumn("_salt", F.when(F.col("_hot"), salt_expr).otherwise(F.lit(0)).cast("long"))
           .drop("_hot"))
    rgt = (right.join(hot, keys, "left")
           .withColumn("_salt", F.explode(F.when(
               F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<long>"))
               .otherwise(F.array(F.lit(0).cast("long")))))
           .drop("_hot"))
    return lft.join(rgt, [*keys, "_salt"], how).drop("_salt")


def both_skew_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", hot_rows: int = 1_000_000,
                   salts: int = 32, hot: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Inner or left equi-join that splits keys that are hot on either side.

    Rows of a hot key are dealt to ``salts`` parts of their own side, and copied once
    for each part of the other side, so every pair still meets exactly once. In a left
    join, a copy that meets nothing in its part is dropped if its key is hot on the
    right: such a key has rows there, and the row's other copies meet them.
    ``hot`` may pass the hot keys of both sides, where they are known for less than a
    count over the sides; those of the right side must occur there.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot split both sides of a {how} join")
    marked = [h.withColumn(f"_hot{side}", F.lit(True)) for side, h in enumerate(hot or [hot_keys(df, keys, hot_rows) for df in (left, right)])]
    known = marked[0].join(marked[1], keys, "full")
    spread = F.sequence(F.lit(0), F.lit(salts - 1))

    def dealt(df: DataFrame, side: int) -> DataFrame:
        own = F.when(F.col(f"_hot{side}"), F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int")).otherwise(0)
        copies = F.when(F.col(f"_hot{1 - side}"), spread).otherwise(F.array(F.lit(0)))
        return df.join(known, keys, "left").withColumn(f"_salt{side}", own).withColumn(f"_salt{1 - side}", F.explode(copies)).drop("_hot0")

    joined = dealt(left, 0).join(dealt(right, 1).drop("_hot1").withColumn("_met", F.lit(True)), [*keys, "_salt0", "_salt1"], how)
    return joined.filter(F.col("_met").isNotNull() | F.col("_hot1").isNull()).drop("_salt0", "_salt1", "_hot1", "_met")


def asc_nulls_last_key(c: Column) -> list[Column]:
    """Struct fields that sort a column ascending with NULLs last under ``min``."""
    return [c.isNull(), c]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the least by ``order`` (a list of ascending sort fields).

    Implemented as ``min(struct(order..., row...))`` so Spark aggregates
    partially on the map side; a hot key does not end up as one large window
    group. Build NULLs-last or descending orders with the sort-field helpers.
    """
    payload = [c for c in df.columns if c not in keys]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c) for c in payload]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload]).select(*df.columns)


def pivot_max(df: DataFrame, group_cols: list[str], value: str, cases: dict[str, Column]) -> DataFrame:
    """Long to wide: for each output column, the greatest ``value`` among rows meeting its case.

    Strings compare by binary order ('M9' beats 'M10'); NULL values are
    ignored and a group without a matching row gets NULL.
    """
    aggs = [F.max(F.when(cond, F.col(value))).alias(name) for name, cond in cases.items()]
    return df.groupBy(*group_cols).agg(*aggs)


def pivot_min(df: DataFrame, group_cols: list[str], value: str, cases: dict[str, Column]) -> DataFrame:
    """Like :func:`pivot_max`, taking the least value."""
    aggs = [F.min(F.when(cond, F.col(value))).alias(name) for name, cond in cases.items()]
    return df.groupBy(*group_cols).agg(*aggs)


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Append results by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def either_key_join(facts: DataFrame, masters: DataFrame, key_a: tuple[str, str],
                    key_b: tuple[str, str], hot_rows: int = 1_000_000) -> DataFrame:
    """Left join on ``fact.a = master.a OR fact.b = master.b`` without a nested loop.

    Facts and masters become one row for each of their keys, and all meet in
    one equi-join. A pair matching on both keys appears once; a fact that
    matches on neither (NULL counts as no match) keeps one row with NULL master
    columns; repeated facts and masters multiply as pairs. ``_via`` names the
    key that matched, A or B. Keys are compared as text. Master columns must
    not clash with fact columns.
    """
    def by_key(df: DataFrame, a: str, b: str) -> DataFrame:
        keys = [F.struct(F.lit(k).alias("kind"), F.col(c).cast("string").alias("key")) for k, c in (("A", a), ("B", b))]
        return df.withColumn("_k", F.explode(F.array(*keys))).withColumns({"_kind": F.col("_k.kind"), "_key": F.col("_k.key")}).drop("_k")

    (fa, ma), (fb, mb) = key_a, key_b
    left = by_key(facts.withColumn("_fact", F.monotonically_increasing_id()), fa, fb)
    right = by_key(masters, ma, mb).filter(F.col("_key").isNotNull()).withColumn("_found", F.lit(True))
    joined = skew_join(left, right, ["_kind", "_key"], "left", hot_rows)
    found = F.coalesce("_found", F.lit(False))
    matched = joined.withColumn("_any", F.max(found).over(Window.partitionBy("_fact")))
    twice = (F.col("_kind") == "B") & F.coalesce(F.col(fa) == F.col(ma), F.lit(False))
    kept = matched.filter((found & ~twice) | (~F.col("_any") & (F.col("_kind") == "A")))
    return kept.select(*facts.columns, *masters.columns, F.when(found, F.col("_kind")).alias("_via"))


def union_priority(tiers: list[DataFrame], row_id: str) -> DataFrame:
    """Each row once, from the lowest-numbered tier it appears in.

    Tiers carry a ``tier`` column; the choice is a partial aggregation on the
    row id, so no tier's hot key concentrates work in one task.
    """
    tagged = union_all(tiers)
    payload = [c for c in tagged.columns if c not in (row_id, "tier")]
    agg = tagged.groupBy(row_id).agg(F.min(F.struct("tier", *payload)).alias("_m"))
    return agg.select(row_id, F.col("_m.tier").alias("tier"), *[F.col(f"_m.{c}").alias(c) for c in payload])


def with_running_totals(df: DataFrame, order: list[str], weight: Column | None = None,
                        partitions: int | None = None) -> DataFrame:
    """Add ``_index`` (0-based position) and ``_cum`` (inclusive running weight) in ``order``.

    Global order without a single-task window: rows are range-partitioned on
    the order columns and the assignment is frozen with a reliable checkpoint;
    per-partition totals (a table of one row per partition) are prefix-summed
    and added to running sums computed within each partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = weight if weight is not None else F.lit(0)
    ranged = (df.withColumn("_w", w.cast("long"))
              .repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order])
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.sum("_w").alias("_s"))
    pw = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(pw), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(pw), F.lit(0)).alias("_s0"))
    # One row per partition: bounded by the partition count.
    joined = ranged.join(F.broadcast(offsets), "_part")
    inner = Window.partitionBy("_part").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    frame = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (joined
            .withColumn("_index", F.col("_n0") + F.row_number().over(inner) - 1)
            .withColumn("_cum", F.col("_s0") + F.sum("_w").over(frame))
            .drop("_part", "_n0", "_s0", "_w"))


def balanced_buckets(df: DataFrame, order: str, weight: Column, n: int) -> DataFrame:
    """Contiguous buckets of near-equal weight in ``order``.

    bucket = trunc((s - 0.01) / (W / n)) with s the inclusive running weight
    and W the total, evaluated exactly in integers as
    ((100 s - 1) n) div (100 W).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    ranked = with_running_totals(df.withColumn("weight", weight.cast("long")), [order], F.col("weight"))
    # The total is one number: a small summary that may reach the driver.
    total = ranked.agg(F.sum("weight")).first()[0] or 0
    if total <= 0:
        bucket = F.lit(0)
    else:
        # Exact integer division (``div`` truncates toward zero, as the definition asks).
        bucket = F.expr(f"((CAST(_cum AS DECIMAL(38,0)) * 100 - 1) * {int(n)}) "
                        f"div CAST({int(total) * 100} AS DECIMAL(38,0))")
    return ranked.withColumn("bucket", bucket.cast("int")).drop("_cum", "_index")


def bucket_bounds(buckets: DataFrame, key: str, weight: str) -> DataFrame:
    """First key, last key, total weight and row count of each bucket."""
    return buckets.groupBy("bucket").agg(
        F.min(key).alias("first_key"), F.max(key).alias("last_key"),
        F.sum(weight).cast("long").alias("total_weight"), F.count("*").alias("rows"))


def assign_surrogate_keys(df: DataFrame, order: list[str], start: int, key: str = "sk") -> DataFrame:
    """Unique increasing keys start, start+1, ... in ``order``; the other columns decide ties.

    With them in the range key, rows that are equal in ``order`` spread over several tasks.
    """
    ranked = with_running_totals(df, [*order, *(c for c in df.columns if c not in order)])
    return ranked.select((F.lit(start) + F.col("_index")).cast("long").alias(key), *df.columns)
