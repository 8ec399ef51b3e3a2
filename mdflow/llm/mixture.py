"""Mixing overlapping sources to target sizes with a minimum-cost flow.

A document may belong to several sources. Documents are first summed by their
membership pattern (the set of sources that hold them). A minimum-cost flow
then routes the words of each pattern to the quotas of its sources: the first
use of a word is free and every repetition costs more than the one before, so
repetitions are spread thinly before any document is used a third time. Each
group of sources that overlap, directly or through others, is one small flow
problem, and the groups are solved in parallel.

The flow says how many words of each pattern the mix takes. Every document of
the pattern is taken the whole number of times that this allows, and a seeded
choice of documents is taken once more to fill the rest. The choice needs no
global order: sums over buckets of a seeded hash show in which bucket the quota
is reached, and only the documents of that bucket are put in order.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdflow.llm.tables import saved
from mdflow.operators.graph import connected_components

BUCKETS = 4096
#: A document with more than this part of its pattern's words is placed before the small ones.
LARGE_PART = 1 / 64


def capped_targets(sources: DataFrame, size: str, weight: str, share: float, cap: float) -> DataFrame:
    """``sources`` with ``target``: ``share`` times all sizes dealt out by weight.

    A target stops at ``cap`` times the source's size; what is left over is
    dealt to the others by weight until no target is above its cap. This is a
    common level L with target = min(cap * size, L * weight), found from
    running sums over the sources in the order of cap * size / weight. The
    input has one row for each source and positive weights.
    """
    limit, order = F.col(size) * cap, Window.orderBy("_at", weight, size)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum(size).over(Window.partitionBy()) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.sum(weight).over(Window.partitionBy()) - F.coalesce(F.sum(weight).over(before), F.lit(0))))
    levels = (sources.withColumn("_limit", limit.cast("double")).withColumn("_at", F.col("_limit") / F.col(weight))
              .withColumn("_level", level))
    first = F.min(F.when(F.col("_level") <= F.col("_at"), F.struct("_at", "_level"))).over(Window.partitionBy())
    return (levels.withColumn("_first", first["_level"])
            .withColumn("target", F.coalesce(F.least("_limit", F.col("_first") * F.col(weight)), F.col("_limit")))
            .drop("_limit", "_at", "_level", "_first"))


def cheapest_flow(capacity: list[int], members: list[list[int]], quota: list[int], passes: int) -> list[int]:
    """Words to take of each pattern so that quotas are met as far as possible at least cost.

    Pattern p offers ``capacity[p]`` words in each of ``passes`` passes to the
    sources ``members[p]``; a word of pass r costs r. Successive shortest paths:
    each path starts at the pattern with the cheapest free word that reaches an
    open quota, where words already given to a source may be replaced and moved
    on to another quota.
    """
    taken, flow, left = [0] * len(capacity), defaultdict(int), list(quota)
    holders = defaultdict(list)
    for p, sources in enumerate(members):
        for s in sources:
            holders[s].append(p)
    while True:
        starts = sorted((taken[p] // c, p) for p, c in enumerate(capacity) if c and taken[p] < c * passes)
        path = None
        seen: set[int] = set()  # patterns from which no open quota was reached by an earlier, cheaper start
        for _, start in starts:
            if start in seen:
                continue
            came, queue = {("p", start): None}, [("p", start)]
            for kind, x in queue:
                if kind == "s" and left[x] > 0:
                    path = (kind, x)
                    break
                after = ([("s", s) for s in members[x]] if kind == "p"
                         else [("p", p) for p in holders[x] if flow[p, x] > 0])
                for node in after:
                    if node not in came:
                        came[node] = (kind, x)
                        queue.append(node)
            seen.update(x for kind, x in came if kind == "p")
            if path:
                break
        if not path:
            return taken
        nodes = [path]
        while came[nodes[-1]]:
            nodes.append(came[nodes[-1]])
        nodes.reverse()
        amount = min(left[path[1]], capacity[start] - taken[start] % capacity[start])
        for (kind, a), (_, b) in zip(nodes, nodes[1:], strict=False):
            if kind == "s":
                amount = min(amount, flow[b, a])
        for (kind, a), (_, b) in zip(nodes, nodes[1:], strict=False):
            if kind == "p":
                flow[a, b] += amount
            else:
                flow[b, a] -= amount
        taken[start] += amount
        left[path[1]] -= amount


def _solve(group: pd.DataFrame, passes: int) -> pd.DataFrame:
    quotas = group[group["kind"] == "quota"]
    patterns = group[group["kind"] == "pattern"].sort_values("pattern").reset_index(drop=True)
    index = {s: i for i, s in enumerate(sorted(quotas["source"]))}
    amounts = dict(zip(quotas["source"], quotas["words"], strict=True))
    members = [sorted({index[s] for s in held if s in index}) for held in patterns["held"]]
    taken = cheapest_flow([int(x) for x in patterns["words"]], members, [int(amounts[s]) for s in index], passes)
    return pd.DataFrame({"pattern": patterns["pattern"], "quota": pd.Series(taken, dtype="int64")})


def mix_sources(docs: DataFrame, targets: DataFrame, size: str = "size", members: str = "members",
                passes: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` with ``copies``: how many times the mix takes each document (0 to ``passes``).

    ``members`` is an array with the sources of a document, null for the
    unnamed source; ``targets`` has source and target (words). A source without a target takes
    nothing. A document without words, or with a null size, is taken
    ``passes`` times at most and adds nothing. Equal rows are taken alike, and
    the same rows and seed give the same mix. A target that its sources cannot
    reach in ``passes`` passes is filled as far as they go.
    """
    # A leading mark keeps the unnamed source apart from any real name.
    named = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("-"))
    docs = docs.drop("copies")
    rows = (docs.withColumn("_size", F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long"))
            .withColumn("_held", F.array_sort(F.array_distinct(F.transform(F.coalesce(members, F.array()), named))))
            .withColumn("_pattern", F.sha2(F.concat_ws("\u0000", "_held"), 256))
            .withColumn("_hash", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])))
    patterns = saved(rows.groupBy("_pattern").agg(
        F.first("_held").alias("held"), F.sum("_size").alias("words")), "mix-patterns")
    quotas = saved(targets.select(named(F.col("source")).alias("source"),
                                  F.round("target").cast("long").alias("words")), "mix-quotas")

    overlaps = patterns.filter(F.size("held") > 1).select(
        F.col("held")[0].alias("src"), F.explode("held").alias("dst"))
    groups = connected_components(overlaps).withColumnRenamed("vertex", "source")
    grouped = lambda df: df.join(groups, "source", "left").withColumn("component", F.coalesce("component", "source"))
    problem = grouped(patterns.withColumn("source", F.col("held")[0])).select(
        "component", F.lit("pattern").alias("kind"), F.col("_pattern").alias("pattern"), "held",
        F.lit(None).cast("string").alias("source"), "words").unionByName(grouped(quotas).select(
            "component", F.lit("quota").alias("kind"), F.lit(None).cast("string").alias("pattern"),
            F.lit(None).cast("array<string>").alias("held"), "source", "words"))
    taken = problem.filter(F.col("component").isNotNull()).groupBy("component").applyInPandas(
        lambda g: _solve(g, passes), "pattern string, quota long").withColumnRenamed("pattern", "_pattern")
    plan = saved(patterns.join(taken, "_pattern", "left").select(
        "_pattern", F.greatest("words", F.lit(1)).alias("_words"), F.coalesce("quota", F.lit(0)).alias("_quota"))
        .withColumn("_base", F.expr("_quota div _words"))
        .withColumn("_more", F.col("_quota") - F.col("_base") * F.col("_words")), "mix-plan")

    rows = rows.join(plan, "_pattern").withColumn("_large", F.col("_size") > F.col("_words") * LARGE_PART)
    # Large documents first: fewer than 1 / LARGE_PART rows for each pattern.
    by_hash = Window.partitionBy("_pattern").orderBy("_hash").rangeBetween(Window.unboundedPreceding, 0)
    large = (rows.filter("_large").select("_pattern", "_hash", "_size", "_words", "_more")
             .withColumn("_until", F.sum("_size").over(by_hash))
             .withColumn("_all", F.sum("_size").over(Window.partitionBy("_pattern")))
             .filter(F.col("_until") - F.col("_size") / 2 <= F.col("_all") * F.col("_more") / F.col("_words")))
    large = saved(large.groupBy("_pattern", "_hash").agg(F.sum("_size").alias("_extra")), "mix-large")
    rest = (plan.join(large.groupBy("_pattern").agg(F.sum("_extra").alias("_done")), "_pattern", "left")
            .select("_pattern", (F.col("_more") - F.coalesce("_done", F.lit(0))).alias("_rest")))

    bucket = F.pmod(F.col("_hash"), F.lit(BUCKETS))
    in_order = Window.partitionBy("_pattern").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    last = (rows.filter("not _large").groupBy("_pattern", bucket.alias("_bucket")).agg(F.sum("_size").alias("_sum"))
            .withColumn("_until", F.sum("_sum").over(in_order)).join(rest, "_pattern")
            .withColumn("_left", F.col("_rest") - (F.col("_until") - F.col("_sum")))
            .filter("_until >= _rest").groupBy("_pattern")
            .agg(F.min(F.struct("_bucket", "_left")).alias("_last")))
    limits = saved(plan.select("_pattern").join(last, "_pattern", "left").join(rest, "_pattern").select(
        "_pattern", F.coalesce("_last._bucket", F.when(F.col("_rest") > 0, BUCKETS).otherwise(-1)).alias("_bucket"),
        F.coalesce("_last._left", F.lit(0)).alias("_left")), "mix-limits")
    within = Window.partitionBy("_pattern").orderBy("_hash").rangeBetween(Window.unboundedPreceding, 0)
    edge = (rows.filter("not _large").select("_pattern", "_hash", "_size", bucket.alias("_bucket"))
            .join(limits, ["_pattern", "_bucket"]).withColumn("_until", F.sum("_size").over(within))
            .filter(F.col("_until") - F.col("_size") / 2 <= F.col("_left")))
    chosen = edge.select("_pattern", "_hash").union(large.select("_pattern", "_hash")).distinct().withColumn(
        "_chosen", F.lit(1))

    more = F.when(F.col("_large"), 0).otherwise((bucket < F.col("_bucket")).cast("int"))
    return (rows.join(limits, "_pattern").join(chosen, ["_pattern", "_hash"], "left")
            .withColumn("copies", F.least(F.lit(passes), F.col("_base") + F.greatest(
                F.coalesce("_chosen", F.lit(0)), more)).cast("int"))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "copies"))
