"""Connected components of an undirected edge list by iterative min-label propagation.

Every vertex starts labelled with itself; each round, a vertex takes the least
label among itself and its neighbours (a ``groupBy`` with ``min``, which
aggregates partially, so a vertex with many edges is not one task's work).
Rounds repeat until no label changes. Each round's labels are written and read
again, so lineage stays short and a lost executor only redoes one round. Both label lookups are salted joins: the label of a giant
component, or a vertex with very many edges, is a hot key that would
otherwise land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.catalog import saved
from mdflow.operators.relational import skew_join


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         hot_rows: int = 1_000_000) -> DataFrame:
    """(vertex, component) where component is the least vertex id linked to it by a chain.

    Labels only ever get smaller, so the rounds end.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    und = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = saved(und, "edges")
    labels = und.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label"))
    labels = saved(labels.select(F.col("a").alias("v"), "label"), "labels")
    while True:
        # Pointer jumping: each vertex looks at its neighbours' labels and at its label's label.
        lookup = labels.select(F.col("v").alias("_k"), F.col("label").alias("cand"))
        via_edges = skew_join(und.select(F.col("a").alias("v"), F.col("b").alias("_k")), lookup,
                              ["_k"], "inner", hot_rows).select("v", "cand")
        via_label = skew_join(labels.select("v", F.col("label").alias("_k")), lookup,
                              ["_k"], "inner", hot_rows).select("v", "cand")
        cands = via_edges.unionByName(via_label).unionByName(labels.select("v", F.col("label").alias("cand")))
        new = saved(cands.groupBy("v").agg(F.min("cand").alias("label")), "labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
