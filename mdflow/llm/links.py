"""Components of links, within one task and over all."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.llm.tables import saved
from mdflow.operators.graph import connected_components


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers long."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def unite(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` after linking each i with its j: every item has the least item of its component.

    ``labels`` starts as 0, 1, 2, ... and may be passed on from call to call.
    """
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            above = labels[labels]
            if np.array_equal(above, labels):
                break
            labels = above


def component_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component_id): the least ``least`` among all vertices that ``edges`` (src, dst) join.

    ``vertices`` has vertex and least, one row for each vertex.
    """
    groups = connected_components(edges).withColumnRenamed("vertex", "_linked")
    named = saved(vertices.join(groups, F.col("vertex") == F.col("_linked"), "left").select(
        "vertex", "least", F.coalesce("component", "vertex").alias("component")), "components")
    return named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("vertex", "component_id")
