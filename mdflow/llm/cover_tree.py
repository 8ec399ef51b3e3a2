"""Near-duplicate vectors with exact thresholds, by joint descent through cover trees.

Vectors are compared within a group by cosine. On the unit sphere that is a
distance, so bounds from the triangle inequality hold. A group is cut into
blocks of bounded size, and every pair of blocks is one task's work, so a group
that holds a third of all vectors is spread over many tasks. In each task a cover
tree is built for either block: levels of centres with halving radii, where each
centre stands for the vectors around it. Pairs of nodes are followed from the
top. A pair whose centres lie farther apart than the threshold and both covering
radii is pruned; a pair that is closer than the threshold even at its farthest
ends is linked as a whole; all others are opened. The last level compares
cosines in double precision.

Tasks return the number of links of each vector and a spanning forest, never the
pairs. Exact copies are one vertex, so a vector that occurs very often costs
nothing more. Exact comparison of vectors without any clusters takes time in
proportion to the square of the group's size, with or without a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.llm.links import component_ids, ranges, unite
from mdflow.llm.tables import saved

BLOCK = 8192
RADII = (1.0, 0.5, 0.25, 0.125, 0.0625)
TILE = 1024
STEP_PAIRS = 1 << 17
#: Room for rounding in bounds; cosines themselves are compared as they are.
SLACK = 1e-7


class CoverTree:
    """Points in tree order; each level has the first point of every node, its centre, and its covering radius."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        starts = np.zeros(min(1, len(points)), np.int64)
        for radius in RADII:
            new: list[int] = []
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(points)], strict=True):
                left, ordered = self.order[start:end], []
                at = start
                while len(left):  # the first one left is a centre and takes all within the radius
                    near = points[left] @ points[left[0]] >= 1 - radius * radius / 2 if len(left) > 1 else np.ones(1, bool)
                    near[0] = True
                    new.append(at)
                    ordered.append(left[near])
                    at += len(ordered[-1])
                    left = left[~near]
                self.order[start:end] = np.concatenate(ordered)
            starts = np.array(new, np.int64)
            self.levels.append((starts, np.empty(0)))
        self.points = points[self.order]
        self.levels = [(s, self._radii(s)) for s, _ in self.levels]
        self.levels.append((np.arange(len(points)), np.zeros(len(points))))

    def _radii(self, starts: np.ndarray) -> np.ndarray:
        centres = np.repeat(starts, np.diff(np.append(starts, len(self.points))))
        apart = np.linalg.norm(self.points - self.points[centres], axis=1)
        return np.maximum.reduceat(apart, starts) if len(starts) else np.empty(0)

    def ends(self, level: int) -> np.ndarray:
        return np.append(self.levels[level][0][1:], len(self.points))


def _open(tree: CoverTree, level: int, nodes: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Children of ``nodes``, each with its partner from ``other``."""
    below = tree.levels[level + 1][0]
    first = np.searchsorted(below, tree.levels[level][0][nodes])
    counts = np.searchsorted(below, tree.ends(level)[nodes]) - first
    return ranges(first, counts), np.repeat(other, counts)


def linked_ranges(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, end, start, end) of ranges of points of both trees that are linked throughout.

    Each linked pair of points lies in exactly one pair of ranges.
    """
    reach = math.sqrt(2 - 2 * cosine)
    tops_a, tops_b = a.levels[0][0], b.levels[0][0]
    stack = []
    for i in range(0, len(tops_a), TILE):
        for j in range(0, len(tops_b), TILE):
            near = a.points[tops_a[i:i + TILE]] @ b.points[tops_b[j:j + TILE]].T
            most = reach + a.levels[0][1][i:i + TILE, None] + b.levels[0][1][None, j:j + TILE] + SLACK
            rows, columns = np.nonzero(np.sqrt(np.maximum(0, 2 - 2 * near)) <= most)
            stack.append((0, rows + i, columns + j))
    while stack:
        level, i, j = stack.pop()
        if len(i) > STEP_PAIRS:
            stack += [(level, i[k:k + STEP_PAIRS], j[k:k + STEP_PAIRS]) for k in range(0, len(i), STEP_PAIRS)]
            continue
        (starts_a, radii_a), (starts_b, radii_b) = a.levels[level], b.levels[level]
        cosines = np.einsum("ij,ij->i", a.points[starts_a[i]], b.points[starts_b[j]])
        if level == len(RADII):
            whole, more = cosines >= cosine, np.zeros(len(i), bool)
        else:
            apart, covered = np.sqrt(np.maximum(0, 2 - 2 * cosines)), radii_a[i] + radii_b[j]
            whole = apart + covered <= reach - SLACK
            more = ~whole & (apart <= reach + covered + SLACK)
        if whole.any():
            yield starts_a[i[whole]], a.ends(level)[i[whole]], starts_b[j[whole]], b.ends(level)[j[whole]]
        if more.any():
            below_a, partners = _open(a, level, i[more], j[more])
            below_b, below_a = _open(b, level, partners, below_a)
            stack.append((level + 1, below_a, below_b))


def _sums(starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each place, the sum of the values of all ranges over it."""
    steps = np.bincount(starts, values, size + 1) - np.bincount(ends, values, size + 1)
    return np.cumsum(steps)[:size].round().astype(np.int64)


def compare_blocks(a: CoverTree, b: CoverTree, weights_a: np.ndarray, weights_b: np.ndarray, cosine: float,
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight linked to each point of a, the same for b, and labels that join the points of a, then b."""
    n, m = len(a.points), len(b.points)
    links_a, links_b, labels = np.zeros(n, np.int64), np.zeros(m, np.int64), np.arange(n + m)
    total_a, total_b = np.append(0, np.cumsum(weights_a)), np.append(0, np.cumsum(weights_b))
    for from_a, to_a, from_b, to_b in linked_ranges(a, b, cosine):
        links_a += _sums(from_a, to_a, total_b[to_b] - total_b[from_b], n)
        links_b += _sums(from_b, to_b, total_a[to_a] - total_a[from_a], m)
        labels = unite(labels, from_a, n + from_b)
        for first, last, shift in ((from_a, to_a, 0), (from_b, to_b, n)):  # all of a range is joined to its first point
            wide = last - first > 1
            starts, stops = np.unique(np.stack([first[wide], last[wide]]), axis=1)
            labels = unite(labels, shift + np.repeat(starts, stops - starts), shift + ranges(starts, stops - starts))
    return links_a, links_b, labels


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                 cosine: float = 0.98, block: int = BLOCK) -> DataFrame:
    """(key, n_links, component_id, kept): links of each vector to others of its group with at least this cosine.

    ``component_id`` is the least key reachable by links; ``kept`` marks the row
    with that key. A vector links with nothing if it or its group is null, or if
    it is all zero, empty, or holds a null, an infinite or an undefined number.
    Vectors of different lengths are never compared. Each repeated row counts as a vector.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    sound = F.coalesce(F.col("group").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Two hashes tell vectors apart; rows that link with nothing are spread by their key.
    rows = rows.withColumn("name", F.when(sound, F.xxhash64("group", "vector"))).withColumn(
        "check", F.when(sound, F.xxhash64(F.lit(1), "group", "vector")).otherwise(F.xxhash64("key")))
    points = saved(rows.filter(sound).groupBy("name", "check").agg(
        F.first("group").alias("group"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("key").alias("least"))
        .withColumn("group", F.xxhash64("group", F.size("vector"))).withColumn("point", F.monotonically_increasing_id()), "vectors")
    blocks = points.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    dealt = (points.join(blocks, "group").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "point", "copies", "vector"))

    def compared(pair: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for block_number in sorted({pair["a"].iloc[0], pair["b"].iloc[0]}):
            side = pair[pair["own"] == block_number].sort_values("point")
            if len(side):
                raw = np.stack(side["vector"].to_numpy())
                raw /= np.abs(raw).max(axis=1, keepdims=True)
                tree = CoverTree(raw / np.linalg.norm(raw, axis=1, keepdims=True))
                sides.append((tree, side["point"].to_numpy()[tree.order], side["copies"].to_numpy()[tree.order]))
        if pair["a"].iloc[0] != pair["b"].iloc[0] and len(sides) < 2:
            return pd.DataFrame({"point": [], "links": [], "root": []}, dtype=np.int64)
        (a, ids_a, copies_a), (b, ids_b, copies_b) = sides[0], sides[-1]
        links_a, links_b, labels = compare_blocks(a, b, copies_a, copies_b, cosine)
        ids = np.concatenate([ids_a, ids_b])
        found = pd.DataFrame({"point": ids, "links": np.concatenate([links_a, links_b]), "root": ids[labels]})
        if a is b:
            found["links"] = np.concatenate([links_a, np.zeros(len(a.points), np.int64)])
        return found[(found["links"] > 0) | (found["root"] != found["point"])]

    found = saved(dealt.groupBy("group", "a", "b").applyInPandas(compared, "point long, links long, root long"), "vector-links")
    edges = found.filter("point != root").select(F.col("point").alias("src"), F.col("root").alias("dst"))
    links = found.groupBy("point").agg(F.sum("links").alias("links"))
    named = component_ids(points.select(F.col("point").alias("vertex"), "least"), edges).join(
        links, F.col("vertex") == F.col("point"), "left").drop("point")
    named = points.select("name", "check", F.col("point").alias("vertex")).join(named, "vertex")
    out = rows.select("key", "name", "check").join(named, ["name", "check"], "left")
    component = F.coalesce("component_id", "key")
    # A point is linked to itself, once for each of its copies.
    return out.select(F.col("key").alias(key), F.greatest(F.coalesce(F.col("links"), F.lit(1)) - 1, F.lit(0)).alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"))
