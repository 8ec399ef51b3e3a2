"""SimHash near-duplicates, linked through Gray-ordered hierarchical indexes.

A document's fingerprint has a bit set where over half of its shingle hashes
have it set. Two fingerprints link if they differ in few bits.

To find links without comparing all fingerprints, their 64 bits are cut into
d + 2 blocks. Fingerprints within distance d agree in at least two of these, so
each fingerprint is sent once for every choice of two blocks, and partners meet
in a group with those blocks equal. Within a task, fingerprints
are sorted by group and Gray rank, which puts fingerprints with few differing
bits side by side. Runs of neighbours form the nodes of the index. A node keeps
the bits that all its members share and a mask of where these lie. Pairs of
nodes are followed from the top: if two nodes already differ in more shared bits
than allowed, all pairs below them are pruned at once. Large groups are dealt
out in tiles over many tasks, so none is bounded by one task's memory.

Documents with the same fingerprint are one vertex, and each task returns a
spanning forest of its links rather than the links, so groups of copies of any
size stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.llm.links import component_ids, ranges, unite
from mdflow.llm.tables import saved

#: Blocks in which partners agree; more make smaller groups and more copies of each fingerprint.
EQUAL_BLOCKS = 2
FAN_OUT = 8
#: Fingerprints of one group that a task compares with as many others.
TILE = 16_384
STEP_PAIRS = 1 << 18


def shingle_hashes(text: bytes, words: int, seed: int) -> np.ndarray:
    """XXH64 of every shingle of ``words`` words; a shorter text is one shingle, one without words none."""
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    if len(tokens) <= words:
        return np.array([digest(joined, seed)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate([[0], ends[:-words]]).tolist()
    return np.fromiter((digest(joined[s:e], seed) for s, e in zip(starts, (ends[words - 1:] - 1).tolist(), strict=True)),
                       np.uint64, len(starts))


def majority_bits(hashes: np.ndarray) -> int:
    """Fingerprint with the bits that are set in over half of ``hashes``; zero for none."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # eight bytes for each bit row, in bounded steps
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, text: str = "text", words: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` without its text and with ``_fingerprint`` as a signed long.

    A-Z are lower-cased; words are what ASCII white space parts. A text without
    words, and a null one, has fingerprint zero.
    """
    rest = [c for c in docs.columns if c not in (text, "_fingerprint")]

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = [majority_bits(shingle_hashes(t, words, seed)) for t in batch["_bytes"]]
            yield batch[rest].assign(_fingerprint=np.array(marks, np.uint64).view(np.int64))

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest), "_fingerprint long"])
    rows = docs.select(*[F.col(f"`{c}`") for c in rest],
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("_bytes"))
    return rows.mapInPandas(marked, schema)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each number in the reflected Gray code."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


class GrayIndex:
    """Hierarchical index over fingerprints sorted by group and Gray rank.

    A level has the first child and the number of children of each node, the
    bits that its members share, and the mask of their places. The top level
    has one node for each group.
    """

    def __init__(self, marks: np.ndarray, groups: np.ndarray):
        self.levels = [(np.arange(len(marks)), np.ones(len(marks), np.int64), marks, np.full(len(marks), ~np.uint64(0)))]
        while len(groups) and (groups[1:] == groups[:-1]).any():
            _, _, bits, masks = self.levels[-1]
            new = np.concatenate([[True], groups[1:] != groups[:-1]])
            first = np.flatnonzero(new)
            place = np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))
            starts = np.flatnonzero(place % FAN_OUT == 0)
            ones = np.bitwise_and.reduceat(bits & masks, starts)
            zeros = np.bitwise_and.reduceat(~bits & masks, starts)
            self.levels.append((starts, np.diff(np.append(starts, len(groups))), ones, ones | zeros))
            groups = groups[starts]

    def close_pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places (i, j), i < j, of all pairs of one group within ``distance`` bits."""
        roots = np.arange(len(self.levels[-1][0]))
        stack = [(len(self.levels) - 1, roots, roots)]
        while stack:
            level, i, j = stack.pop()
            if len(i) > STEP_PAIRS:  # depth first, in bounded steps
                stack += [(level, i[k:k + STEP_PAIRS], j[k:k + STEP_PAIRS]) for k in range(0, len(i), STEP_PAIRS)]
                continue
            starts, counts, bits, masks = self.levels[level]
            near = np.bitwise_count((bits[i] ^ bits[j]) & masks[i] & masks[j]) <= distance
            i, j = i[near], j[near]
            if level:
                j, i = np.repeat(j, counts[i]), ranges(starts[i], counts[i])
                i, j = np.repeat(i, counts[j]), ranges(starts[j], counts[j])
                stack.append((level - 1, i[i <= j], j[i <= j]))
            elif (i < j).any():
                yield i[i < j], j[i < j]


def link_fingerprints(marks: DataFrame, distance: int, column: str = "_fingerprint") -> DataFrame:
    """(src, dst) edges that join the distinct fingerprints of ``marks`` as links within ``distance`` do."""
    marks = marks.select(F.col(column).alias("mark"))
    bounds = [round(64 * k / (distance + EQUAL_BLOCKS)) for k in range(distance + EQUAL_BLOCKS + 1)]
    blocks = [((1 << b) - (1 << a)) for a, b in zip(bounds, bounds[1:], strict=False)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    choices = [signed(sum(c)) for c in combinations(blocks, EQUAL_BLOCKS)]
    keyed = (marks.select("mark", F.explode(F.array(*map(F.lit, choices))).alias("choice"))
             .withColumn("key", F.xxhash64("choice", F.col("mark").bitwiseAND(F.col("choice")))))
    # A group over TILE fingerprints is cut in tiles, and every pair of tiles is a group of its own.
    large = (keyed.groupBy("key").count().filter(F.col("count") > TILE)
             .select("key", F.ceil(F.col("count") / TILE).alias("tiles")))
    tile = F.pmod(F.xxhash64("mark"), F.col("tiles"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, tile), F.greatest(t, tile)))
    keyed = (keyed.join(large, "key", "left")
             .withColumn("tile", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
                 F.transform(pairs, lambda p: F.xxhash64(p)))))
             .select(F.xxhash64("key", "tile").alias("key"), "mark"))

    def forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"key": [], "mark": []}, dtype=np.int64), *batches])
        groups, found = rows["key"].to_numpy(), rows["mark"].to_numpy().view(np.uint64)
        order = np.lexsort([gray_rank(found), groups])
        groups, found = groups[order], found[order]
        labels = np.arange(len(found))
        for i, j in GrayIndex(found, groups).close_pairs(distance):
            labels = unite(labels, i, j)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        signs = found.view(np.int64)
        yield pd.DataFrame({"src": signs[linked], "dst": signs[labels[linked]]}).drop_duplicates()

    parts = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(parts, "key").mapInPandas(forest, "src long, dst long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4,
                    seed: int = 42) -> DataFrame:
    """(key, fingerprint, component_id): each document, 16 hexadecimal digits, least key it is linked to.

    Links hold through chains. Repeated rows stay; a null key counts as a
    document, but never names a component with other keys in it.
    """
    marked = saved(simhash_fingerprints(docs.select(key, text), text, words, seed), "simhash-fingerprints")
    marks = saved(marked.groupBy("_fingerprint").agg(F.min(key).alias("least")), "simhash-distinct")
    named = component_ids(marks.withColumnRenamed("_fingerprint", "vertex"), link_fingerprints(marks, distance))
    return marked.join(named, F.col("_fingerprint") == F.col("vertex")).select(
        key, F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
