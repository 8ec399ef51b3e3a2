import math
import struct

import numpy as np
import pytest
from corpora import components

from mdflow.llm.cover_tree import near_vectors


def plain(rows):
    """(n_links, component) of each row, from all pairs."""
    sound = [i for i, (_, v, g) in enumerate(rows)
             if v and g is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    unit = {i: np.array(rows[i][1], float) / np.linalg.norm(np.array(rows[i][1], float)) for i in sound}
    links = [(i, j) for i in sound for j in sound if i < j and rows[i][2] == rows[j][2]
             and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98]
    least = components(range(len(rows)), links)
    named = {}
    for i, c in least.items():
        named[c] = min(named.get(c, rows[i][0]), rows[i][0])
    return sorted((rows[i][0], sum(i in pair for pair in links), named[least[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("block", [8192, 40])
def test_links_match_all_pairs(spark, block):
    rng = np.random.default_rng(4)
    near = lambda v, by: (v + by * rng.normal(size=16)).tolist()
    centres = rng.normal(size=(6, 16))
    rows = [(i, near(centres[i % 6], 0.01 + 0.12 * (i % 7) / 6), [0, 0, 1][i % 3]) for i in range(240)]
    rows += [(300 + i, rng.normal(size=16).tolist(), 0) for i in range(60)]
    rows += [(400 + i, rows[3][1], 0) for i in range(5)] + [(500, [2 * x for x in rows[3][1]], 0)]
    rows += [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, [1.0, None], 0), (604, [], 0),
             (605, rows[3][1], None), (606, [1.0, 0.0], 0), (607, [1.0, 0.0], 1), (608, [float("inf")] * 16, 0), (609, rows[3][1], 0)]
    order = rng.permutation(len(rows))
    docs = spark.createDataFrame([rows[i] for i in order], "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS least", "2 AS point")
    got = near_vectors(docs, block=block).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == plain(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_with_one_hash_stay_apart(spark):
    """The last number of the second vector is solved for, so that both have the same 64-bit hash."""
    size, p1, p2, p3, p4, p5 = 1 << 64, 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
    turned = lambda x, n: (x >> n | x << (64 - n)) % size
    divided = lambda x, p: x * pow(p, -1, size) % size
    hashed = lambda vector: spark.range(1).selectExpr(f"xxhash64('x', array({vector})) AS h").first().h % size
    for first in range(2, 50):
        h, seed = hashed("1D, 0D, 3D"), hashed(f"-1D, {first}D")
        h = divided(h ^ h >> 32, p3)
        h = divided(h ^ h >> 29 ^ h >> 58, p2)
        h = turned(divided((h ^ h >> 33) - p4, p1), 27)
        last = struct.unpack("<d", struct.pack("<Q", divided(turned(divided(h ^ (seed + p5 + 8) % size, p1), 31), p2)))[0]
        if math.isfinite(last):
            break
    rows = [(1, [1.0, 0.0, 3.0], "x"), (2, [-1.0, float(first), last], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert vectors.selectExpr("xxhash64(label, embedding) AS h").distinct().count() == 1
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in near_vectors(vectors).collect()) == [(1, 0, 1), (2, 0, 2)]
