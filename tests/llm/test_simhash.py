import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from corpora import components, corpus

from mdflow.llm.simhash import GrayIndex, gray_rank, link_fingerprints, near_duplicates
from mdflow.operators.graph import connected_components


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_match_all_pairs(spark):
    texts = corpus(1, 150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "doc_id", "text", "'x' AS fingerprint", "0 AS component_id", "1 AS mark")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{m:016x}" for i, m in marks.items()}
    links = [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components(list(marks), links)


@pytest.mark.parametrize("tile", [16_384, 20])
def test_links_keep_components_in_large_groups(spark, monkeypatch, tile):
    monkeypatch.setattr("mdflow.llm.simhash.TILE", tile)
    rng = np.random.default_rng(3)
    base = int(rng.integers(0, 2**63))
    marks = {base}
    for _ in range(120):  # one cloud of close fingerprints, in chains
        marks.add(rng.choice(sorted(marks)).item() ^ (1 << int(rng.integers(0, 63))) ^ (1 << int(rng.integers(0, 63))))
    marks |= {int(x) for x in rng.integers(0, 2**63, 80)}
    edges = link_fingerprints(spark.createDataFrame([(m,) for m in marks], "_fingerprint long"), 4)
    got = {m: m for m in marks} | {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == components(sorted(marks), [(a, b) for a, b in combinations(marks, 2) if (a ^ b).bit_count() <= 4])


def test_gray_rank_inverts_the_gray_code():
    x = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(x ^ (x >> np.uint64(1))) == x).all()


def test_index_gives_each_pair_once():
    rng = np.random.default_rng(5)
    marks = np.sort(rng.integers(0, 2**12, 300, dtype=np.uint64))
    groups = np.repeat(np.arange(4), [1, 9, 90, 200])
    found = [(a, b) for i, j in GrayIndex(marks, groups).close_pairs(3) for a, b in zip(i.tolist(), j.tolist(), strict=True)]
    assert sorted(found) == [(a, b) for a, b in combinations(range(300), 2)
                             if groups[a] == groups[b] and int(marks[a] ^ marks[b]).bit_count() <= 3]


def test_empty_table(spark):
    out = near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert out.columns == ["doc_id", "fingerprint", "component_id"] and out.count() == 0
