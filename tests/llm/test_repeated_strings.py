import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from corpora import corpus, prose

from mdflow.llm.jobs import cut_digests
from mdflow.llm.repeated_strings import COVER, PERIOD, cut_repeated_strings, string_names


def plain_cut(texts, length):
    """(n_bytes, n_removed, n_spans, kept_sha256) of each text, from all strings of all texts."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        rows.append((len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_bytes", [4 << 20, 9000])
def test_removed_bytes_match_all_strings(spark, shard_bytes):
    rng = random.Random(9)
    shared = [prose(rng, n) + "ä" for n in (60, 75, 90, 300)]
    texts = corpus(9, 20, 120)
    for i in range(24):
        parts = [prose(rng, 40), *rng.sample(shared, i % 4), prose(rng, 30)]
        rng.shuffle(parts)
        texts.append("".join(parts))
    texts += [shared[2][:399], shared[2][:400], shared[3][17:500], shared[0] * 3]
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "'x' AS digest")
    cut = cut_repeated_strings(docs, shard_bytes=shard_bytes)
    got = [tuple(r) for r in cut_digests(cut).collect()]
    expected = [(k, *r) for (k, _), r in zip(rows, plain_cut([t for _, t in rows], 400), strict=True)]
    assert Counter(got) == Counter(expected)
    left = []
    for r in cut.collect():
        data = (texts[22 if r.doc_id is None else r.doc_id] or "").encode()
        borders = [0, *(x for s in r.removed for x in (s.start, s.end)), len(data)]
        assert borders == sorted(borders)
        assert bytes(r.kept) == b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
        left.append((r.doc_id, hashlib.sha256(r.kept).hexdigest()))
    assert Counter(left) == Counter((r[0], r[-1]) for r in expected)


def test_large_keys_stay_exact_beside_null_ones(spark):
    rng = random.Random(4)
    keys = [(1 << 60) + 1, None, (1 << 60) + 3]
    docs = spark.createDataFrame([(k, prose(rng, 100)) for k in keys], "doc_id long, text string")
    assert {r.doc_id for r in cut_repeated_strings(docs).collect()} == {*keys}


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_names_do_not_depend_on_the_place():
    data = np.frombuffer((b"abcdefgh" * 300_000)[: (1 << 20) + 5000], np.uint8)
    names = string_names(data, np.array([8, 1 << 19, (1 << 20) - 8, (1 << 20) + 800]), 400)
    assert len(set(names.tolist())) == 1 and string_names(data, np.array([1]), 400)[0] != names[0]


def test_regular_strings_have_names_of_their_own():
    turn = lambda w: w.translate(bytes.maketrans(b"ab", b"ba"))
    word = b"a"
    while len(word) < 2048:
        word += turn(word)
    data = np.frombuffer(word + turn(word), np.uint8)
    assert len(set(string_names(data, np.array([0, 2048]), 2048).tolist())) == 2


def test_empty_table(spark):
    assert cut_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
