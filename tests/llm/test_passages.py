import random

import numpy as np
import pytest
from corpora import WORDS, corpus, prose

from mdflow.llm.passages import SPAN, alike_stretches, compact_windows, dense_runs, merged, repeated_passages


@pytest.mark.parametrize("shard_bytes", [4 << 20, 12_000])
def test_planted_passages_are_found_and_verified(spark, shard_bytes):
    rng = random.Random(11)
    shared = [prose(rng, n).split() for n in (60, 90, 200)]
    texts, planted = [prose(rng, rng.randint(60, 300)) for _ in range(60)], {}
    for i in range(45):
        passage = list(shared[i % 3])
        if i % 2:
            passage[len(passage) // 2] = rng.choice(WORDS)
        before = rng.randint(0, 150)
        planted[len(texts)] = (before, before + len(passage))
        texts.append(" ".join([prose(rng, before), *passage, prose(rng, rng.randint(0, 150))]).strip())
    copied = len(texts)
    texts += [texts[0], texts[0], *corpus(12, 5, 20, 0)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[1])], "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS size")
    got = repeated_passages(docs, shard_bytes=shard_bytes).collect()

    shingles = lambda words: {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    covered = {}
    for r in got:
        own, other = (texts[k].split() if k is not None else texts[1].split() for k in (r.doc_id, r.source_doc_id))
        assert r.end_word - r.start_word >= 50 and r.similarity >= 0.8
        if r.doc_id != r.source_doc_id:
            a = shingles(own[r.start_word:r.end_word])
            b = shingles(other[r.source_start_word:r.source_start_word + r.end_word - r.start_word])
            assert len(a & b) / len(a | b) >= 0.79
        covered.setdefault(r.doc_id, []).append((r.start_word, r.end_word))
    for i, (start, end) in planted.items():
        assert any(min(end, e) - max(start, s) >= 0.9 * (end - start) for s, e in covered.get(i, [])), i
    assert {0, copied, copied + 1, 1, None} <= covered.keys()
    allowed = {*planted, 0, 1, None, *range(copied, len(texts))}
    assert covered.keys() <= allowed


def covered_words(rows, doc_id):
    """Places of a document's words that lie in one of its reported passages."""
    return {i for r in rows if r.doc_id == doc_id for i in range(r.start_word, r.end_word)}


@pytest.mark.parametrize("turned", [False, True])
def test_passages_apart_or_swapped_in_one_document_are_found(spark, turned):
    rng, texts, parts = random.Random(21), [], []
    for _ in range(8):
        a, b, extra = prose(rng, 300), prose(rng, 200), prose(rng, 100)
        for pair in ([f"{a} {b}", f"{a} {extra} {b}"], [f"{a} {b}", f"{b} {a}"]):
            texts += pair[::-1] if turned else pair
            parts += [{*range(500)}, {*range(300), *range(400, 600)} if extra in pair[1] else {*range(500)}][::-1 if turned else 1]
    # Which document is first depends on a hash, so that each case stands in both orders.
    rows = repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    for i, part in enumerate(parts):
        assert len(part & covered_words(rows, i)) >= 0.97 * len(part), i


def test_words_between_shared_passages_are_not_reported(spark):
    rng, texts = random.Random(31), []
    for _ in range(8):
        a, b = prose(rng, 60), prose(rng, 60)
        texts += [f"{a} {prose(rng, 900)} {b}", a, b]
    rows = repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert any(r.doc_id == r.source_doc_id and r.doc_id % 3 == 0 for r in rows)
    for i in range(0, len(texts), 3):
        assert len(covered_words(rows, i) & {*range(65, 955)}) == 0, i


def test_each_copy_within_a_document_is_found(spark):
    rng, texts = random.Random(41), []
    for _ in range(8):
        notice = prose(rng, 80)
        texts += [f"{notice} {prose(rng, 300)} {notice}", f"{prose(rng, 50)} {notice}"]
    texts.append(" ".join([prose(rng, 70)] * 2))
    rows = repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    for i in range(0, 16, 2):
        found = covered_words(rows, i)
        assert len(found & {*range(80)}) >= 76 and len(found & {*range(380, 460)}) >= 76, i
    assert not covered_words(rows, 16)


def test_passages_are_found_where_their_words_also_stand_in_other_texts(spark):
    rng, texts, pairs = random.Random(51), [], []
    for case in range(60):
        passage = prose(rng, 60).split()
        if case % 2:  # many texts hold ten words of it each, among words of their own
            for _ in range(40):
                at = rng.randrange(51)
                texts.append(" ".join([prose(rng, 60), *passage[at:at + 10], prose(rng, 60)]))
        else:  # many texts hold another form of it, which is too different to count
            texts += [" ".join([prose(rng, 30), *passage, prose(rng, 30)]) for _ in range(8)]
            for i in range(rng.randrange(14), 60, 14):
                passage[i] = "other"
        pairs.append((len(texts), len(texts) + 1))
        texts += [" ".join([prose(rng, 40), *passage, prose(rng, 40)]) for _ in range(2)]
    rows = repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    for kind in (0, 1):
        found = [len(covered_words(rows, i) & {*range(40, 100)}) >= 54 for pair in pairs[kind::2] for i in pair]
        assert sum(found) >= 0.9 * len(found), (kind, sum(found), len(found))


def test_passages_are_found_where_other_texts_hold_long_parts_of_them(spark):
    rng, texts, pairs = random.Random(61), [], []
    for _ in range(20):
        passage = prose(rng, 60).split()
        for _ in range(30):  # too short a part to count, but longer than what stands beside a min-hash
            at = rng.randrange(26)
            texts.append(" ".join([prose(rng, 40), *passage[at:at + 35], prose(rng, 40)]))
        pairs += [len(texts), len(texts) + 1]
        texts += [" ".join([prose(rng, 40), *passage, prose(rng, 40)]) for _ in range(2)]
    rows = repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [i for i in pairs if len(covered_words(rows, i) & {*range(40, 100)}) < 54] == []


@pytest.mark.parametrize("turned", [False, True])
def test_stretches_are_parted_where_the_shift_changes(turned):
    a, b, extra = np.split(np.random.default_rng(3).permutation(600).astype(np.uint32), [300, 500])
    plain, wide, swapped = np.concatenate([a, b]), np.concatenate([a, extra, b]), np.concatenate([b, a])
    of = lambda x, y: alike_stretches(*((y, x) if turned else (x, y)), 46, 0.8)
    assert of(plain, wide) == ([(0, 300, 0, 1.0), (400, 600, 300, 1.0)] if turned else [(0, 300, 0, 1.0), (300, 500, 400, 1.0)])
    assert of(plain, swapped) == ([(0, 200, 300, 1.0), (200, 500, 0, 1.0)] if turned else [(0, 300, 200, 1.0), (300, 500, 0, 1.0)])


def test_windows_are_the_nodes_of_the_cartesian_tree():
    values = np.random.default_rng(2).integers(0, 1 << 63, 400, np.uint64)
    low, high = np.array([0, 150, 160]), np.array([150, 155, 400])
    expected = set()
    for a, b in zip(low, high, strict=True):
        stack = [(a, b)]
        while stack:
            x, y = stack.pop()
            if y - x >= 12:
                c = x + int(np.argmin(values[x:y]))
                expected.add((c, x, y))
                stack += [(x, c), (c + 1, y)]
    assert set(zip(*compact_windows(values, low, high, 12).tolist(), strict=True)) == expected


def test_long_runs_of_one_word_stay_shallow():
    assert compact_windows(np.zeros(50_000, np.uint64), np.array([0]), np.array([50_000]), 46).shape[1] < 5000


def test_dense_runs_and_merged_spans():
    shared = np.ones(300, bool)
    shared[[100, 101, 102]] = False
    shared[150:250] = False
    assert dense_runs(shared, 46, 0.8) == [(0, 150), (250, 300)]
    spans = np.array([(5, 9), (0, 3), (3, 5), (8, 12), (6, 7)], SPAN)
    assert merged(spans).tolist() == [(0, 3), (3, 5), (5, 12)]


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
