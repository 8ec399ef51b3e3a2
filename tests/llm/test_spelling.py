import random
from collections import Counter

import numpy as np
import pytest

from mdflow.llm.spelling import WordIndex, spelling_variants


def one_edit(word, other):
    """Whether one inserted, deleted or replaced character turns ``word`` into ``other``."""
    if len(word) > len(other):
        word, other = other, word
    at = next((i for i, (a, b) in enumerate(zip(word, other)) if a != b), len(word))
    return len(other) - len(word) in (0, 1) and word != other and word[at + (len(word) == len(other)):] == other[at + 1:]


def plain_variants(words, least_length=7, least_count=2, dominance=10):
    """{word: (form, root, n, n_near, form_n)} by comparing all words."""
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if c >= least_count and len(w) >= least_length}
    near = {w: sorted((-n[v], v) for v in n if one_edit(w, v)) for w in n}
    form = {w: v[0][1] if v and -v[0][0] >= dominance * n[w] else None for w, v in near.items()}
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = form[w], root, n[w], len(near[w]), n.get(form[w])
    return rows


def mistyped(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("abcé𝒳")
    return rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


@pytest.mark.parametrize("block_words", [60_000, 40])
def test_variants_match_all_comparisons(spark, block_words):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abc", k=rng.randint(6, 11))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa", "abababab", "aaaa" * 700]
    words = []
    for stem in stems:
        once = mistyped(rng, stem)
        words += [stem] * rng.choice([30, 400]) + [once] * rng.choice([2, 3, 30]) + [mistyped(rng, once)] * 2 + [mistyped(rng, stem)] * 2
    words += [None, "", "a", "onlyonce"] + ["short"] * 9
    rng.shuffle(words)
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string")
    got = spelling_variants(table, block_words=block_words).collect()
    expected = plain_variants(words)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected and len(got) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())


def test_words_of_any_length(spark):
    words = ["a", "b", "ab", "ba", "", "abc"] * 2
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(
        spark.createDataFrame([(w,) for w in words], "word string"), least_length=0).collect() if r.word}
    counted = Counter(words)
    assert {w: row[3] for w, row in got.items()} == {w: sum(one_edit(w, v) for v in counted) for w in counted if w}


def test_index_reads_whole_words():
    index = WordIndex(["banana", "bandana", "nab"])
    found = index.near(["banana", "ban"], np.array([3, 0]))
    assert [list(map(int, x)) for x in found] == [[0], [1]]


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), dominance=1)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
