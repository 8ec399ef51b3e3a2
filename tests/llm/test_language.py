import random

import numpy as np
import pytest
from corpora import odd_texts

from mdflow.llm.language import (STRETCH, LanguageModel, backpropagated, fit_languages, identify_languages, probabilities, read_bytes,
                                 train_languages)

SYLLABLES = {"aa": ("ka", "lo", "min", "tö"), "bb": ("sch", "ung", "ka", "ein"), "cc": ("lo", "ción", "que", "el")}


def text_in(rng, lang, words):
    """Made-up words of syllables that the languages partly share."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(text_in(rng, lang, rng.randint(5, 80)), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "aa"), ("", "bb"), ("ka lo", None)]
    return train_languages(spark.createDataFrame(rows, "text string, lang string"), steps=150)


def test_held_out_texts_are_told_apart(spark, model):
    rng = random.Random(2)
    texts = [(text_in(rng, lang, rng.choice([12, 30, 3000])), lang) for lang in SYLLABLES for _ in range(40)]
    rows = spark.createDataFrame(texts, "text string, truth string").selectExpr("*", "'x' AS lang_pred", "7 AS score")
    found = identify_languages(rows, model).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == r.truth for r in found) >= 0.97 * len(found)


def test_odd_texts_have_defined_results(spark, model):
    docs = spark.createDataFrame([(t,) for t in [*odd_texts(), "12 34", "…"]], "text string")
    found = identify_languages(docs, model).collect()
    for r in found:
        assert (r.lang_pred == "und" and r.score == 0) == (not any(map(str.isalpha, r.text or "")))
        assert r.lang_pred in {*model.languages, "und"}
    assert identify_languages(docs.limit(0), model).count() == 0


def test_tables_without_languages(spark):
    docs = spark.createDataFrame([("ka lo", None), (None, "aa")], "text string, lang string")
    assert train_languages(docs) is None and train_languages(docs.limit(0)) is None
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, None).collect()} == {("und", 0.0)}


def test_each_position_counts_once(model):
    text = text_in(random.Random(3), "bb", 90).encode()[:2 * STRETCH + 50]
    parts = [text[:STRETCH], text[STRETCH:2 * STRETCH], text[-STRETCH:]]
    found = [model.positions(np.frombuffer(p, np.uint8)[:, None])[:, :, 0] for p in parts]
    found[2] = found[2][STRETCH - 50:]
    assert np.allclose(model.pooled([b"", text, b"ka"])[1], np.concatenate(found).mean(axis=0), atol=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    layer = tuple(rng.normal(0, 0.5, s) for s in ((256, 9), (9, 3), (2, 3)))
    data, truth = rng.integers(0, 4, (6, 5)), rng.integers(0, 2, 5)

    def loss(trace=None):
        found = np.zeros((6, 2, 5))
        read_bytes(layer, data, found, range(5, -1, -1), trace)
        found = probabilities(found)
        return found, -np.log(found[:, truth, np.arange(5)]).sum()

    trace = []
    error = loss(trace)[0]
    error[:, truth, np.arange(5)] -= 1
    for part, gradient in zip(layer, backpropagated(layer, data, error, trace), strict=True):
        for at in [(1, 2), (0, 1), (1, 0)]:
            part[at] += 1e-5
            above = loss()[1]
            part[at] -= 2e-5
            below = loss()[1]
            part[at] += 1e-5
            assert gradient[at] == pytest.approx((above - below) / 2e-5, rel=1e-4, abs=1e-7)


def test_training_is_repeatable():
    pieces, labels = [b"kalo kalo", b"eine eine", b"kaka"], np.array([0, 1, 0])
    one, two = (fit_languages(pieces, labels, ["a", "b"], steps=5) for _ in range(2))
    assert isinstance(one, LanguageModel) and all((p == q).all() for a, b in zip(one.layers, two.layers, strict=True) for p, q in zip(a, b, strict=True))
