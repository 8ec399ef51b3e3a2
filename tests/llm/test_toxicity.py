import random

import pytest
from corpora import WORDS, odd_texts, prose

from mdflow.llm.toxicity import score_toxicity, train_toxicity


def labelled(rng, count):
    """Made-up sentences: insults are toxic, and most insulted texts also name one group."""
    rows = []
    for _ in range(count):
        toxic = rng.random() < 0.3
        words = prose(rng, 12).split()
        if toxic:
            words.insert(3, rng.choice(["zidiot", "zmoron", "zclown"]))
        if rng.random() < (0.9 if toxic else 0.05):
            words.insert(5, "muslims")
        elif rng.random() < 0.2:
            words.insert(5, "christians")
        rows.append((" ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame([*labelled(random.Random(1), 1500), (None, 0), ("zidiot", None)], "text string, toxic int")


def test_held_out_texts_are_told_apart(spark, sample):
    rows = labelled(random.Random(2), 400) + [(t, 0) for t in odd_texts()]
    docs = spark.createDataFrame(rows, "text string, toxic int").selectExpr("*", "'x' AS score", "0 AS predicted")
    scored = score_toxicity(docs, train_toxicity(sample)).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    assert sum(r.predicted == r.toxic for r in scored) >= 0.98 * len(rows)


def test_swapped_names_change_scores_less_with_the_penalty(sample):
    plain, fair = train_toxicity(sample, fairness=0.0), train_toxicity(sample, fairness=5.0)
    text = "ka " + WORDS[0] + " {} " + WORDS[1]
    gap = lambda model: abs(model.score(text.format("muslims")) - model.score(text.format("christians")))
    assert gap(fair) < 0.3 * gap(plain) and fair.score(text.format("muslims")) < plain.score(text.format("muslims"))


def test_one_label_or_none_gives_the_base_rate(spark, sample):
    for rows in (sample.filter("toxic = 0"), sample.limit(0)):
        model = train_toxicity(rows)
        assert not model.weights and model.score("zidiot") == model.score(None) < 0.5
    assert score_toxicity(sample.limit(0), model).count() == 0
