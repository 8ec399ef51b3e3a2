"""Toxicity scores from a classifier that treats mentioned groups alike.

A logistic model sees which words, and which word starts, a text holds. Labelled
texts often name some groups of people in hostile contexts, so a plain model
learns that the name itself is toxic. Here each labelled text that names a group
gets a twin in which the name is swapped for that of another group, and training
adds a penalty on the squared difference between the scores of the two.

The model is fitted on a bounded sample of labelled texts; everything is scored.
Feature counts are summed by Spark, and the driver gets only the few features
kept and, for each sampled text, which of them it has.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.llm.tables import saved

#: Names of groups of people that are swapped for one another, each row one kind in one language.
GROUP_NAMES = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "inmigrantes"),
)
SWAPS = {name: row[(i + 1) % len(row)] for row in GROUP_NAMES for i, name in enumerate(row)}
STARTS = (4, 5, 6)
#: Labelled texts that a model is fitted on.
MAX_TEXTS = 20_000
_LETTERS = re.compile(r"[^\W\d_]+")


def features(words: set[str]) -> set[str]:
    """The words, and for each start length the starts of longer words, marked by a star."""
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STARTS))


def words_of(text: str | None) -> set[str]:
    return set(_LETTERS.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """0 to 1; a text without known features, an empty or null one included, gets the base rate."""
        known = self.weights
        total = self.bias + math.fsum(known[f] for f in features(words_of(text)) & known.keys())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def fit_logistic(rows: list[np.ndarray], labels: np.ndarray, twins: list[tuple[int, np.ndarray]], size: int,
                 fairness: float, ridge: float, steps: int = 1500) -> tuple[np.ndarray, float]:
    """(weights, bias) for rows of present features, by accelerated gradient descent.

    ``twins`` holds (row, features of its twin). ``fairness`` weighs the mean
    squared difference of their scores before the logistic function.
    """
    flat = lambda parts: (np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64))
    at, on = flat(rows)
    pair, has = flat([rows[i] for i, _ in twins])
    pair2, has2 = flat([t for _, t in twins])
    pair, has, sign = np.append(pair, pair2), np.append(has, has2), np.repeat([1.0, -1.0], [len(pair), len(pair2)])
    n, pairs = len(rows), max(1, len(twins))
    slope = 0.25 * (1 + len(on) / n) + ridge + 2 * fairness * len(has) / pairs
    w = ahead = np.zeros(size + 1)  # the last weight is the bias
    rate = labels.mean()
    w[-1] = ahead[-1] = math.log(rate / (1 - rate))
    for step in range(steps):
        logits = np.bincount(at, ahead[on], n) + ahead[-1]
        error = (1 / (1 + np.exp(-logits)) - labels) / n
        apart = np.bincount(pair, ahead[has] * sign, pairs) * 2 * fairness / pairs
        gradient = np.append(np.bincount(on, error[at], size) + np.bincount(has, apart[pair] * sign, size) + ridge * ahead[:-1], error.sum())
        new = ahead - gradient / slope
        ahead, w = new + (new - w) * step / (step + 3), new
    return w[:-1], float(w[-1])


def draw_labels(labels: DataFrame, key: str = "doc_id", label: str = "toxic", max_texts: int = MAX_TEXTS, seed: int = 42) -> DataFrame:
    """(key, label) of about ``max_texts`` labelled keys, drawn by a hash: few enough to send to every executor.

    Of different labels for one key, the greatest counts; null keys and labels are left out.
    """
    labels = labels.select(key, label).dropna().groupBy(key).agg(F.max(label).alias(label))
    share = max_texts / max(1, labels.count())
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000))
    return labels.filter(draw < int(min(1, share) * 1_000_000))


def train_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", max_texts: int = MAX_TEXTS,
                   max_features: int = 5_000, fairness: float = 1.0, ridge: float = 1e-5, seed: int = 42) -> ToxicityModel:
    """Model fitted on about ``max_texts`` of the labelled texts, drawn by a hash; rows with a null label are left out.

    Kept are the ``max_features`` features that tell the labels apart best, of
    those that do so beyond chance. With one label only, or none, every text
    gets the base rate.
    """
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).dropna()
    share = max_texts / max(1, rows.count())
    if share < 1:
        draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000))
        rows = rows.filter(draw < int(share * 1_000_000))
    rows = saved(rows, "toxicity-sample")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    bias = math.log((toxic + 0.5) / (total - toxic + 1.5))
    if not 0 < toxic < total:
        return ToxicityModel({}, bias)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(), Counter()
            for t, y in zip(batch["text"], batch["label"], strict=True):
                counts[y > 0].update(features(words_of(t)))
            both = counts[0] + counts[1]
            yield pd.DataFrame({"feature": list(both), "n": list(both.values()), "hits": [counts[1][f] for f in both]})

    counts = saved(rows.mapInPandas(counted, "feature string, n long, hits long").groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")).filter("n > 1"), "toxicity-features")
    rate = toxic / total
    surprise = F.pow(F.col("hits") - F.col("n") * rate, 2) / (F.col("n") * rate * (1 - rate) * (1 - F.col("n") / (total + 1)))
    chance = 2 * math.log(max(2, counts.count()))
    kept = [r.feature for r in counts.withColumn("surprise", surprise).filter(F.col("surprise") > chance)
            .orderBy(F.desc("surprise"), "feature").limit(max_features).collect()]
    place = {f: i for i, f in enumerate(kept)}

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = lambda words: sorted(place[f] for f in features(words) & place.keys())
        for batch in batches:
            words = [words_of(t) for t in batch["text"]]
            twins = [own({SWAPS.get(w, w) for w in ws}) if ws & SWAPS.keys() else None for ws in words]
            yield pd.DataFrame({"label": batch["label"], "own": [own(ws) for ws in words], "twin": twins})

    sample = rows.mapInPandas(found, "label int, own array<int>, twin array<int>").toPandas()
    weights, bias = fit_logistic(
        [np.asarray(x, np.int64) for x in sample["own"]], (sample["label"] > 0).to_numpy(float),
        [(i, np.asarray(t, np.int64)) for i, t in enumerate(sample["twin"]) if t is not None], len(kept), fairness, ridge)
    return ToxicityModel(dict(zip(kept, weights.tolist(), strict=True)), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from 0.5 on); columns with these names are replaced."""
    docs = docs.drop("score", "predicted")

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", scored(F.col(text))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
