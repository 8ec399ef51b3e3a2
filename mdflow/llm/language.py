"""Language of texts, from a bidirectional gated recurrent network over their bytes.

One recurrent layer reads a stretch of bytes forwards and one backwards. From
both states, each position gets a probability for every language, and those of
all positions of a text are averaged. The network is trained here, in numpy, by
backpropagation through time, on stretches of a bounded sample of labelled
texts. It then reads whole texts, a stretch at a time.

Arrays hold one column for each stretch, so that a step of the network is one
matrix product for thousands of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.llm.links import ranges

UNKNOWN = "und"
#: Labelled texts of each language that a model is trained on, and stretches drawn from each.
TEXTS_PER_LANGUAGE = 1_000
STRETCHES = 4
#: Bytes that the network reads at once; texts are read in stretches of this length, the last one from the end of the text.
STRETCH = 128
TRAINED_STRETCH = 48
BLOCK = 2048
STATE = 12

Layer = tuple[np.ndarray, np.ndarray, np.ndarray]  # gates by byte, gates by state, languages by state


def _squash(x: np.ndarray) -> None:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5


def read_bytes(layer: Layer, data: np.ndarray, logits: np.ndarray, steps: range, trace: list | None = None) -> None:
    """Add what ``layer`` says of each position to ``logits`` (position, language, stretch), going through ``steps``.

    ``trace`` collects what training needs.
    """
    by_byte, by_state, out = layer
    size = len(by_state) // 3
    state = np.zeros((size, data.shape[1]), by_state.dtype)
    for t in steps:
        given, gates = by_byte[data[t]].T, by_state @ state
        open_ = gates[:2 * size] + given[:2 * size]
        _squash(open_)
        keep, reset = open_[:size], open_[size:]
        new = reset * gates[2 * size:]
        new += given[2 * size:]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        if trace is not None:
            trace.append((t, state, keep, reset, gates[2 * size:], new, after))
        state = after
        logits[t] += out @ state


def backpropagated(layer: Layer, data: np.ndarray, error: np.ndarray, trace: list) -> Layer:
    """Gradients of ``layer`` for the ``error`` of the logits."""
    by_byte, by_state, out = layer
    size = len(by_state) // 3
    d_state, d_out = np.zeros_like(by_state), np.zeros_like(out)
    d_given = np.zeros((len(data), 3 * size, data.shape[1]), by_state.dtype)
    back = np.zeros((size, data.shape[1]), by_state.dtype)
    for t, before, keep, reset, gated, new, after in reversed(trace):
        d_out += error[t] @ after.T
        back += out.T @ error[t]
        d_new = back * (1 - keep) * (1 - new * new)
        d_keep = back * (before - new) * keep * (1 - keep)
        d_reset = d_new * gated * reset * (1 - reset)
        d_gates = np.concatenate([d_keep, d_reset, d_new * reset])
        d_given[t] = np.concatenate([d_keep, d_reset, d_new])
        d_state += d_gates @ before.T
        back = back * keep + by_state.T @ d_gates
    places = data.ravel()
    d_byte = np.stack([np.bincount(places, d_given[:, g].ravel(), 256) for g in range(3 * size)], axis=1)
    return d_byte.astype(by_byte.dtype), d_state, d_out


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Softmax over the languages of each position, in place."""
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


@dataclass(frozen=True)
class LanguageModel:
    """``layers`` read forwards and backwards; ``base`` is the logit of each language without any text."""

    languages: tuple[str, ...]
    layers: tuple[Layer, Layer]
    base: np.ndarray

    def positions(self, data: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
        """Probability of each language at each position of ``data`` (position, stretch)."""
        logits = np.empty((len(data), len(self.languages), data.shape[1]), np.float32)
        logits[:] = self.base[:, None]
        steps = range(len(data))
        for layer, order, trace in zip(self.layers, (steps, steps[::-1]), traces, strict=True):
            read_bytes(layer, data, logits, order, trace)
        return probabilities(logits)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all positions of each text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        data = np.frombuffer(b"".join(t.ljust(STRETCH) for t in texts), np.uint8)
        room = np.maximum(sizes, STRETCH)
        counts = -(-room // STRETCH)
        text = np.repeat(np.arange(len(texts)), counts)
        reached = ranges(np.zeros(len(texts), np.int64), counts) * STRETCH
        start = np.minimum(reached, room[text] - STRETCH)
        total, step = np.zeros((len(texts), len(self.languages))), np.arange(STRETCH)[:, None]
        for low in range(0, len(text), BLOCK):
            at, own = start[low:low + BLOCK], text[low:low + BLOCK]
            found = self.positions(data[(np.cumsum(room) - room)[own] + at + step])
            new = (at + step >= reached[low:low + BLOCK]) & (at + step < sizes[own])  # each position counts once, padding never
            sums = np.einsum("tls,ts->sl", found, new.astype(np.float32))
            np.add.at(total, own, sums)
        return total / np.maximum(sizes, 1)[:, None]


def fit_languages(pieces: list[bytes], labels: np.ndarray, languages: list[str], state: int = STATE, steps: int = 400,
                  batch: int = 256, rate: float = 0.02, seed: int = 42) -> LanguageModel:
    """Network trained on labelled stretches, as many of each language in every step, with Adam."""
    rng = np.random.default_rng(seed)
    data = np.frombuffer(b"".join(p[:TRAINED_STRETCH].ljust(TRAINED_STRETCH) for p in pieces), np.uint8).reshape(-1, TRAINED_STRETCH).T
    draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    layer = lambda: (draw(0.3, 256, 3 * state), draw(state ** -0.5, 3 * state, state), draw(0.1, len(languages), state))
    model = LanguageModel(tuple(languages), (layer(), layer()), np.zeros(len(languages), np.float32))
    params = [*model.layers[0], *model.layers[1], model.base]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    members = [np.flatnonzero(labels == i) for i in range(len(languages))]
    each = max(1, batch // len(languages))
    truth = np.repeat(np.arange(len(languages)), each)
    for step in range(1, steps + 1):
        chosen, traces = data[:, np.concatenate([rng.choice(m, each) for m in members])], ([], [])
        error = model.positions(chosen, traces)
        error[:, truth, np.arange(len(truth))] -= 1
        error /= error.shape[0] * error.shape[2]
        gradients = [g for part, trace in zip(model.layers, traces, strict=True) for g in backpropagated(part, chosen, error, trace)]
        gradients.append(error.sum(axis=(0, 2)))
        norm = max(1.0, float(np.sqrt(sum(float((g * g).sum()) for g in gradients))))
        pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for p, g, m, s in zip(params, gradients, means, squares, strict=True):
            m += 0.1 * (g / norm - m)
            s += 0.001 * ((g / norm) ** 2 - s)
            p -= (pace * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return model


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = TEXTS_PER_LANGUAGE,
                    seed: int = 42, **options) -> LanguageModel | None:
    """Model trained on about ``max_texts`` texts of each language; None if no text has a language.

    Each gives a few stretches, drawn from its whole length. Rows with a null text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    sample = rows.sampleBy("lang", {k: min(1.0, max_texts / n) for k, n in counts.items()}, seed)
    room = F.greatest(F.length("text") - TRAINED_STRETCH, F.lit(0)) + 1
    pieces = F.array(*[F.substring("text", F.pmod(F.xxhash64("text", F.lit(i)), room).cast("int") + 1, F.lit(TRAINED_STRETCH)) for i in range(STRETCHES)])
    drawn = sample.select("lang", F.explode(pieces).alias("piece")).toPandas()
    languages = sorted(set(drawn["lang"]))
    labels = drawn["lang"].map(languages.index).to_numpy()
    return fit_languages([p.encode() for p in drawn["piece"]], labels, languages, seed=seed, **options)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), the mean probability of that language; columns with these names are replaced.

    A text that is null or has no letters, and every text without a model, is ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumns({"lang_pred": unknown["lang"], "score": unknown["score"]})

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        found = model.pooled([(t or "").encode() for t in texts])
        best = found.argmax(axis=1)
        return pd.DataFrame({"lang": np.array(model.languages, object)[best], "score": np.minimum(found[np.arange(len(found)), best], 1.0)})

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_language", identified(F.col(text))).withColumn("_language", F.when(lettered, F.col("_language")).otherwise(unknown))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")
