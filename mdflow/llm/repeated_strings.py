"""Removal of long byte strings that occur more than once, by a difference cover.

A string of 400 bytes is removed wherever it starts, if it also starts anywhere
else. A suffix array would sort the suffixes at all positions. Here, as in its
difference-cover construction, only a sample of positions is named and sorted: a
set of residues such that for any two positions some small common shift brings
both into the sample. So if two equal strings start at i and j, two sampled
positions just behind them start equal shorter strings.

1. The strings at sampled positions get names, and names are sorted to find
   those that occur again. Since only 400 bytes matter, a hash of the string
   serves as its name, and no recursion is needed to tell longer suffixes apart.
2. A start remains a candidate if one of the sampled positions close behind it
   has a repeated name. For candidates, the names of the whole strings are sorted and
   compared with their neighbours.
3. What repeated strings cover is cut out.

Texts are dealt to shards of a few megabytes, and each shard sends each name
once, so a passage that a third of all documents share weighs no more than one
name for each shard. The answer is a bit for each name, in the order in which the
shard sent them. Exact copies of a text are settled by their digest. Strings
are compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.llm.shards import FACTOR, bucket_borders, deal_texts, kept_texts, rows_by_shard

#: A difference cover of 0 to 306: every number is the difference, modulo 307, of two of its 18 members.
PERIOD = 307
COVER = (0, 1, 3, 44, 56, 61, 67, 75, 82, 91, 95, 124, 160, 178, 200, 210, 237, 262)
SHARD_BYTES = 4 << 20
PRIME = (1 << 31) - 1
_STEP = 1 << 20
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _powers(factor: int, modulus: int) -> np.ndarray:
    """1, factor, factor squared and so on; the modulus is under 2 to the 31, or 2 to the 64."""
    found = np.ones(1, np.uint64)
    while len(found) < _STEP + 4097:
        found = np.concatenate([found, found * np.uint64(pow(factor, len(found), modulus))])
        if modulus < 1 << 64:
            found %= np.uint64(modulus)
    return found


@lru_cache(1)
def _tables() -> tuple[np.ndarray, ...]:
    """A random number for each byte, the powers of the factor and those of its inverse, by either modulus."""
    of_byte = np.random.default_rng(42).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
    factors = (FACTOR, 1 << 64), (FACTOR % PRIME, PRIME)
    return of_byte, of_byte >> np.uint64(33), *(_powers(pow(f, sign, m), m) for f, m in factors for sign in (1, -1))


def string_names(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes (4096 at most) at the ascending positions ``at``.

    They join two polynomials, one with the modulus 2 to the 64, and one with a prime, as
    the first is the same for some strings of a regular form.
    """
    of_byte, small, powers, inverse, small_powers, small_inverse = _tables()
    names, prime = np.empty(len(at), np.uint64), np.uint64(PRIME)
    for low in range(0, len(data), _STEP):
        first, last = np.searchsorted(at, [low, low + _STEP])
        if first < last:
            part, places = data[low:low + _STEP + length], at[first:last] - low
            between = lambda terms, places=places: (s := np.append(np.uint64(0), np.cumsum(terms)))[places + length] - s[places]
            terms = small[part] * small_powers[:len(part)]
            terms = (terms & prime) + (terms >> np.uint64(31))  # the same modulo the prime, and small enough to add up
            rest = between(terms) % prime * small_inverse[places] % prime
            names[first:last] = between(of_byte[part] * powers[:len(part)]) * inverse[places] + rest * np.uint64(FACTOR)
    names ^= names >> np.uint64(32)
    return names * np.uint64(FACTOR)


def _again(names: np.ndarray) -> np.ndarray:
    """Which names occur more than once."""
    order = np.argsort(names)
    ranked = names[order]
    equal = np.concatenate([[False], ranked[1:] == ranked[:-1], [False]])
    again = np.empty(len(names), bool)
    again[order] = equal[1:] | equal[:-1]
    return again


class Shard:
    """The texts of one shard, joined, with what is known so far of their repeated names."""

    def __init__(self, texts: pd.DataFrame, notes: pd.DataFrame, length: int, shards: int):
        self.notes, self.length, self.shards = {kind: list(part) for kind, part in notes.groupby("kind")["names"]}, length, shards
        texts = kept_texts(texts, b"".join(self.notes.get(0, [])))
        self.rows = texts["row"].to_numpy()
        self.sizes = texts["content"].map(len).to_numpy(np.int64)
        self.data = np.frombuffer(b"".join(texts["content"]), np.uint8)
        self.room = np.repeat(np.cumsum(self.sizes), self.sizes) - np.arange(len(self.data))

    def told(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different ones of ``names``, in order, and where those of each bucket start; one more start closes the last."""
        names = np.sort(names)
        names = names[np.append(True, names[1:] != names[:-1])[:len(names)]]
        return names, np.concatenate([[0], np.searchsorted(names, bucket_borders(self.shards)), [len(names)]]).astype(np.int64)

    def _repeated(self, kind: int, names: np.ndarray) -> np.ndarray:
        """Which names occur twice here, or, as the answers to ``kind`` say, also in another shard."""
        order = np.argsort(names)
        ranked = names[order]
        first = np.append(True, ranked[1:] != ranked[:-1])[:len(names)]
        starts = np.concatenate([[0], np.searchsorted(ranked[first], bucket_borders(self.shards)), [first.sum()]]).astype(np.int64)
        again = np.diff(np.append(np.flatnonzero(first), len(names))) > 1
        for answer in self.notes.get(kind, []):
            low, high = starts[int.from_bytes(answer[:4], "little"):][:2]
            again[low:high] |= np.unpackbits(np.frombuffer(answer, np.uint8, offset=4), count=high - low).astype(bool)
        found = np.empty(len(names), bool)
        found[order] = np.repeat(again, np.diff(np.append(np.flatnonzero(first), len(names))))
        return found

    def sampled(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and the names there."""
        size = self.length - PERIOD + 1
        inside = np.zeros(PERIOD, bool)
        inside[list(COVER)] = True
        at = np.flatnonzero(np.resize(inside, len(self.data)) & (self.room >= size))
        return at, string_names(self.data, at, size)

    def candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts with a repeated sampled name close behind, and the names of their whole strings."""
        at, names = self.sampled()
        found = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        found[at[self._repeated(1, names)] + 1] = 1
        before = np.cumsum(found, dtype=np.int32)
        starts = np.flatnonzero((self.room >= self.length) & (before[PERIOD:PERIOD + len(self.data)] > before[:len(self.data)]))
        return starts, string_names(self.data, starts, self.length)

    def cut(self) -> dict[int, tuple[int, list[dict[str, int]], bytes]]:
        """By row: size, removed spans and what is left of each text that has no copies."""
        starts, names = self.candidates()
        starts = starts[self._repeated(2, names)]
        steps = np.zeros(len(self.data) + 1, np.int32)
        steps[starts] += 1
        steps[starts + self.length] -= 1
        gone = np.cumsum(steps)[:-1] > 0
        found, at = {}, 0
        for row, size in zip(self.rows.tolist(), self.sizes.tolist(), strict=True):
            part, text = gone[at:at + size], self.data[at:at + size]
            borders = np.flatnonzero(np.diff(np.concatenate([[False], part, [False]]))).tolist()
            spans = [{"start": s, "end": e} for s, e in zip(borders[::2], borders[1::2], strict=True)]
            found[row] = size, spans, (text[~part] if spans else text).tobytes()
            at += size
        for row in np.frombuffer(b"".join(self.notes.get(3, [])), ">i8").tolist():
            found.pop(row, None)
        return found


def _repeated(texts: DataFrame, notes: DataFrame, kind: int, shards: int, length: int) -> DataFrame:
    """(shard, kind, names): for each shard and bucket, a bit for each of its names that other shards have too."""

    def told(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(left, right, length, shards)
        names, starts = shard.told((shard.sampled() if kind == 1 else shard.candidates())[1])
        parts = np.split(names, starts[1:-1])
        return pd.DataFrame([(b, left["shard"].iloc[0], p.tobytes()) for b, p in enumerate(parts) if len(p)],
                            columns=["bucket", "shard", "names"])

    def compared(bucket: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(n, np.uint64) for n in bucket["names"]]
        names = np.concatenate(parts)
        again = np.split(_again(names), np.cumsum([len(p) for p in parts])[:-1])
        number = int(bucket["bucket"].iloc[0]).to_bytes(4, "little")
        rows = [(s, kind, number + np.packbits(a).tobytes()) for s, a in zip(bucket["shard"], again, strict=True) if a.any()]
        return pd.DataFrame(rows, columns=["shard", "kind", "names"])

    asked = texts.groupBy("shard").cogroup(notes.groupBy("shard")).applyInPandas(told, "bucket int, shard int, names binary")
    return asked.groupBy("bucket").applyInPandas(compared, "shard int, kind int, names binary")


def cut_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400,
                         shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(key, n_bytes, removed, kept): what is left of each text without its repeated strings, as bytes.

    ``removed`` lists the spans cut out of the text, each with start and end (exclusive) in bytes. Texts are UTF-8 bytes, a null one is empty. ``length`` is over 320 and at most 4096. Each
    repeated row counts as a text, so its strings are removed.
    """
    dealt = deal_texts(docs, key, text, length, shard_bytes)
    shards = dealt.shards
    # Of exact copies, only one text is read any further.
    notes = dealt.skipped.select("shard", F.lit(0).alias("kind"), "names")
    for kind in (1, 2):
        notes = notes.unionByName(_repeated(dealt.texts, notes, kind, dealt.shards, length))
    # Every string of a text with copies occurs again, so nothing is left of it.
    copied = dealt.rows.filter("copies > 1")
    notes = notes.unionByName(rows_by_shard(copied.filter("row = first"), dealt.shards).withColumn("kind", F.lit(3)))

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        # Keys stay in Arrow, where null and large ones keep their exact value.
        found = Shard(left.select(["row", "content"]).to_pandas(), right.to_pandas(), length, shards).cut()
        place = {row: i for i, row in enumerate(left["row"].to_pylist())}
        sizes, spans, kept = zip(*found.values(), strict=True) if found else ((), (), ())
        return pa.table({"key": left["key"].take(pa.array([place[row] for row in found], pa.int64())), "n_bytes": pa.array(sizes, pa.int64()),
                         "removed": pa.array(spans, _SPANS), "kept": pa.array(kept, pa.binary())})

    spans = "array<struct<start: bigint, end: bigint>>"
    out = dealt.texts.groupBy("shard").cogroup(notes.groupBy("shard")).applyInArrow(
        cut, f"key {dealt.texts.schema['key'].dataType.simpleString()}, n_bytes long, removed {spans}, kept binary")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    short = docs.select(F.col(key).alias("key"), F.octet_length(content).cast("long").alias("n_bytes"), F.array().cast(spans).alias("removed"),
                        content.alias("kept")).filter(F.col("n_bytes") < length)
    return out.unionByName(copied.select("key", "n_bytes", whole.alias("removed"), F.lit("").cast("binary").alias("kept"))).unionByName(
        short).withColumnRenamed("key", key)
