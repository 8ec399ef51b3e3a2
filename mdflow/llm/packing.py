"""Packing tokenized documents into sequences of a fixed length.

Each document becomes its token ids and an end id; only documents longer than a
sequence are cut. The pieces are spread over partitions, and every partition is
packed by best-fit decreasing. A lower bound from dual-feasible functions shows
how many sequences the pieces of a partition need at least. Partitions that meet
their bound are final. The others have a gap: they exchange their documents and
are packed again, as long as that saves sequences.

Texts are tokenized once, where they are read, and the ids are written to the
work area. What moves while packing is one short row for each piece; its ids join
it when its place is final. A long row of equal pieces is no hot key, since
partitions are drawn from a hash of the row and its place among its equals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdflow.llm.tables import saved
from mdflow.llm.tokens import WordEncoder

PIECES = "piece int, start long, length long, ids binary"
#: Pieces that one task packs; small enough for one worker, large enough to leave few half-empty sequences.
PARTITION_PIECES = 20_000


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(key, piece, start, length, ids) for each piece of at most ``capacity`` ids, of four bytes each, the low one first.

    A null or empty text is the end id alone. ``tokenizer`` is the path of the tokenizer's file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder(tokenizer)
        for batch in batches:
            rows = []
            for k, t in zip(batch[key], batch["_text"], strict=True):
                ids = encode(t) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((k, piece, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return rows.mapInPandas(cut, f"`{key}` {kind}, {PIECES}")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can go below.

    The greatest bound of two families of dual-feasible functions. The first
    counts items over capacity - k as full, those under k as empty. The second
    rounds (k + 1) * length / capacity down to whole parts of 1 / k.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number = np.concatenate([[0], np.cumsum(count)])
    words = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    k = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - k + 1]
    best = int(np.max(-(-(full * capacity + words[capacity - k + 1] - words[k]) // capacity)))
    size = np.arange(capacity + 1)
    for parts in range(1, 32):
        scaled = (parts + 1) * size
        # In units of capacity * parts, so that all stays in whole numbers.
        value = np.where(scaled % capacity == 0, size * parts, scaled // capacity * capacity)
        best = max(best, -(-int(value @ count) // (capacity * parts)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(bin, offset) of each item, longest first into the fullest bin that has room; number of bins."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0  # bit r is set if a bin with room r is open
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = open_rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                open_rooms &= ~(1 << room)
        else:
            at, room, used = used, capacity, used + 1
        bins[i], offsets[i] = at, capacity - room
        if room > n:
            with_room[room - n].append(at)
            open_rooms |= 1 << (room - n)
    return bins, offsets, used


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length: str = "length",
                partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies, gapless from 0.

    Lengths are 1 to ``capacity``. Columns of ``pieces`` with these two names
    are replaced. The exchange goes on until fewer than two partitions have a
    gap or an exchange saves nothing.
    """
    pieces = pieces.drop("sequence_id", "offset", "_part", "_gap", "_bins", "_draw")
    own = [F.col(f"`{c}`") for c in pieces.columns]
    kept = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields], "_draw long",
                      "_part int, sequence_id long, offset long, _bins long, _gap long"])

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group[length].to_numpy(np.int64)
        bins, offsets, used = best_fit(sizes, capacity)
        first = np.zeros(len(group), np.int64)
        first[np.unique(bins, return_index=True)[1]] = 1
        return group.assign(sequence_id=bins, offset=offsets, _bins=first, _gap=used - fewest_bins(sizes, capacity))

    def deal(rows: DataFrame, dealt: int) -> tuple[DataFrame, int]:
        """``rows`` packed in new partitions, numbered from ``dealt`` on; the next number."""
        parts = max(1, -(-rows.count() // partition_pieces))
        part = (F.pmod(F.xxhash64(F.lit(dealt), "_draw"), F.lit(parts)) + dealt).cast("int")
        again = rows.select(*own, "_draw").withColumn("_part", part)
        return saved(again.groupBy("_part").applyInPandas(packed, kept), "packing"), dealt + parts

    def totals(rows: DataFrame) -> tuple[int, int]:
        return tuple(rows.agg(F.coalesce(F.sum("_bins"), F.lit(0)), F.countDistinct("_part")).first())

    # The row's place in the saved table tells equal rows apart and stays the same when a task is repeated.
    draw = F.xxhash64(*own, F.monotonically_increasing_id())
    (current, dealt), final = deal(saved(pieces.withColumn("_draw", draw), "packing-input"), 0), []
    while True:  # each exchange that goes on has saved a sequence, so this ends
        gaps = current.filter("_gap > 0")
        before, parts = totals(gaps)
        if parts < 2:
            break
        again, dealt = deal(gaps, dealt)
        if totals(again)[0] >= before:
            break
        final.append(current.filter("_gap <= 0"))
        current = again
    number = (F.col("_part").cast("long") * (1 << 32) + F.col("sequence_id")).alias("sequence_id")
    return reduce(DataFrame.unionByName, [rows.select(*own, number, "offset") for rows in [*final, current]])


def packed_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                     end_id: int = 0, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """The pieces of :func:`token_pieces`, ids included, with sequence_id and offset.

    The ids of a sequence are those of its pieces, joined by offset.
    """
    pieces = saved(token_pieces(docs, tokenizer, key, text, capacity, end_id).withColumn("_piece", F.monotonically_increasing_id()), "token-ids")
    places = pack_pieces(pieces.select("_piece", "length"), capacity, partition_pieces=partition_pieces)
    return pieces.join(places.drop("length"), "_piece").drop("_piece")
