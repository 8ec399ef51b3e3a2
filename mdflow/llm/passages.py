"""Near-duplicate passages between documents, by compact windows of min-hashes.

A document is a sequence of shingles of five words. For one hash function, the
least hash in a run of shingles is its min-hash. The Cartesian tree of a document
groups all runs with the same min-hash into one compact window: a node (l, c, r)
stands for every run inside [l, r) that holds c. Only windows as wide as the
shortest passage wanted are kept, about two for each such width of text.

1. Windows of several hash functions are sorted by min-hash. In each group of
   equal ones, windows are joined to the first, not to each other, so a passage
   in very many documents costs as much as it has copies. The first may be of an
   unrelated text that holds the same few words. So each window is also joined to the
   first that goes on like it before its min-hash, and to the first that does so after it.
   Further ones in the text of the first are joined to the first of another text.
2. For two documents, windows are joined across hash functions. Where enough of
   them meet, the passage is a candidate.
3. The shingles of the first document's side are sent to the shards that asked,
   once for each shard, and passages are verified by their Jaccard similarity.
4. A near-duplicate passage has a long run of equal shingles in common with its partner. Where
   three texts or more share such a run, all but the first may be like each other and not like
   the first. They are gathered by the first, and what lies in no passage found is compared
   with all others there, the likeliest ones first, until one is like it.

Exact copies of a whole text are settled by its digest and are not read further.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mdflow.llm.shards import FACTOR, bucket_borders, deal_texts, kept_texts
from mdflow.llm.tables import saved

HASHES = 6
SHINGLE = 5
SHARD_BYTES = 4 << 20
#: ``before`` and ``after`` are hashes of the shingles on either side of the min-hash.
WINDOW = np.dtype([("name", "<u8"), ("at", "<u4"), ("left", "<u4"), ("right", "<u4"), ("text", "<u4"), ("before", "<u4"), ("after", "<u4")])
#: A window of this shard, and where the window lies that it is joined to.
HIT = np.dtype([("at", "<u4"), ("left", "<u4"), ("right", "<u4"), ("hash", "<u4"), ("shard", "<u4"), ("there", "<u4")])
#: Added to the hash function of a hit whose window shares a long run with further texts; twice if the first of these is its own.
CROWDED = 8
#: Part of a text, gathered with others by the text whose ``row`` is ``group``.
STRETCH = np.dtype([("group", "<i8"), ("row", "<i8"), ("start", "<u4"), ("size", "<u4")])
SPAN = np.dtype([("start", "<u4"), ("end", "<u4")])
SENT = np.dtype([("row", "<i8"), ("start", "<u4"), ("size", "<u4"), ("from_doc", "<u4")])
NOTE = "shard int, kind int, peer int, names binary"
PASSAGE = np.dtype([(c, "<i8") for c in ("row", "start_word", "end_word", "source", "source_start_word")] + [("similarity", "<f8")])


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, zero for white space and equal for both cases of A-Z; powers of the factor."""
    of_byte = np.random.default_rng(43).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
    of_byte[65:91] = of_byte[97:123]
    of_byte[[9, 10, 11, 12, 13, 32]] = 0
    return of_byte, np.cumprod(np.append(np.uint64(1), np.full(4095, FACTOR, np.uint64)))


def compact_windows(values: np.ndarray, low: np.ndarray, high: np.ndarray, least: int) -> np.ndarray:
    """(c, l, r) of all Cartesian tree nodes over the ranges [low, high) that are at least ``least`` wide.

    All ranges descend together. Equal values are ordered at random, which keeps the trees shallow.
    """
    wide = high - low >= least
    low, high = low[wide], high[wide]
    if not len(low):
        return np.empty((3, 0), np.int64)
    mask = np.uint64((1 << int(len(values)).bit_length()) - 1)
    drawn = np.random.default_rng(1).permutation(len(values))
    place = np.argsort(drawn)
    table = [(values & ~mask) | drawn.astype(np.uint64)]
    for step in range(int((high - low).max()).bit_length() - 1):
        last = table[-1]
        table.append(np.minimum(last, np.append(last[1 << step:], np.full(min(len(last), 1 << step), ~np.uint64(0)))))
    levels, found = np.stack(table), []
    while len(low):
        level = np.frexp((high - low).astype(float))[1] - 1
        best = np.minimum(levels[level, low], levels[level, high - (1 << level)])
        at = place[(best & mask).astype(np.int64)]
        found.append(np.stack([at, low, high]))
        low, high = np.concatenate([low, at + 1]), np.concatenate([at, high])
        wide = high - low >= least
        low, high = low[wide], high[wide]
    return np.concatenate(found, axis=1)


class Words:
    """The shingles of a shard's texts: ``values`` at each word, of which the last four of a text do not count."""

    def __init__(self, texts: pd.DataFrame, skipped: bytes):
        texts = kept_texts(texts, skipped)
        of_byte, powers = _tables()
        data = np.frombuffer(b"\n".join([*texts["content"], b""]), np.uint8)
        blank = of_byte[data] == 0
        starts = np.flatnonzero(~blank & np.append(True, blank[:-1])) if len(data) else np.empty(0, np.int64)
        ends = np.cumsum(texts["content"].map(len).to_numpy(np.int64) + 1)
        self.rows = texts["row"].to_numpy(np.int64)
        self.last = np.searchsorted(starts, ends)  # first word after each text
        self.first = np.append(0, self.last[:-1]).astype(np.int64)[:len(self.last)]
        words = np.empty(0, np.uint64)
        if len(starts):
            inside = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
            words = np.add.reduceat(of_byte[data] * powers[inside % len(powers)], starts)
        words = _mix(words)
        self.values = words.copy()
        for i in range(1, SHINGLE):
            self.values[:-i] += words[i:] * powers[i]
        self.values = _mix(self.values)

    def windows(self, least: int) -> np.ndarray:
        """Compact windows of all hash functions, by name; a name holds its hash function in its last bits.

        A third of the shortest passage is hashed on either side, so that one of both sides lies within any passage.
        """
        found, sums, reach = [], np.append(np.uint64(0), np.cumsum(self.values)), least // 3
        run = lambda low, high: _mix(sums[np.minimum(high, len(self.values))] - sums[np.maximum(low, 0)]) >> np.uint64(32)
        for k in range(HASHES):
            hashed = _mix(self.values ^ np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            at, low, high = compact_windows(hashed, self.first, self.last - SHINGLE + 1, least)
            part = np.empty(len(at), WINDOW)
            part["name"], part["at"], part["left"], part["right"] = hashed[at] & ~np.uint64(7) | np.uint64(k), at, at - low, high - at
            part["text"] = np.searchsorted(self.last, at, "right")
            part["before"], part["after"] = run(at - reach, at), run(at + 1, at + 1 + reach)
            found.append(part)
        found = np.concatenate(found)
        return found[np.lexsort([found["at"], found["name"]])]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(FACTOR)
    return x ^ (x >> np.uint64(29))


def _of(notes: pd.DataFrame, kind: int) -> pd.DataFrame:
    return notes[notes["kind"] == kind]


def _changes(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[:len(values)]


def _firsts(windows: np.ndarray, shard: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each window, the place of the first in its group, or of the first in another text if both share one.

    ``new`` marks the first window of each group; these, and windows without such a partner, get their own place.
    """
    places, heads, group = np.arange(len(new)), np.flatnonzero(new), np.cumsum(new) - 1
    first = heads[group]
    same = (shard == shard[first]) & (windows["text"] == windows["text"][first])
    other = np.minimum.reduceat(np.where(same, len(new), places), heads)[group]
    first = np.where(same, other, first)
    return np.where(new | (first == len(new)), places, first)


def _crowded(windows: np.ndarray, shard: np.ndarray, new: np.ndarray) -> np.ndarray:
    """1 for each window whose group has three texts or more, 2 for those in the text of the first; a text's windows stand together."""
    heads, group = np.flatnonzero(new), np.cumsum(new) - 1
    texts = np.cumsum(new | _changes(shard) | _changes(windows["text"]))
    many = np.maximum.reduceat(texts, heads) - texts[heads] > 1
    return many[group] * (1 + (texts == texts[heads][group]))


def packed(rows: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, as the high bytes of small numbers compress well together."""
    return rows.view(np.uint8).reshape(len(rows), -1).T.tobytes()


def unpacked(raw: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(kind.itemsize, -1).T).view(kind)[:, 0]


def join_windows(bucket: pd.DataFrame) -> pd.DataFrame:
    """Join each window to the first ones like it in another text; tell both shards, and ask the first's for its shingles.

    Windows that share a long run with further texts are marked, as these may be like them where the first are not.
    """
    parts = [unpacked(n, WINDOW) for n in bucket["names"]]
    windows = np.concatenate(parts)
    shard = np.repeat(bucket["shard"].to_numpy(), [len(p) for p in parts])
    order = np.lexsort([windows["at"], shard, windows["name"]])
    new = _changes(windows["name"][order])
    order = order[~new | ~np.append(new[1:], True)]  # those with a name of their own meet nothing
    windows, shard = windows[order], shard[order]
    if not len(windows):
        return pd.DataFrame([], columns=["shard", "kind", "peer", "names"])
    new, places = _changes(windows["name"]), np.arange(len(windows))
    joined, crowded = [places * len(windows) + _firsts(windows, shard, new)], [np.zeros(len(windows), np.int64)]
    for side in ("before", "after"):
        by = np.lexsort([windows[side], np.cumsum(new)])
        run = windows[by], shard[by], new | _changes(windows[side][by])
        joined.append(by * len(windows) + by[_firsts(*run)])
        crowded.append(_crowded(*run))
    pairs, pair = np.unique(np.concatenate(joined), return_inverse=True)
    marks = np.zeros(len(pairs), np.int64)
    np.maximum.at(marks, pair, np.concatenate(crowded))
    member, first = np.divmod(pairs, len(windows))
    member, first, marks = member[member != first], first[member != first], marks[member != first]
    own, there = windows[member], windows[first]
    hits = np.empty(len(member), HIT)
    hits["at"], hits["there"], hits["shard"], hits["hash"] = own["at"], there["at"], shard[first], (own["name"] & np.uint64(7)).astype(np.int64) + CROWDED * marks
    for side in ("left", "right"):
        hits[side] = np.minimum(own[side], there[side])
    rows = []
    for s, one in _split(hits, shard[member]):
        rows.append((s, 1, 0, one.tobytes()))
        for peer, asked in _split(one, one["shard"]):
            spans = np.empty(len(asked), SPAN)
            spans["start"], spans["end"] = asked["there"] - asked["left"], asked["there"] + asked["right"]
            rows.append((peer, 2, s, merged(spans).tobytes()))
    return pd.DataFrame(rows, columns=["shard", "kind", "peer", "names"])


def _split(rows: np.ndarray, by: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(by, kind="stable")
    values, starts = np.unique(by[order], return_index=True)
    return list(zip(values.tolist(), np.split(rows[order], starts[1:]), strict=True)) if len(rows) else []


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping spans as one; spans that only touch stay apart, as they may be of two texts."""
    spans = np.sort(spans, order=["start", "end"])
    reach = np.maximum.accumulate(spans["end"])
    new = np.append(True, spans["start"][1:] >= reach[:-1])[:len(spans)]
    out = spans[new]
    if len(out):
        out["end"] = np.maximum.reduceat(spans["end"], np.flatnonzero(new))
    return out


def dense_runs(shared: np.ndarray, least: int, similarity: float) -> list[tuple[int, int]]:
    """Longest stretches, ``least`` or wider, with enough shared places for their Jaccard similarity to reach ``similarity``."""
    part = 2 * similarity / (1 + similarity)
    borders = np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]])))
    starts, ends = borders[::2], borders[1::2]
    # Shared places gain and others lose, so that a stretch has enough of them if its sum is not negative.
    sums = np.append(0.0, np.cumsum(np.where(shared, 1 - part, -part)))
    before, after = sums[starts], sums[ends] + 1e-9
    found, left = [], [(0, len(starts))]
    while left:
        low, high = left.pop()
        if low == high or ends[high - 1] - starts[low] < least:
            continue
        minima = low + np.flatnonzero(before[low:high] <= np.minimum.accumulate(before[low:high]))
        open_, best = minima.tolist(), (0, low, low)
        for j in range(high - 1, low - 1, -1):
            while open_ and before[open_[-1]] <= after[j]:
                i = open_.pop()
                best = max(best, (int(ends[j] - starts[i]), i, j))
        width, i, j = best
        if width >= least:
            found.append((int(starts[i]), int(ends[j])))
            left += [(low, i), (j + 1, high)]
    return sorted(found)


def places_in(there: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles of ``here`` also stand ``there``, and where.

    Of several places, the one is taken that goes on from a neighbour with a single place, or else the one
    with as many equal ones before it as there are here.
    """
    ranked = np.argsort(there, kind="stable")
    ordered, index = there[ranked], np.arange(len(here))
    low = np.searchsorted(ordered, here)
    at = np.minimum(low, len(there) - 1)
    shared, places = ordered[at] == here, ranked[at]
    once = shared & (np.searchsorted(ordered, here, "right") - low == 1)
    several = shared & ~once
    if several.any():
        by = np.argsort(here, kind="stable")
        nth = np.empty(len(here), np.int64)
        nth[by] = index - np.searchsorted(here[by], here[by])
        last = np.searchsorted(ordered, here, "right") - 1
        places = np.where(several, ranked[np.minimum(at + nth, np.maximum(last, at))], places)
    if several.any() and once.any():
        shift = places - index
        after = np.minimum.accumulate(np.where(once, index, len(here))[::-1])[::-1]
        for near in (after, np.maximum.accumulate(np.where(once, index, -1))):
            to = index + shift[np.clip(near, 0, len(here) - 1)]
            inside = several & (near >= 0) & (near < len(here)) & (to >= 0) & (to < len(there))
            fits = np.flatnonzero(inside)[there[to[inside]] == here[inside]]
            places[fits] = to[fits]
    return shared, places


def _parted(at: np.ndarray, shift: np.ndarray) -> tuple[int, int] | None:
    """Last place before and first place after the greatest change of shift, or else the widest gap; None without either."""
    around = np.lib.stride_tricks.sliding_window_view(np.pad(shift, 11, "edge"), 23)
    steady = np.median(around, axis=1).astype(np.int64)  # single places elsewhere are no change
    at, steady = at[steady == shift], steady[steady == shift]
    change, gap = np.abs(np.diff(steady)), np.diff(at)
    weight = change if change.any() else gap - 1
    if not weight.any():
        return None
    best = np.flatnonzero(weight == weight.max())
    k = best[np.argmin(np.abs(2 * best - len(weight)))]
    return int(at[k]), int(at[k + 1])


def alike_stretches(here: np.ndarray, there: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, float]]:
    """(start, end, start there, similarity) of stretches of ``here`` that are like an equally long one of ``there``.

    A stretch that is not, as the other text has its parts further apart or in another order, is parted where
    the shift between both texts changes most, and each part is compared again.
    """
    shared, places = places_in(there, here)
    found, left = [], [(0, len(here))]
    while left:
        low, high = left.pop()
        for start, end in dense_runs(shared[low:high], least, similarity):
            start, end = low + start, low + end
            at = start + np.flatnonzero(shared[start:end])
            shift = places[at] - at
            first = start + int(np.median(shift))
            a, b = np.unique(here[start:end]), np.unique(there[max(0, first):max(0, first + end - start)])
            both = len(np.intersect1d(a, b, assume_unique=True))
            alike = both / (len(a) + len(b) - both)
            if alike >= similarity:
                found.append((start, end, max(0, first), alike))
            elif parted := _parted(at, shift):
                left += [(start, parted[0] + 1), (parted[1], end)]
    return sorted(found)


def verified(words: Words, hits: np.ndarray, sent: list[tuple[int, np.ndarray, np.ndarray]], least: int, similarity: float,
             enough: int) -> list[tuple]:
    """(row, start, end, source row, source start, similarity) of the passages that the candidates lead to."""
    values, found = words.values.astype(np.uint32), []
    hits_of = dict(_split(hits, hits["shard"]))
    for peer, spans, shingles in sent:
        order = np.argsort(spans["start"])
        offsets = np.cumsum(spans["size"]) - spans["size"]
        spans, offsets = spans[order], offsets[order]
        own = hits_of[peer]
        span = np.searchsorted(spans["start"], own["there"], "right") - 1
        text = np.searchsorted(words.last, own["at"], "right")
        for _, pair in _split(np.arange(len(own)), text * len(spans) + span):
            if np.bincount(own["hash"][pair] % CROWDED, minlength=HASHES).astype(bool).sum() < enough:
                continue
            s, t = span[pair[0]], text[pair[0]]
            low = int((own["at"][pair] - own["left"][pair]).min())
            here = values[low:int((own["at"][pair] + own["right"][pair]).max())]
            there = shingles[offsets[s]:offsets[s] + spans["size"][s]]
            for start, end, first, alike in alike_stretches(here, there, least, similarity):
                found.append((int(words.rows[t]), low + start - int(words.first[t]), low + end + SHINGLE - 1 - int(words.first[t]),
                              int(spans["row"][s]), int(spans["start"][s] - spans["from_doc"][s]) + first, alike))
    return found


def left_open(words: Words, hits: np.ndarray, sent: list[tuple[int, np.ndarray, np.ndarray]], found: list[tuple],
              least: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Stretches around the windows that share a long run with further texts, their shingles, and the places of those whose word is in no passage found."""
    spans = np.sort(np.concatenate([np.rec.fromarrays([np.full(len(s), peer), s["start"], s["row"]], names="shard,start,row") for peer, s, _ in sent]),
                    order=["shard", "start"])
    hits = hits[hits["hash"] >= CROWDED]
    place = lambda x, of: x["shard"].astype(np.int64) << 32 | x[of]
    text = np.searchsorted(words.last, hits["at"], "right")
    group = np.where(hits["hash"] < 2 * CROWDED, spans["row"][np.searchsorted(place(spans, "start"), place(hits, "there"), "right") - 1], words.rows[text])
    order = np.lexsort([hits["at"], group])
    at, text, group = hits["at"][order].astype(np.int64), text[order], group[order]
    low, high = np.maximum(at - least + 1, words.first[text]), np.minimum(at + least, words.last[text] - SHINGLE + 1)
    new = _changes(group) | _changes(text) | np.append(True, low[1:] > high[:-1])[:len(at)]
    heads, ends = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(at)])
    borders, is_open = np.zeros(len(words.values) + 1, np.int64), np.zeros(len(words.values), bool)
    is_open[at] = True
    for row, start, end, *_ in found:
        first = words.first[np.searchsorted(words.rows, row)]
        borders[first + start] += 1
        borders[first + end] -= 1
    is_open &= np.cumsum(borders)[:-1] == 0
    stretches = np.empty(len(heads), STRETCH)
    stretches["group"], stretches["row"], stretches["start"] = group[heads], words.rows[text[heads]], low[heads] - words.first[text[heads]]
    stretches["size"] = high[ends] - low[heads]
    parts = list(zip(low[heads].tolist(), high[ends].tolist(), strict=True))
    return stretches, [words.values[a:b].astype(np.uint32) for a, b in parts], [is_open[a:b] for a, b in parts]


def partners(stretches: np.ndarray, shingles: list[np.ndarray], is_open: list[np.ndarray], least: int, similarity: float) -> list[tuple]:
    """Passages like those of ``verified`` that hold open places of a stretch and are like any stretch of another text.

    Only stretches with too few equal shingles for the similarity are passed over.
    """
    rows, found, share = stretches["row"], [], 2 * similarity / (1 + similarity)
    if (rows == rows[0]).all() or not any(o.any() for o in is_open):
        return []
    borders = np.append(0, np.cumsum(stretches["size"], dtype=np.int64))
    values, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    held = np.unique(codes * len(rows) + np.repeat(np.arange(len(rows)), stretches["size"]))
    offsets, holder = np.searchsorted(held, np.arange(len(values) + 1) * len(rows)), held % len(rows)
    is_open = [o.copy() for o in is_open]
    for n, left in enumerate(is_open):
        if not left.any():
            continue
        mine = codes[borders[n]:borders[n + 1]]
        sizes = offsets[mine + 1] - offsets[mine]
        place = np.repeat(np.arange(len(mine)), sizes)
        other = holder[np.arange(len(place)) + np.repeat(offsets[mine] - np.cumsum(sizes) + sizes, sizes)]
        equal = np.bincount(other, minlength=len(rows)) * (rows != rows[n])
        likely = np.flatnonzero(equal >= share * least - 1e-9)
        likely = likely[np.argsort(-equal[likely], kind="stable")]
        for some in np.split(likely, range(100, len(likely), 100)):
            if not len(some) or not left.any():
                break
            slot = np.full(len(rows), -1)
            slot[some] = np.arange(len(some))
            among = slot[other] >= 0
            shared = np.zeros((len(some), len(mine)), bool)
            shared[slot[other[among]], place[among]] = True
            sums = np.pad(np.cumsum(shared - share, axis=1), [(0, 0), (1, 0)])  # as in ``dense_runs``
            after = -np.maximum.accumulate(sums[:, ::-1], axis=1)[:, ::-1]
            wide = (sums[:, least:] - np.minimum.accumulate(sums[:, :-least], axis=1)).max(axis=1) >= -1e-9
            for i in np.flatnonzero(wide & (shared & left).any(axis=1)).tolist():
                m, ends = some[i], np.searchsorted(after[i], 1e-9 - sums[i], "right") - 1  # of the longest stretch from each place
                reach = np.maximum.accumulate(np.where(ends - np.arange(len(ends)) >= least, ends, 0))
                holds = shared[i] & (reach[:-1] > np.arange(len(mine)))
                for start, end, first, alike in alike_stretches(shingles[n], shingles[m], least, similarity) if (left & holds).any() else []:
                    if left[start:end + SHINGLE - 1].any():
                        low = int(stretches["start"][n]) + start
                        found.append((int(rows[n]), low, low + end - start + SHINGLE - 1, int(rows[m]), int(stretches["start"][m]) + first, alike))
                        left[start:end + SHINGLE - 1] = is_open[m][first:first + end - start + SHINGLE - 1] = False
    return found


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 50, similarity: float = 0.8,
                      enough: int = HASHES // 2, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Passages of at least ``words`` words that are near-duplicates of a passage in another document.

    Returns key, start_word, end_word (exclusive), source_key, source_start_word
    and similarity. The source is the first document known to hold the passage; it
    has rows of its own, with itself as source, for each separate span that others share with it. An exact copy of a whole text has one row that names the text it copies.
    A null text is empty. Rows repeated with key and text appear once.
    """
    length = F.regexp_count(F.col("content").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    dealt = deal_texts(docs, key, text, 2 * words - 1, shard_bytes, length)
    least, shards = words - SHINGLE + 1, dealt.shards
    skipped = dealt.skipped.select("shard", F.lit(0).alias("kind"), F.lit(0).alias("peer"), "names")
    read = lambda left, notes: Words(left, b"".join(_of(notes, 0)["names"]))

    def told(left: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        windows = read(left, notes).windows(least)
        parts = np.split(windows, np.searchsorted(windows["name"], bucket_borders(shards)))
        return pd.DataFrame([(b, left["shard"].iloc[0], packed(p)) for b, p in enumerate(parts) if len(p)], columns=["bucket", "shard", "names"])

    def sent(left: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        asked = _of(notes, 2)
        shard, rows = (read(left, notes) if len(asked) else None), []
        for peer, names in asked.groupby("peer")["names"]:
            spans = merged(np.frombuffer(b"".join(names), SPAN))
            text_of = np.searchsorted(shard.last, spans["start"], "right")
            head = np.empty(len(spans), SENT)
            head["row"], head["start"], head["size"], head["from_doc"] = shard.rows[text_of], spans["start"], spans["end"] - spans["start"], shard.first[text_of]
            body = np.concatenate([shard.values[s:e] for s, e in spans.tolist()]).astype(np.uint32)
            rows.append((peer, 3, left["shard"].iloc[0], len(spans).to_bytes(8, "little") + head.tobytes() + body.tobytes()))
        return pd.DataFrame(rows, columns=["shard", "kind", "peer", "names"])

    def checked(left: pd.DataFrame, notes: pd.DataFrame) -> pd.DataFrame:
        hits, found, rest = np.frombuffer(b"".join(_of(notes, 1)["names"]), HIT), [], []
        if len(hits):
            answers = []
            for peer, raw in _of(notes, 3)[["peer", "names"]].itertuples(index=False):
                size = 8 + int.from_bytes(raw[:8], "little") * SENT.itemsize
                answers.append((peer, np.frombuffer(raw[8:size], SENT), np.frombuffer(raw[size:], np.uint32)))
            shard = read(left, notes)
            found = verified(shard, hits, answers, least, similarity, enough)
            stretches, shingles, is_open = left_open(shard, hits, answers, found, least)
            for b, some in _split(np.arange(len(stretches)), stretches["group"] % shards):
                body = [np.concatenate([x[i] for i in some]).tobytes() for x in (shingles, is_open)]
                rest.append((b, 1, len(some).to_bytes(8, "little") + stretches[some].tobytes() + b"".join(body)))
        return pd.DataFrame([(left["shard"].iloc[0] if len(left) else 0, 0, np.array(found, PASSAGE).tobytes()), *rest], columns=["bucket", "kind", "names"])

    def compared(bucket: pd.DataFrame) -> pd.DataFrame:
        found, parts = [np.frombuffer(b"".join(_of(bucket, 0)["names"]), PASSAGE)], []
        for raw in _of(bucket, 1)["names"]:
            size = 8 + int.from_bytes(raw[:8], "little") * STRETCH.itemsize
            head = np.frombuffer(raw[8:size], STRETCH)
            borders = np.cumsum(head["size"], dtype=np.int64)
            parts.append((head, *(np.split(x, borders[:-1]) for x in (
                np.frombuffer(raw, np.uint32, borders[-1], size), np.frombuffer(raw, bool, borders[-1], size + 4 * borders[-1])))))
        if parts:
            stretches, shingles, is_open = np.concatenate([p[0] for p in parts]), *([x for p in parts for x in p[i]] for i in (1, 2))
            order = np.lexsort([stretches["start"], stretches["row"]])  # so that reruns agree
            for _, some in _split(order, stretches["group"][order]):
                found.append(np.array(partners(stretches[some], [shingles[i] for i in some], [is_open[i] for i in some], least, similarity), PASSAGE))
        return pd.DataFrame(np.concatenate(found))

    by_shard = lambda notes: dealt.texts.drop("key").groupBy("shard").cogroup(notes.groupBy("shard"))
    joined = by_shard(skipped).applyInPandas(told, "bucket int, shard int, names binary").groupBy("bucket").applyInPandas(join_windows, NOTE)
    notes = skipped.unionByName(joined)
    answers = by_shard(notes).applyInPandas(sent, NOTE)
    found = saved(by_shard(notes.unionByName(answers)).applyInPandas(checked, "bucket int, kind int, names binary").groupBy("bucket").applyInPandas(
        compared, "row long, start_word long, end_word long, source long, source_start_word long, similarity double").distinct(), "passages")

    span = F.col("source_start_word") + F.col("end_word") - F.col("start_word")
    # One row for each start keeps a passage that very many documents share as small as any other.
    starts = found.groupBy(F.col("source").alias("row"), F.col("source_start_word").alias("start_word")).agg(F.max(span).alias("end_word"))
    before = Window.partitionBy("row").orderBy("start_word").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start_word") >= F.max("end_word").over(before), F.lit(True)).cast("int")
    part = F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0))
    spans = starts.withColumn("apart", apart).withColumn("part", part).groupBy("row", "part")
    sources = spans.agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word")).select(
        "row", "start_word", "end_word", F.col("row").alias("source"), F.col("start_word").alias("source_start_word"), F.lit(1.0).alias("similarity"))
    none = F.lit(0).cast("long")
    copies = dealt.rows.filter((F.col("copies") > 1) & (F.col("size") >= words)).select(
        "row", none.alias("start_word"), F.col("size").alias("end_word"), F.col("first").alias("source"), none.alias("source_start_word"),
        F.lit(1.0).alias("similarity")).distinct()
    keys = dealt.rows.groupBy("row").agg(F.first("key").alias("key"))
    return (found.unionByName(sources).unionByName(copies).join(keys, "row")
            .join(keys.select(F.col("row").alias("source"), F.col("key").alias("source_key")), "source")
            .select(F.col("key").alias(key), "start_word", "end_word", F.col("source_key").alias(f"source_{key}"), "source_start_word", "similarity"))
