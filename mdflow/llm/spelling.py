"""Spelling variants of words, found by search schemes over an FM-index.

Two words are near if one insertion, deletion or replacement of a character
turns one into the other. The error lies in one half of the word, so the other
half stands in both unchanged. There are two searches: one matches the first
half exactly and then reads on to the right, allowing one error; the other
matches the second half and reads on to the left.

An FM-index finds all words that start with what has been read so far as one
interval of suffix ranks, and narrows it with each character. The index of a set
of words is their delimited text with sorted suffixes; for reading to the right,
each word is written backwards.

Words meet where they share an exact half: both are dealt to groups by that half.
A group that a common half fills beyond a bounded size is split into blocks of
words and of queries, and every block of one meets every block of the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdflow.catalog import shared_dir
from mdflow.llm.links import ranges
from mdflow.llm.tables import saved

#: Words in one index, and queries that one task puts to it.
BLOCK_WORDS = 60_000
#: Queries that are followed at once.
QUERIES = 4096
END = 0


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of ``words`` in a row, as numbers, and where each word starts; one more start closes the last."""
    text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return text, np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])


class WordIndex:
    """FM-index of distinct words that are read from their last character to the first.

    A state is an interval [low, high) of the sorted suffixes: those that start
    with what was read, which ends at the end of a word.
    """

    def __init__(self, words: list[str]):
        text, starts = code_points([w + "\0" for w in words])
        self.letters = np.unique(np.delete(text, starts[1:] - 1))
        self.ends = starts[1:] - 1
        self.words, self.size = len(words), len(text)
        text = np.searchsorted(self.letters, text) + 1
        text[self.ends] = END
        # Each end is another one, so that suffixes differ within their word: sorting by 1, 2, 4, ... characters ends soon.
        rank, step = text + self.words, 1
        rank[self.ends] = np.arange(self.words)
        while True:
            keys = rank * (int(rank.max(initial=0)) + 1) + np.append(rank[step:], np.zeros(min(step, self.size), np.int64))
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            rank[order] = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])[:self.size])
            if not self.size or rank[order[-1]] == self.size - 1:
                break
            step *= 2
        self.before = text[order - 1]
        first = order[self.before == END]
        self.word_at = np.searchsorted(starts, first, "right") - 1
        self.places = np.sort(self.before * self.size + np.arange(self.size))
        self.above = np.searchsorted(np.sort(text), np.arange(len(self.letters) + 2))
        self.listed = np.searchsorted(self.places, np.arange(len(self.letters) + 2) * self.size)

    def _count(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """How often ``letter`` stands before the suffixes above ``rank``."""
        return np.searchsorted(self.places, letter * self.size + rank) - self.listed[letter]

    def read(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after ``letter`` (0 stands for one that no word has); empty if no word goes on so."""
        above = np.where(letter == END, 0, self.above[letter])
        low, high = above + self._count(letter, low), above + self._count(letter, high)
        return low, np.where(letter == END, low, high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(state, letter): all letters that may follow; found in the interval, or tried one by one if it is wider than the alphabet."""
        width, letters = high - low, len(self.letters)
        narrow, wide = np.flatnonzero(width <= letters), np.flatnonzero(width > letters)
        state = np.repeat(narrow, width[narrow])
        pairs = np.unique(state * (letters + 1) + self.before[ranges(low[narrow], width[narrow])])
        pairs = pairs[pairs % (letters + 1) != END]
        every = np.repeat(wide, letters) * (letters + 1) + np.tile(np.arange(1, letters + 1), len(wide))
        pairs = np.concatenate([pairs, every])
        return pairs // (letters + 1), pairs % (letters + 1)

    def whole(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(state, word) of the states in which a whole word was read."""
        none = np.zeros(len(low), np.int64)
        at = self._count(none, low)
        found = np.flatnonzero(self._count(none, high) > at)
        return found, self.word_at[at[found]]

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word), in this order: words that are one error away, which lies before the last ``exact`` characters of the query."""
        parts = [np.empty((2, 0), np.int64)]
        for first in range(0, len(queries) if self.words else 0, QUERIES):
            pairs = self._near(queries[first:first + QUERIES], exact[first:first + QUERIES])
            parts.append(np.stack([pairs // self.words + first, pairs % self.words]))
        return tuple(np.concatenate(parts, axis=1))

    def _near(self, queries: list[str], exact: np.ndarray) -> np.ndarray:
        raw, starts = code_points(queries)
        place = np.minimum(np.searchsorted(self.letters, raw), len(self.letters) - 1)
        text, free = np.where(self.letters[place] == raw, place + 1, END), np.diff(starts) - exact
        query, left = np.arange(len(queries)), np.diff(starts)  # left: characters not read yet
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.words)
        wrong = []
        while len(query):  # all queries read a character at a time, and branch where an error may stand
            open_ = left <= free[query]
            q, rest, a, b = query[open_], left[open_], low[open_], high[open_]
            at, letter = self.next_letters(a, b)
            after = self.read(a[at], b[at], letter)
            more = rest > 0
            swapped = more[at] & (letter != text[(starts[q] + rest - 1)[at]])
            wrong += [(q[more], rest[more] - 1, a[more], b[more]),  # the word lacks the character,
                      (q[at][swapped], rest[at][swapped] - 1, after[0][swapped], after[1][swapped]),  # has another one,
                      (q[at], rest[at], *after)]  # or has one more
            query, left, low, high = (x[left > 0] for x in (query, left, low, high))
            left = left - 1
            low, high = self.read(low, high, text[starts[query] + left])
            query, left, low, high = (x[low < high] for x in (query, left, low, high))
        query, left, low, high = map(np.concatenate, zip(*wrong, strict=True))
        found = []
        while len(query):  # the rest of each query is read without a further error
            query, left, low, high = (x[low < high] for x in (query, left, low, high))
            at, word = self.whole(low[left == 0], high[left == 0])
            found.append(query[left == 0][at] * self.words + word)
            query, left, low, high = (x[left > 0] for x in (query, left, low, high))
            left = left - 1
            low, high = self.read(low, high, text[starts[query] + left])
        return np.unique(np.concatenate(found))


def _halves(word: Column) -> Column:
    """For either search: its direction, the exact half of a query, and those under which a word may be asked for.

    The half of a query that has a character more or less than the word may be longer or shorter.
    """
    size = F.length(word)
    first = lambda n: F.left(word, F.floor(n / 2).cast("int"))
    last = lambda n: F.right(word, F.ceil(n / 2).cast("int"))
    asked = lambda half: F.array_distinct(F.array(half(size - 1), half(size), half(size + 1)))
    side = lambda right, half: F.struct(F.lit(right).alias("right"), half(size).alias("half"), asked(half).alias("asked"))
    return F.array(side(True, first), side(False, last))


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n, n_near, near_n, near): number of words that are near each one, and the one of largest n, of equals the least.

    ``words`` has distinct words and their n; near is null if there is none.
    """
    shared_dir(words.sparkSession)
    sides = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("side"))
    buckets = max(1, 4 * words.count() // block_words)
    bucket = lambda half: F.pmod(F.xxhash64("side.right", half), F.lit(buckets)).alias("bucket")
    listed = sides.select("word", "n", "side.right", F.explode("side.asked").alias("half")).select(
        "word", "n", "right", F.pmod(F.xxhash64("right", "half"), F.lit(buckets)).alias("bucket"), F.lit(False).alias("asks")).distinct()
    asking = sides.select("word", "n", "side.right", bucket("side.half"), F.lit(True).alias("asks"))
    rows = saved(listed.unionByName(asking), "spelling-halves")
    blocks = lambda asks: F.ceil(F.count_if(F.col("asks") == asks) / block_words).cast("int")
    sizes = rows.groupBy("right", "bucket").agg(blocks(False).alias("lists"), blocks(True).alias("queries")).filter("lists > 0 AND queries > 0")
    own, other = F.when(F.col("asks"), F.col("queries")).otherwise(F.col("lists")), F.when(F.col("asks"), F.col("lists")).otherwise(F.col("queries"))
    dealt = rows.join(sizes, ["right", "bucket"]).withColumn("own", F.pmod(F.xxhash64("word"), own)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), (other - 1).cast("long")))).select(
        "word", "n", "asks", "right", "bucket", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("listed"),
        F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("asking"))

    def searched(group: pd.DataFrame) -> pd.DataFrame:
        right = bool(group["right"].iloc[0])
        listed, asking = group[~group["asks"]].sort_values(["n", "word"], ascending=[False, True]), group[group["asks"]]
        names, queries = listed["word"].tolist(), asking["word"].tolist()
        exact = np.array([len(q) // 2 if right else len(q) - len(q) // 2 for q in queries], np.int64)
        turn = -1 if right else 1
        query, word = WordIndex([w[::turn] for w in names]).near([q[::turn] for q in queries], exact)
        if not right:  # where both searches find a word, it counts in the other one
            firsts = [q[:len(q) // 2] for q in queries]
            fresh = [not names[w].startswith(firsts[q]) for q, w in zip(query.tolist(), word.tolist(), strict=True)]
            query, word = query[fresh], word[fresh]
        query, first, count = np.unique(query, return_index=True, return_counts=True)  # the first is the most frequent one
        own, best = asking.iloc[query], listed.iloc[word[first]]
        return pd.DataFrame({"word": own["word"].array, "n": own["n"].array, "n_near": count, "near_n": best["n"].array, "near": best["word"].array})

    found = dealt.groupBy("right", "bucket", "listed", "asking").applyInPandas(searched, "word string, n long, n_near long, near_n long, near string")
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("near_n"), F.lit(None).cast("string").alias("near"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    return found.unionByName(none).groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2, dominance: int = 10,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct word of ``words``, a table with a row for each occurrence.

    A word's form is its near word of largest n, if that is ``dominance`` times
    as frequent or more; root is where the forms lead from word to word, or the word itself.
    Null, shorter and rarer words are left out. ``dominance`` is over 1, so that forms never run in a circle.
    """
    if dominance <= 1:
        raise ValueError("dominance must be over 1")
    counted = words.select(F.col(word).alias("word")).filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = saved(counted.filter(F.col("n") >= least_count), "spelling-words")
    formed = F.col("near_n") >= dominance * F.col("n")
    forms = saved(near_words(counted, block_words).select("word", "n", "n_near", F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n")), "spelling-forms")
    # Each step doubles how far a word has been followed. A form is more frequent than its word, so chains are short and end.
    steps = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(onward, "root", "left"), "spelling-roots")
        if joined.filter("next IS NOT NULL").isEmpty():
            break
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(joined.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
