"""Document fingerprints by winnowing.

Every run of k words (a k-gram) is hashed, and of each window of w neighbouring
hashes the least is kept, the rightmost one if several are equal. Two texts that
share k + w - 1 words in a row therefore share a hash, and its position says
where. All steps are array functions that run inside one row, so fingerprinting
needs no shuffle and no Python.

A mark holds both: the 32 bits of the hash, then the position counted down from
its greatest value. The least mark of a window is thus the rightmost of the least
hashes, and windows are compared as plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdflow.llm.tables import saved
from mdflow.operators.relational import with_running_totals

WORD = r"[^\x20\x09-\x0D]+"
_LAST = (1 << 31) - 1


def _wider(marks: str, more: int) -> Column:
    return F.transform(marks, lambda m, i: F.least(m, F.get(F.col(marks), i + more)))


def with_marks(docs: DataFrame, text: str = "text", name: str = "marks", gram: int = 5, window: int = 4) -> DataFrame:
    """``docs`` with the array ``name``: the marks of the text, by position.

    A text of fewer words than ``gram`` is one k-gram; one without words, or a
    null one, has no marks. Fewer hashes than ``window`` are one window.
    """
    # Each step is a column of its own, so that the next one reads finished arrays.
    step = "_winnow"
    docs = docs.withColumn(step, F.transform(
        F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))
    hashes = F.transform(step, lambda h, i: (
        F.shiftleft(F.xxhash64(h, *[F.get(F.col(step), i + j) for j in range(1, gram)]).bitwiseAND(0xFFFFFFFF), 31) + (F.lit(_LAST) - i)))
    docs = docs.withColumn(step, F.slice(hashes, 1, F.greatest(F.lit(1), F.size(step) - (gram - 1))))
    docs, spans = docs.withColumn("_windows", F.greatest(F.lit(1), F.size(step) - (window - 1))), 1
    while spans < window:  # least marks of ever wider windows
        more = min(spans, window - spans)
        docs = docs.withColumn(step, _wider(step, more))
        spans += more
    return docs.withColumn(name, F.array_distinct(F.slice(step, 1, F.col("_windows")))).drop(step, "_windows")


def mark_hashes(marks: Column) -> Column:
    """The distinct hashes of ``marks``, as signed numbers."""
    return F.array_distinct(F.transform(marks, lambda m: (F.shiftright(m, 31) - (1 << 31)).cast("int")))


def mark_positions(marks: Column) -> Column:
    """Word at which the k-gram of each mark starts, from 0."""
    return F.transform(marks, lambda m: (F.lit(_LAST) - m.bitwiseAND(_LAST)).cast("int"))


def digest(marks: Column) -> Column:
    """16 hexadecimal digits that stand for all marks of a text."""
    return F.lower(F.lpad(F.hex(F.xxhash64(marks)), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of hashes, 0 to 1; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(both / F.greatest(F.lit(1), F.size(a) + F.size(b) - both))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of an edited form of it, and how alike they are.

    The edit replaces the last quarter of the text's characters with the first
    as many of the next document in ascending order of ``key``; the last
    document is followed by the first. Rows with the same key are ordered by a
    hash of their text, null keys come last, and exact repeats have the same next document.

    Returns key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("key", "text"))
    sizes = docs.groupBy("key", "row").agg(F.max(F.length("text")).alias("n_chars"), F.count("*").alias("copies"))
    ranked = saved(with_running_totals(sizes, ["key", "row"]), "winnowing-order")
    count = max(1, ranked.count())
    # Which start of its text each document hands to the one before it.
    before = ranked.select(F.pmod(F.col("_index") + 1, F.lit(count)).alias("_index"), F.col("key").alias("to_key"),
                           F.col("row").alias("to_row"), F.expr("n_chars div 4").cast("int").alias("handed"))
    handing = ranked.join(before, "_index").drop("_index")
    whole = docs.join(handing.withColumnsRenamed({"key": "own_key", "row": "own_row"}),
                      F.col("key").eqNullSafe(F.col("own_key")) & (F.col("row") == F.col("own_row")))
    whole = with_marks(whole)
    handed = whole.select("to_key", "to_row", "copies", F.left("text", F.col("handed")).alias("start"), mark_hashes(F.col("marks")).alias("next_hashes"))
    handed = handed.filter("copies = 1").unionByName(handed.filter("copies > 1").dropDuplicates(["to_key", "to_row"])).drop("copies")
    both = whole.select("key", "row", "n_chars", "text", "marks").join(
        handed, F.col("key").eqNullSafe(F.col("to_key")) & (F.col("row") == F.col("to_row")))
    edited = with_marks(both.withColumn("edited", F.concat(F.left("text", F.col("n_chars") - F.expr("n_chars div 4").cast("int")), "start")),
                        "edited", "edited_marks")
    own = mark_hashes(F.col("marks"))
    return edited.select(
        F.col("key").alias(key), F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digest(F.col("marks")).alias("fingerprint"), digest(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(own, mark_hashes(F.col("edited_marks"))).alias("near_edited"), likeness(own, F.col("next_hashes")).alias("near_next"))
