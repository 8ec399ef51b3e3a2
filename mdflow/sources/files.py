"""Landed files as rows: decoding, line splitting and line counts.

A landed file arrives as one row of (key columns, file name, content bytes).
Decoding (gzip by ``.gz`` suffix, then UTF-8) runs in a small Python function
per file; everything after that is native Spark: the text is split into
lines with ``posexplode`` so that line numbers are exact per file and files
are processed in parallel across tasks, with no global ordering.

For very large uncompressed files use :func:`mdflow.sources.paths.read_lines`,
which scans files by splits instead of holding a whole file in one row.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gunzip_all(data: bytes) -> bytes:
    # Concatenated gzip members are one stream, as with the gzip tool.
    out = []
    while data:
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        out.append(d.decompress(data))
        out.append(d.flush())
        data = d.unused_data
    return b"".join(out)


# Plain functions get a hundred files at a time. An Arrow batch would hold up to 10,000, whatever their size.
@F.udf(T.BinaryType(), useArrow=False)
def file_bytes(name: str | None, content: bytes | None) -> bytes | None:
    """Content bytes, gzip-decoded when the file name ends with ``.gz``."""
    if content is None:
        return None
    return _gunzip_all(bytes(content)) if name is not None and name.endswith(".gz") else bytes(content)


@F.udf(T.StringType(), useArrow=False)
def file_text(name: str | None, content: bytes | None) -> str | None:
    """Content as UTF-8 text, gzip-decoded when the file name ends with ``.gz``.

    Invalid UTF-8 sequences become U+FFFD rather than failing the job.
    """
    if content is None:
        return None
    data = _gunzip_all(bytes(content)) if name is not None and name.endswith(".gz") else bytes(content)
    return data.decode("utf-8", errors="replace")


def line_count(text: Column) -> Column:
    """Lines in text: LF-terminated lines plus a final unterminated one; 0 when empty."""
    lf = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    tail = F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    return (lf + tail).cast("long")


def decode_files(files: DataFrame, name_col: str = "file_name", content_col: str = "content",
                 text_col: str = "text") -> DataFrame:
    """Add the decoded text of each file and drop the raw bytes."""
    return (files.withColumn(text_col, file_text(F.col(name_col), F.col(content_col)))
            .drop(content_col))


def split_lines(files: DataFrame, text_col: str = "text", keep_cr: bool = False) -> DataFrame:
    """One row per line of each file's text, with its 1-based ``rec_num``.

    Lines end at LF; a CR before the LF is dropped unless ``keep_cr``; a final
    unterminated line counts; empty text gives no rows. Other columns of
    ``files`` are carried along.
    """
    others = [c for c in files.columns if c != text_col]
    pieces = files.select(*others, F.split(F.col(text_col), "\n", -1).alias("_pieces"))
    exploded = pieces.select(
        *others, F.size("_pieces").alias("_n"),
        F.posexplode("_pieces").alias("_pos", "line"))
    kept = exploded.filter((F.col("_pos") < F.col("_n") - 1) | (F.col("line") != ""))
    line = F.col("line") if keep_cr else F.when(
        F.col("_pos") < F.col("_n") - 1, F.regexp_replace("line", r"\r\z", "")).otherwise(F.col("line"))
    return kept.select(*others, (F.col("_pos") + 1).cast("long").alias("rec_num"),
                       line.alias("line"))


def file_lines(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines of landed file rows: ``keep`` columns, ``rec_num`` and ``line``."""
    keep = keep or ["file_id"]
    cols = list(dict.fromkeys(keep + ["file_name"]))
    decoded = decode_files(files.select(*cols, "content"))
    lines = split_lines(decoded)
    return lines.select(*keep, "rec_num", "line")
