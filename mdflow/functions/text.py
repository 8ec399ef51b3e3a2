"""String column functions.

All of them are native Spark expressions, so they stay inside whole-stage code
generation. Empty strings stand for "no value" in this warehouse: helpers
treat an empty input like NULL and return NULL instead of an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from mdflow.functions._util import as_col, ColumnOrName

UPPER_AZ = string.ascii_uppercase
LOWER_AZ = string.ascii_lowercase


def blank_to_null(c: ColumnOrName) -> Column:
    """The value, or NULL when it is the empty string."""
    return F.nullif(as_col(c), F.lit(""))


def token(s: ColumnOrName, sep: str, n: int) -> Column:
    """The n-th (1-based) piece of ``s`` split on every occurrence of ``sep``.

    Empty pieces count as positions; an empty piece, ``n < 1`` or ``n`` past
    the last piece gives NULL. The separator is literal and may be several
    characters long.
    """
    if n < 1:
        return F.lit(None).cast("string")
    if sep == "":
        return blank_to_null(as_col(s)) if n == 1 else F.lit(None).cast("string")
    return blank_to_null(F.split_part(as_col(s), F.lit(sep), F.lit(n)))


def char_codes(s: ColumnOrName) -> Column:
    """Decimal Unicode code points of every character, joined with nothing."""
    v = blank_to_null(s)
    return F.array_join(F.transform(F.split(v, ""), lambda ch: F.ascii(ch).cast("string")), "")


def intersperse(s: ColumnOrName, sep: str = ",") -> Column:
    """The characters of ``s`` with ``sep`` between each adjacent pair."""
    return F.array_join(F.split(blank_to_null(s), ""), sep)


def replace_literal(s: ColumnOrName, what: str, with_: str | None) -> Column:
    """Literal, left-to-right, non-overlapping replacement.

    A NULL or empty pattern returns the input unchanged and a NULL replacement
    deletes the pattern, unlike Spark's ``replace`` which returns NULL.
    """
    col = as_col(s)
    if not what:
        return col
    return F.replace(col, F.lit(what), F.lit(with_ or ""))


def strip_line_breaks(s: ColumnOrName) -> Column:
    """Remove every CR and LF character."""
    return F.translate(as_col(s), "\r\n", "")


def quote_name(s: ColumnOrName) -> Column:
    """Wrap an identifier in double quotes, upper-casing an unquoted one.

    A value already enclosed in quotes (with no other quote inside) is kept;
    any other placement of a double quote fails the job.
    """
    v = blank_to_null(s)
    inner = F.substring(v, 2, F.greatest(F.length(v) - 2, F.lit(0)))
    enclosed = (F.length(v) >= 2) & v.startswith('"') & v.endswith('"') & ~inner.contains('"')
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(~v.contains('"'), F.concat(F.lit('"'), F.upper(v), F.lit('"')))
        .when(enclosed, v)
        .otherwise(F.raise_error(F.concat(F.lit("misplaced double quote in name: "), v)).cast("string"))
    )


def mask_letters(s: ColumnOrName, alphabet: str | None = None, inverse: bool = False) -> Column:
    """Upper-case, then substitute A-Z through a permutation of the alphabet.

    Other characters pass unchanged. This hides names in test copies; it is
    reversible (``inverse=True``) and is not encryption.
    """
    perm = (alphabet or UPPER_AZ[::-1]).upper()
    if sorted(perm) != list(UPPER_AZ):
        raise ValueError("alphabet must be a permutation of the 26 letters A-Z")
    src, dst = (perm, UPPER_AZ) if inverse else (UPPER_AZ, perm)
    return F.translate(F.upper(blank_to_null(s)), src, dst)


def upper_ascii(s: ColumnOrName) -> Column:
    """Map a-z to A-Z and leave every other character, including non-ASCII letters."""
    return F.translate(blank_to_null(s), LOWER_AZ, UPPER_AZ)


def concat_skip_null(*cols: ColumnOrName) -> Column:
    """Concatenation where NULL and empty parts contribute nothing.

    The result is NULL only when every part is NULL or empty.
    """
    return blank_to_null(F.concat_ws("", *[as_col(c) for c in cols]))


def first_space(s: ColumnOrName) -> Column:
    """1-based position of the first blank, 0 when there is none."""
    return F.locate(" ", as_col(s))


def slice_columns(s: ColumnOrName, pad_to: int = 60, prefix_len: int = 4000) -> dict[str, Column]:
    """The string built-ins applied to one long value, NULL for NULL or empty input.

    Returns length, first blank position, text before the first blank,
    right-padded or cut value and the leading ``prefix_len`` characters.
    """
    v = blank_to_null(s)
    pos = first_space(v)
    return {
        "street_len": F.char_length(v),
        "first_space": pos,
        "house": F.when(pos > 1, F.substring(v, 1, pos - 1)),
        "padded": F.rpad(v, pad_to, " "),
        "short_street": F.substring(v, 1, prefix_len),
    }
