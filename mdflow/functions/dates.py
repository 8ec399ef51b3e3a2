"""Date and time masks: parsing text to dates and rendering dates as text.

The warehouse uses a small fixed set of masks; this is a lookup of those, not
a general mask parser. Parsing never fails a job: text that does not match,
impossible dates, NULL and empty text give NULL. Timestamps are built with
``try_make_timestamp_ntz`` so that the result does not depend on the session
time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from mdflow.functions._util import as_col, ColumnOrName
from mdflow.functions.text import blank_to_null

# The warehouse's date masks and their Spark datetime patterns, for output.
OUTPUT_MASKS = {
    "mm-dd-yyyy": "MM-dd-yyyy",
    "mm/dd/yyyy": "MM/dd/yyyy",
    "yyyy-mm-dd": "yyyy-MM-dd",
    "yyyymmdd": "yyyyMMdd",
    "yyyymmddhh24mi": "yyyyMMddHHmm",
    "yyyymmddhh24miss": "yyyyMMddHHmmss",
    "mm-dd-yyyy hh24:mi:ss": "MM-dd-yyyy HH:mm:ss",
}

# Date-only masks, with one- or two-digit month and day fields: Spark's pattern and the shape of the text.
_DATE_PARSE = {
    "mm-dd-yyyy": ("M-d-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}\z"),
    "mm/dd/yyyy": ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}\z"),
    "yyyy-mm-dd": ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}\z"),
    "yyyymmdd": ("yyyyMMdd", r"^\d{8}\z"),
}

# Masks with a time of day: a strict shape and the positions of
# year, month, day, hour, minute and second among the regex groups.
_TS_PARSE = {
    "mm-dd-yyyy hh24:mi:ss": (r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})\z", (3, 1, 2, 4, 5, 6)),
    "yyyymmddhh24mi": (r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})\z", (1, 2, 3, 4, 5, None)),
    "yyyymmddhh24miss": (r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z", (1, 2, 3, 4, 5, 6)),
}


def spark_pattern(mask: str) -> str:
    try:
        return OUTPUT_MASKS[mask.lower()]
    except KeyError:
        raise ValueError(f"unsupported date mask {mask!r}") from None


def format_value(c: ColumnOrName, mask: str) -> Column:
    """Render a date or timestamp under one of the warehouse masks; NULL stays NULL."""
    return F.date_format(as_col(c), spark_pattern(mask))


def parse_date(s: ColumnOrName, mask: str = "mm/dd/yyyy") -> Column:
    """Parse date text; month and day may have one or two digits, the year four."""
    key = mask.lower()
    if key not in _DATE_PARSE:
        raise ValueError(f"unsupported date mask {mask!r}")
    pattern, shape = _DATE_PARSE[key]
    text = blank_to_null(s)
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))


def parse_timestamp(s: ColumnOrName, mask: str = "mm-dd-yyyy hh24:mi:ss") -> Column:
    """Parse timestamp text under a strict mask to ``timestamp_ntz``."""
    key = mask.lower()
    if key in _DATE_PARSE:
        return parse_date(s, key).cast("timestamp_ntz")
    if key not in _TS_PARSE:
        raise ValueError(f"unsupported timestamp mask {mask!r}")
    regex, groups = _TS_PARSE[key]
    v = blank_to_null(s)
    parts = [F.lit(0) if g is None else F.regexp_extract(v, regex, g).cast("int") for g in groups]
    ok = v.rlike(regex)
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def parse_timestamp_or_date_prefix(s: ColumnOrName, ts_mask: str = "mm-dd-yyyy hh24:mi:ss",
                                   date_mask: str = "mm-dd-yyyy") -> Column:
    """Parse under ``ts_mask``; failing that, the first ten characters as a date at midnight."""
    col = as_col(s)
    prefix = F.substring(col, 1, 10)
    key = date_mask.lower()
    strict = {"mm-dd-yyyy": r"^\d{2}-\d{2}-\d{4}$", "mm/dd/yyyy": r"^\d{2}/\d{2}/\d{4}$",
              "yyyy-mm-dd": r"^\d{4}-\d{2}-\d{2}$"}[key]
    day = F.when(prefix.rlike(strict), parse_date(prefix, key))
    return F.coalesce(parse_timestamp(col, ts_mask), day.cast("timestamp_ntz"))


def dated_name(spec: str, *dates: dt.date | None) -> str:
    """Replace the literal ``YYYYMMDD`` in a file-name spec by the first given date."""
    first = next((d for d in dates if d is not None), None)
    if first is None:
        first = dt.date.today()
    return spec.replace("YYYYMMDD", first.strftime("%Y%m%d"))
