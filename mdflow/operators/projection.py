"""Projections and filters shared by loads: conforming layouts, optional parameters, time windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None,
                    constants: dict[str, object] | None = None) -> DataFrame:
    """Conform rows to a target layout in one ``select``.

    Source columns are renamed by ``renames`` (source -> target); target
    columns absent from the source become typed NULLs; ``constants`` fill
    stamp columns such as the loader and load time.
    """
    renames = renames or {}
    constants = constants or {}
    source = {renames.get(c, c): c for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name in constants:
            cols.append(F.lit(constants[f.name]).cast(f.dataType).alias(f.name))
        elif f.name in source:
            cols.append(F.col(source[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def filter_optional_params(df: DataFrame, strict: bool = True, **params: str | None) -> DataFrame:
    """Keep rows equal to every given (upper-cased) parameter; a NULL parameter means all.

    With ``strict`` a row whose column is NULL never matches a given
    parameter; otherwise NULL columns are kept too.
    """
    for col, value in params.items():
        if value is None:
            continue
        cond = F.col(col) == F.lit(value.upper())
        df = df.filter(cond if strict else (cond | F.col(col).isNull()))
    return df


def filter_trailing_days(df: DataFrame, ts: str, days: float, as_of: dt.datetime) -> DataFrame:
    """Rows with ``ts >= as_of - days``: inclusive, no upper bound, fractional days allowed."""
    return df.filter(F.col(ts) >= F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz"))


def first_present(*cols: str | Column) -> Column:
    """The first non-NULL value in priority order."""
    return F.coalesce(*[F.col(c) if isinstance(c, str) else c for c in cols])
