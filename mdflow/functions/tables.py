"""Row transforms that SQL text can call as tables.

A transform takes any table or subselect and returns its rows with more columns:
``SELECT * FROM with_calc(TABLE(SELECT * FROM lines WHERE c1 > 0))``. Its output
columns follow from those of the input, and Spark runs it on each input partition
by itself. Rows go through Python one by one (Arrow carries them there and back),
so where the plan is built in Python, a plain column expression does the same for less.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

_SUM = T.DecimalType(38, 10)
_EXACT = Context(prec=80, rounding=ROUND_HALF_UP)


class WithCalc:
    """Each row once, with calc = c1 + c2: exact to ten digits, NULL if either is NULL or the sum has over 28 whole digits."""

    @staticmethod
    def analyze(rows: AnalyzeArgument) -> AnalyzeResult:
        if not rows.isTable or not {"c1", "c2"} <= set(rows.dataType.fieldNames()):
            raise ValueError("with_calc takes a table with the columns c1 and c2")
        return AnalyzeResult(T.StructType([*rows.dataType.fields, T.StructField("calc", _SUM)]))

    def eval(self, row: Row):
        total = None
        if row["c1"] is not None and row["c2"] is not None:
            total = _EXACT.quantize(_EXACT.add(Decimal(str(row["c1"])), Decimal(str(row["c2"]))), Decimal("1E-10"))
        yield *row, total if total is not None and abs(total) < 10 ** 28 else None


#: Transforms by the name that SQL calls them by.
TRANSFORMS = {"with_calc": WithCalc}


def register_transforms(spark: SparkSession) -> None:
    """Make all row transforms known to the session's SQL."""
    for name, transform in TRANSFORMS.items():
        spark.udtf.register(name, udtf(transform, useArrow=True))
