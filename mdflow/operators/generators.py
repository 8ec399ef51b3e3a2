"""Row generators: integer sequences and every string of a length over an alphabet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default alphabet of generated strings: lower-case letters, digits and three
# special characters (39 symbols).
DEFAULT_DOMAIN = "abcdefghijklmnopqrstuvwxyz" + "0123456789" + "_#$"


def generate_rows(spark: SparkSession, n: int) -> DataFrame:
    """Integers 1 to n as column ``n``; no rows when n < 1."""
    return spark.range(1, max(n, 0) + 1).select(F.col("id").alias("n"))


def sequence_per_row(n: Column) -> Column:
    """1 to n as an array for each row, empty when n < 1 (``sequence`` alone would count down)."""
    return F.when(n >= 1, F.sequence(F.lit(1), n.cast("int"))).otherwise(F.array().cast("array<int>"))


def generate_strings(spark: SparkSession, length: int, domain: str = DEFAULT_DOMAIN,
                     partitions: int | None = None) -> DataFrame:
    """Every string of ``length`` symbols from ``domain``, repetition allowed, in order.

    Row i of ``range(k ** length)`` is i written in base k with the domain as
    digits, so the work splits evenly over partitions with no cross join.
    """
    k = len(domain)
    if length < 1 or k == 0:
        return spark.createDataFrame([], "value string")
    total = k ** length
    ids = spark.range(0, total, numPartitions=partitions) if partitions else spark.range(0, total)
    digits = [F.substring(F.lit(domain), (F.floor(F.col("id") / F.lit(k ** (length - 1 - i))) % k + 1).cast("int"), 1)
              for i in range(length)]
    return ids.select(F.concat(*digits).alias("value"))
