"""Remote databases over JDBC: parallel table copies and pass-through extracts.

Reads push the projection and filter into the remote query. A table copy with
a numeric key is read in ``num_partitions`` key ranges in parallel; a
pass-through query runs as written on the remote side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mdflow.sinks.text import write_lines, delimited_lines


def jdbc_table_snapshot(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                        where: str | None = None, partition_column: str | None = None,
                        bounds: tuple[int, int] | None = None, num_partitions: int = 8,
                        properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A projected, optionally filtered copy of a remote table, read in parallel key ranges."""
    cols = ", ".join(columns) if columns else "*"
    query = f"(SELECT {cols} FROM {table}{' WHERE ' + where if where else ''}) src"
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", query)
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1])).option("numPartitions", str(num_partitions)))
    return reader.load()


def jdbc_passthrough_extract(spark: SparkSession, url: str, query: str, path: str, sep: str = "|",
                             properties: dict[str, str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Run native SQL on the remote system and write the rows as unquoted delimited text."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    rows = reader.load()
    if mode == "append":
        rows.select(delimited_lines(rows, sep).alias("value")).write.mode("append").text(path)
    else:
        write_lines(spark, rows.select(delimited_lines(rows, sep).alias("value")), path)
    return rows
