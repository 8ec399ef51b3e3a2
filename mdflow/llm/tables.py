"""Input tables of the corpus jobs and saved intermediate results.

The jobs read only the columns they name. Intermediate results are written as
Parquet to the shared work folder and read back: this cuts the lineage, so a
lost executor repeats one step and not the whole job, and gives the planner the
real size of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mdflow.catalog import saved, table_path

__all__ = ["corpus_table", "saved"]


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table; its file states the schema."""
    return spark.read.parquet(table_path(tables_dir, name))
