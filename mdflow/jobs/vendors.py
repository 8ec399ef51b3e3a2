"""Vendor and provider jobs over the purchasing and provider tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.catalog import table_path

#: Identifier types of providers that get a column of their own.
PROVIDER_ID_TYPES = ("SSN", "MRN", "EPI", "CID", "NPI", "DEA", "UPIN")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vendor_master_extract(spark: SparkSession, tables_dir: str, default_site: str = "UNASSIGNED") -> DataFrame:
    """One row per vendor and site that it has supplied, with the size and span of that business.

    A site is the nation of the ordering customer. Order lines are reduced to
    one row per vendor and order before any other table is read, and names are
    joined to the few rows per vendor that remain. Vendors without an order get the default site.
    """
    lines = _table(spark, tables_dir, "lineitem").groupBy("l_suppkey", "l_orderkey").agg(F.sum("l_extendedprice").alias("value"))
    orders = _table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    customers = _table(spark, tables_dir, "customer").select("c_custkey", "c_nationkey")
    nations = _table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    business = (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).join(customers, F.col("o_custkey") == F.col("c_custkey"))
                .groupBy("l_suppkey", "c_nationkey")
                .agg(F.count("*").alias("orders"), F.sum("value").alias("order_value"),
                     F.min("o_orderdate").alias("first_order"), F.max("o_orderdate").alias("last_order"))
                .join(nations.withColumnRenamed("n_name", "site"), F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    vendors = _table(spark, tables_dir, "supplier").join(
        nations.withColumnRenamed("n_name", "country"), F.col("s_nationkey") == F.col("n_nationkey"), "left")
    return vendors.join(business, F.col("s_suppkey") == F.col("l_suppkey"), "left").select(
        F.col("s_suppkey").alias("vendor_id"), F.col("s_name").alias("vendor_name"), "country",
        F.coalesce("site", F.lit(default_site)).alias("site"), F.coalesce("orders", F.lit(0)).alias("orders"), "order_value", "first_order", "last_order")


def dim_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per provider and distinct address, with its greatest identifier of each type in a column.

    Identifiers and addresses are lists inside the provider's row, so their
    codes are looked up without regrouping providers by address. Unknown codes
    give NULL; a provider without an address keeps one row.
    """
    codes = _table(spark, tables_dir, "code_values")
    providers = _table(spark, tables_dir, "providers")
    types = codes.filter("category = 'ID_TYPE'").select(F.col("code_id").alias("identity_type_id"), F.col("code").alias("type"))
    states = codes.filter("category = 'STATE'").select(F.col("code_id").alias("state_code_id"), F.col("code").alias("state"))
    typed = providers.select("prov_id", F.explode("identifiers").alias("i")).select(
        "prov_id", F.nullif(F.upper("i.identity_id"), F.lit("")).alias("value"), "i.identity_type_id").join(types, "identity_type_id")
    wide = typed.groupBy("prov_id").agg(*[
        F.max(F.when(F.col("type") == t, F.col("value"))).alias(f"{t.lower()}_id") for t in PROVIDER_ID_TYPES])
    placed = providers.select("prov_id", "prov_name", F.upper("prov_type").alias("prov_type"), "active_status", F.col("detail.npi").alias("detail_npi"),
                              F.explode_outer(F.array_distinct("addresses")).alias("a")).select("*", "a.*").drop("a")
    return placed.join(states, "state_code_id", "left").join(wide, "prov_id", "left").select(
        "prov_id", "prov_name", "prov_type", "active_status", F.coalesce(F.nullif("detail_npi", F.lit("")), "npi_id").alias("npi"),
        *[f"{t.lower()}_id" for t in PROVIDER_ID_TYPES if t != "NPI"],
        "addr_line_1", "addr_line_2", "city", "state", "zip", "phone", "fax").distinct()
