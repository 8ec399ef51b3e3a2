"""Single clauses of the file scans and writers, on lines made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from mdflow.functions.dates import parse_date
from mdflow.jobs.files import exact_sum
from mdflow.jobs.vendors import vendor_master_extract
from mdflow.sinks.files import read_binary_files, write_row_files
from mdflow.sources.files import split_lines
from mdflow.streaming.jobs import row_fingerprint


def test_sums_keep_ten_fraction_digits(spark):
    big = "9" * 28 + ".0000000000"
    rows = [("0.0000000001", "0.0000000002"), (big, "-0.0000000001"), ("-" + big, "0.5"), (big, "1"), (None, "1"), ("1000000000000000000000000000", "-0.0000000001")]
    df = spark.createDataFrame([(a and Decimal(a), Decimal(b)) for a, b in rows], "a decimal(38,10), b decimal(38,10)")
    got = [r[0] for r in df.select(exact_sum("a", "b")).collect()]
    assert got == [Decimal("0.0000000003"), Decimal("9" * 27 + "8.9999999999"), Decimal("-" + "9" * 27 + "8.5"), None, None, Decimal("9" * 27 + ".9999999999")]


def test_dates_have_at_most_two_digits_for_month_and_day(spark):
    texts = ["1/5/2014", "01/05/2014", "001/5/2014", "1/005/2014", "1/5/20145", "2/30/2014", "", None, "1/5/2014\n"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t").cast("string")).collect()]
    assert got == ["2014-01-05", "2014-01-05", *[None] * 7]


def test_only_the_carriage_return_of_a_line_end_is_dropped(spark):
    files = spark.createDataFrame([("a\r\r\nb\r\n\r\nc\r",)], "text string")
    assert [r.line for r in split_lines(files).orderBy("rec_num").collect()] == ["a\r", "b", "", "c\r"]


def test_fingerprints_tell_shifted_values_apart(spark):
    rows = [("a\u0001vb", "c"), ("a", "b\u0001vc"), ("a1:", "b"), ("a", "1:b"), (None, "n"), ("n", None), ("", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(row_fingerprint(df).alias("f")).distinct().count() == len(rows)


def test_vendors_have_one_row_for_each_site_supplied(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    table("lineitem", [(1, 10, 5.0), (1, 10, 2.0), (1, 11, 1.0), (1, 12, 4.0), (2, 10, 3.0)], "l_suppkey long, l_orderkey long, l_extendedprice double")
    table("orders", [(10, 100, "1995-01-02"), (11, 100, "1995-03-01"), (12, 101, "1996-01-01")], "o_orderkey long, o_custkey long, o_orderdate string")
    table("customer", [(100, 7), (101, 8)], "c_custkey long, c_nationkey int")
    table("nation", [(7, "N7"), (8, "N8")], "n_nationkey int, n_name string")
    table("supplier", [(1, "one", 7), (2, "two", 99), (3, "three", 8)], "s_suppkey long, s_name string, s_nationkey int")
    got = sorted(tuple(r) for r in vendor_master_extract(spark, str(tmp_path)).collect())
    assert got == [(1, "one", "N7", "N7", 2, 8.0, "1995-01-02", "1995-03-01"), (1, "one", "N7", "N8", 1, 4.0, "1996-01-01", "1996-01-01"),
                   (2, "two", None, "N7", 1, 3.0, "1995-01-02", "1995-01-02"), (3, "three", "N8", "UNASSIGNED", 0, None, None, None)]


def test_row_files_accept_a_uri(spark, tmp_path):
    df = spark.createDataFrame([("a.bin", b"one"), ("b.bin", b"two")], "name string, content binary")
    assert write_row_files(df, f"file://{tmp_path}/out", "name", "content").count() == 2
    assert {r.file_name: bytes(r.bytes) for r in read_binary_files(spark, f"{tmp_path}/out").collect()} == {"a.bin": b"one", "b.bin": b"two"}
