"""Column functions on small hand-built inputs, including NULL, empty and non-ASCII values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mdflow.functions import dates, ids, text


def one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


def many(spark, col, values, ddl="v string"):
    return [r["r"] for r in spark.createDataFrame([(v,) for v in values], ddl).select(col.alias("r")).collect()]


def test_token_positions(spark):
    got = [one(spark, text.token(F.col("v"), ",", n), "a,,c") for n in (1, 2, 3, 4)]
    assert got == ["a", None, "c", None]
    assert one(spark, text.token(F.col("v"), ",", 0), "a,b") is None
    assert one(spark, text.token(F.col("v"), "::", 2), "a::b::c") == "b"
    assert one(spark, text.token(F.col("v"), "_", 1), None) is None


def test_char_codes_and_intersperse(spark):
    assert one(spark, text.char_codes("v"), "AB1") == "656649"
    assert one(spark, text.char_codes("v"), "a b") == "9732" + "98"
    assert one(spark, text.char_codes("v"), "é") == "233"
    assert many(spark, text.char_codes("v"), [None, ""]) == [None, None]
    assert one(spark, text.intersperse("v"), "abc") == "a,b,c"
    assert one(spark, text.intersperse("v", "-"), "é😀x") == "é-😀-x"
    assert many(spark, text.intersperse("v"), [None, ""]) == [None, None]


def test_replace_literal_is_left_to_right_without_overlap(spark):
    assert one(spark, text.replace_literal("v", "aa", "b"), "aaa") == "ba"
    assert one(spark, text.replace_literal("v", ".*", "x"), "a.*b") == "axb"
    assert one(spark, text.replace_literal("v", None, "x"), "abc") == "abc"
    assert one(spark, text.replace_literal("v", "b", None), "abc") == "ac"
    assert one(spark, text.strip_line_breaks("v"), "a\r\nb\nc") == "abc"


def test_quote_name(spark):
    assert many(spark, text.quote_name("v"), ["abc", '"Mixed"', None, ""]) == ['"ABC"', '"Mixed"', None, None]
    with pytest.raises(Exception):
        one(spark, text.quote_name("v"), 'ab"c')


def test_mask_letters_round_trip(spark):
    assert one(spark, text.mask_letters("v"), "Az-9") == "ZA-9"
    masked = one(spark, text.mask_letters("v"), "Az-9")
    assert one(spark, text.mask_letters("v", inverse=True), masked) == "AZ-9"
    perm = "QWERTYUIOPASDFGHJKLZXCVBNM"
    back = text.mask_letters(text.mask_letters("v", perm), perm, inverse=True)
    assert one(spark, back, "Hello, World") == "HELLO, WORLD"
    with pytest.raises(ValueError):
        text.mask_letters("v", "ABC")


def test_upper_ascii_and_concat(spark):
    assert many(spark, text.upper_ascii("v"), ["oat", "é", "", None]) == ["OAT", "é", None, None]
    df = spark.createDataFrame([("a", None, None), (None, None, None), ("", "b", "")], "x string, y string, z string")
    assert [r[0] for r in df.select(text.concat_skip_null("x", "y", "z")).collect()] == ["a", None, "b"]


def test_slice_columns(spark):
    cols = text.slice_columns("v", pad_to=6)
    df = spark.createDataFrame([("12 Main",), (" lead",), ("nospace",), (None,)], "v string")
    rows = df.select(*[c.alias(k) for k, c in cols.items()]).collect()
    assert rows[0].street_len == 7 and rows[0].first_space == 3 and rows[0].house == "12"
    assert rows[0].padded == "12 Mai"
    assert rows[1].house is None and rows[1].first_space == 1
    assert rows[2].first_space == 0 and rows[2].house is None and rows[2].padded == "nospac"
    assert all(v is None for v in rows[3])


def test_stable_id(spark):
    assert one(spark, ids.stable_id("v"), "abc") == "A9993E364706816ABA3E25717850C26C9CD0D89D"
    assert many(spark, ids.stable_id("v"), [None, ""]) == [None, None]


def test_encrypt_round_trip_and_length(spark):
    key = bytes(range(32))
    df = spark.createDataFrame([("abc",), ("0123456789abcdef",), ("",), (None,), ("abc",)], "v string")
    out = df.select("v", ids.encrypt_deterministic("v", key).alias("e")).select(
        "v", "e", ids.decrypt_deterministic("e", key).alias("back")).collect()
    assert len(out[0].e) == 16 and len(out[1].e) == 32
    assert out[0].back == "abc" and out[1].back == "0123456789abcdef"
    assert out[2].e is None and out[3].e is None
    assert out[0].e == out[4].e


def test_encrypt_known_answer(spark):
    # AES-256 known-answer vector: first block of CBC with a zero IV equals the ECB block.
    key = bytes.fromhex("603deb1015ca71be2b73aef0857d77811f352c073b6108d72d9810a30914dff4")
    plain = bytes.fromhex("6bc1bee22e409f96e93d7e117393172a")
    df = spark.createDataFrame([(bytearray(plain),)], "v binary")
    enc = df.select(ids.encrypt_deterministic("v", key, utf8=False).alias("e")).first()["e"]
    assert bytes(enc[:16]).hex() == "f3eed1bdb5d2a03c064b5a7e3db181f8"


def test_dates_parse_and_format(spark):
    d = dates.parse_date("v", "mm/dd/yyyy")
    assert many(spark, d, ["1/5/2014", "01/05/2014", "2/30/2014", "13/45/2019", "1/5/14", "", None, '"1/5/2014"']) == [
        dt.date(2014, 1, 5), dt.date(2014, 1, 5), None, None, None, None, None, None]
    ts = dates.parse_timestamp("v", "mm-dd-yyyy hh24:mi:ss")
    assert many(spark, ts, ["01-05-2014 13:01:02", "1-5-2014 13:01:02", "01-05-2014 25:00:00"]) == [
        dt.datetime(2014, 1, 5, 13, 1, 2), None, None]
    fb = dates.parse_timestamp_or_date_prefix("v")
    assert many(spark, fb, ["01-05-2014 13:01:02", "01-05-2014 garbage", "x"]) == [
        dt.datetime(2014, 1, 5, 13, 1, 2), dt.datetime(2014, 1, 5), None]
    out = spark.createDataFrame([(dt.date(2014, 1, 5),)], "d date").select(
        dates.format_value("d", "mm-dd-yyyy")).first()[0]
    assert out == "01-05-2014"
    assert dates.dated_name("f_YYYYMMDD.txt", None, dt.date(2024, 1, 2)) == "f_20240102.txt"
