"""Column-function jobs over names, codes and contacts, and contact extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.catalog import read_table, work_path
from mdflow.functions.render import render_columns
from mdflow.functions.text import (char_codes as codes_of, concat_skip_null as concat_parts,
                                   intersperse as spread, mask_letters as mask, quote_name,
                                   slice_columns, upper_ascii as ascii_upper)
from mdflow.sinks.text import export_delimited as write_delimited
from mdflow.sinks.text import export_enveloped as write_enveloped
from mdflow.sinks.text import numbered_lines


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_names")


def char_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimal code points of each last name, joined with nothing."""
    return _names(spark, tables_dir).select("objid", "last_name", codes_of("last_name").alias("codes"))


def intersperse(spark: SparkSession, tables_dir: str, sep: str = ",") -> DataFrame:
    """Each last name with a separator between its characters."""
    return _names(spark, tables_dir).select("objid", "last_name", spread("last_name", sep).alias("spread"))


def mask_letters(spark: SparkSession, tables_dir: str, alphabet: str | None = None,
                 inverse: bool = False) -> DataFrame:
    """Last names upper-cased and letter-substituted for test copies (not encryption)."""
    return _names(spark, tables_dir).select("objid", "last_name",
                                            mask("last_name", alphabet, inverse).alias("masked"))


def upper_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last names with only a-z upper-cased."""
    return _names(spark, tables_dir).select("objid", "last_name", ascii_upper("last_name").alias("upper_name"))


def concat_skip_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last, first and middle name concatenated with NULL parts contributing nothing."""
    return _names(spark, tables_dir).select(
        "objid", concat_parts("last_name", "first_name", "middle_name").alias("full"))


def slice_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, first blank, house number, padded and prefix forms of each street."""
    addresses = read_table(spark, tables_dir, "person_addresses")
    cols = slice_columns("street")
    return addresses.select("objid", *[c.alias(name) for name, c in cols.items()])


def quote_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes quoted for use as names; unquoted codes are upper-cased."""
    return read_table(spark, tables_dir, "code_values").select("code_id", quote_name("code").alias("quoted"))


def export_delimited(spark: SparkSession, tables_dir: str, sep: str = "|", header: bool = False,
                     on_conflict: str = "fail", out_dir: str | None = None) -> DataFrame:
    """The contact table written as unquoted delimited text; returns the written lines."""
    contacts = read_table(spark, tables_dir, "person_contacts")
    target = out_dir or work_path(spark, "export_delimited")
    write_delimited(spark, contacts, target, sep, header, on_conflict)
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))


def export_enveloped(spark: SparkSession, tables_dir: str, extension: str = "CONTACTS",
                     entity: str = "PERSON_CONTACT", enterprise: str = "01", version: str = "3.0",
                     sep: str = "|", out_dir: str | None = None) -> DataFrame:
    """Contacts as STAGEDATA records inside an enterprise and stage header envelope."""
    contacts = read_table(spark, tables_dir, "person_contacts")
    target = out_dir or work_path(spark, "export_enveloped")
    write_enveloped(spark, contacts, target, extension, entity, enterprise, version, sep)
    return numbered_lines(spark, target)


def unpivot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact cell as (row_num, col_name, col_value text), NULL cells included."""
    contacts = read_table(spark, tables_dir, "person_contacts")
    rendered = contacts.select(F.monotonically_increasing_id().alias("row_num"), *render_columns(contacts))
    return rendered.unpivot("row_num", contacts.columns, "col_name", "col_value")
