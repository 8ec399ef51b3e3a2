"""Person master-data jobs over a folder of warehouse tables.

Each job reads the tables it needs with declared schemas from ``tables_dir``
and returns a DataFrame. Jobs that must leave tables or files behind write
them under a fresh folder of the shared work area (or ``out_dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.catalog import read_table, read_tables, shared_dir, table_path, work_path
from mdflow.functions.dates import format_value
from mdflow.operators.junk import junk_flags
from mdflow.operators.projection import filter_optional_params
from mdflow.operators.relational import keep_first
from mdflow.plans import person as P
from mdflow.plans.merges import consolidated
from mdflow.sinks.tables import load_full_refresh as refresh_table
from mdflow.sinks.tables import read_current, write_version
from mdflow.sinks.text import delimited_lines, export_lines

ENTITY_TABLES = ("persons", "person_identifiers", "person_names", "person_addresses", "code_values")


def _stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stage_person(*read_tables(spark, tables_dir, *ENTITY_TABLES))


def _dim(spark: SparkSession, tables_dir: str, rules: str = "exact") -> DataFrame:
    master = P.person_master(_stage(spark, tables_dir))
    return P.dim_person(master, read_table(spark, tables_dir, "person_contacts"), rules)


def stage_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged identifier rows of active real entities with their current attributes."""
    return _stage(spark, tables_dir)


def person_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide master rows: one per person and attribute set, one column per id system."""
    return P.person_master(_stage(spark, tables_dir))


def person_master_inactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows of retired entities, one per name, sex, birth date, enterprise id and legacy ids."""
    stage = P.stage_person(*read_tables(spark, tables_dir, *ENTITY_TABLES), profile="inactive")
    return P.person_master_variant(stage, "inactive")


def person_master_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows that pass the substring junk rules, for building a new target system."""
    return P.person_master_variant(_stage(spark, tables_dir), "build")


def dim_person_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person dimension built from the split master, secondary ids coalesced in the dimension."""
    split = P.person_master_variant(_stage(spark, tables_dir), "split")
    return P.dim_person(split, read_table(spark, tables_dir, "person_contacts"))


def dim_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person dimension with contact fields, junk people removed."""
    return _dim(spark, tables_dir)


def junk_person_filter(spark: SparkSession, tables_dir: str, rules: str = "exact") -> DataFrame:
    """Master rows flagged kept or rejected under a junk rule set."""
    master = P.person_master(_stage(spark, tables_dir))
    return master.select("ent_id", "last_name", "first_name", "middle_name", "legacy_id_1",
                         "legacy_id_2", "secondary_id", junk_flags(rules)["kept"].alias("kept"))


def person_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship run: stage, master and dimension tables, a pipe-delimited extract and its count.

    The dimension is written once and read back, so the extract and the
    control count do not recompute the joins. Lines follow ent_id, last name
    and first name (NULLs last); a value holding the separator or a line break
    fails the run rather than corrupt the file. Returns the written lines.
    """
    run = out_dir or work_path(spark, "person_extract")
    stage_dir, master_dir, dim_dir = (os.path.join(run, t) for t in ("stage", "master", "dim"))
    stage = _stage(spark, tables_dir)
    write_version(spark, stage, stage_dir)
    master = P.person_master(read_current(spark, stage_dir, stage.schema))
    write_version(spark, master, master_dir)
    contacts = read_table(spark, tables_dir, "person_contacts")
    dim = P.dim_person(read_current(spark, master_dir, master.schema), contacts)
    write_version(spark, dim, dim_dir)
    dim = read_current(spark, dim_dir, dim.schema)
    line = delimited_lines(dim, "|", "fail", overrides={"birth_date": format_value("birth_date", "mm-dd-yyyy")})
    extract_dir = os.path.join(run, "extract")
    export_lines(spark, dim.select(line.alias("line"), "ent_id", "last_name", "first_name"), extract_dir,
                 P.extract_lines_order())
    written = spark.read.text(extract_dir)
    counts = written.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit("person_extract").alias("extract_name"), "record_count")
    write_version(spark, counts, os.path.join(run, "control"))
    return written.select(F.col("value").alias("line"))


def id_crosswalk_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id mappings from the enterprise id to every other id system, and missing target ids."""
    return P.id_crosswalk(_dim(spark, tables_dir))


def known_nonduplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs reviewers marked as different people."""
    return P.known_nonduplicates(read_table(spark, tables_dir, "match_reviews"))


def extract_control_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts of the master-data run's extracts."""
    shared_dir(spark)
    dim = _dim(spark, tables_dir).checkpoint(eager=True)
    cross = P.id_crosswalk(dim).checkpoint(eager=True)
    return P.control_counts({
        "person_extract": dim,
        "id_crosswalk": cross,
        "missing_target": cross.filter(F.col("id_system") == "MISSING_TARGET"),
        "known_nonduplicates": P.known_nonduplicates(read_table(spark, tables_dir, "match_reviews")),
    })


def current_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity with its current legal name and home address, entities without them kept."""
    persons, names, addresses = read_tables(spark, tables_dir, "persons", "person_names", "person_addresses")
    out = P.current_attributes(persons.select("objid", "ent_id"), names, addresses)
    return out.select("objid", "ent_id", "last_name", "first_name", "street", "city", "state_code_id", "zip")


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of known entities with sex and state codes decoded."""
    persons, addresses, codes = read_tables(spark, tables_dir, "persons", "person_addresses", "code_values")
    joined = addresses.select("objid", "street", "state_code_id").join(
        persons.select("objid", "sex_code_id"), "objid", "inner")
    return P.decode_sex_state(joined, codes).select("objid", "sex", "state", "street")


def first_contact_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities enriched from their oldest contact record, one row per entity."""
    persons, contacts = read_tables(spark, tables_dir, "persons", "person_contacts")
    first = P.first_contacts(contacts.select("ent_id", "record_num", "phone", "email_address",
                                             "primary_language"))
    return persons.select("objid", "ent_id").join(first, "ent_id", "left").select(
        "objid", "ent_id", "record_num", "phone", "email_address", "primary_language")


def keep_first_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One identifier per entity and authority: active first, then least id, NULLs last."""
    ids = read_table(spark, tables_dir, "person_identifiers")
    order = [F.col("active_flag") != 1, F.col("id_value").isNull(), F.col("id_value")]
    return keep_first(ids, ["objid", "authority_id"], order)


PIVOT_AUTHORITIES = (100, 201, 202, 301, 302, 303, 400, 900)


def pivot_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers pivoted wide per entity and active state, greatest id per authority."""
    from mdflow.operators.relational import pivot_max
    ids = read_table(spark, tables_dir, "person_identifiers")
    cases = {f"id_{a}": F.col("authority_id") == a for a in PIVOT_AUTHORITIES}
    return pivot_max(ids, ["objid", "active_flag"], "id_value", cases)


def dim_patient_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity with the first id of each authority, its current legal name and birth date."""
    persons, ids, names = read_tables(spark, tables_dir, "persons", "person_identifiers", "person_names")
    return P.dim_patient_ids(persons, ids, names)


def search_persons(spark: SparkSession, tables_dir: str, last_name: str | None = None,
                   first_name: str | None = None, name_type: str | None = None) -> DataFrame:
    """Names filtered by optional parameters; a NULL parameter keeps every row."""
    names = read_table(spark, tables_dir, "person_names")
    return filter_optional_params(names, last_name=last_name, first_name=first_name, name_type=name_type)


def load_full_refresh(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Replace the person dimension target atomically with the current dimension."""
    target = target_dir or work_path(spark, "dim_person_target")
    dim = _dim(spark, tables_dir).select("ent_id", "last_name", "first_name", "birth_date", "target_id")
    return refresh_table(spark, dim, target)



def consolidate_persons(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record for each real person: the dimension after all merges of enterprise ids, written as a table."""
    merges = spark.read.parquet(table_path(tables_dir, "merge_log"))
    people = consolidated(_dim(spark, tables_dir), merges, P.MASTER_ID_COLUMNS)
    return refresh_table(spark, people, out_dir or work_path(spark, "persons_consolidated"))
