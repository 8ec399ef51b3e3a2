"""Person master data: staging, identifier pivot, dimension, extracts and counts.

Data flows entity store -> staged identifier rows -> one wide row per person
and attribute set -> person dimension (enriched, junk removed) -> extracts.
Every step is a lazy DataFrame plan; jobs materialize the stage, master and
dimension tables so that the extract and its control counts read a written
table instead of recomputing the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdflow.functions.text import blank_to_null
from mdflow.operators.junk import junk_flags
from mdflow.operators.projection import first_present
from mdflow.operators.relational import both_skew_join, hot_keys, keep_first, pivot_max, pivot_min, skew_join, union_all

# Assigning authorities of the identifier systems kept in the master.
SSN_AUTHORITY = 100
LEGACY_AUTHORITIES = (201, 202)
SECONDARY_AUTHORITIES = (301, 302, 303)
TARGET_AUTHORITY = 400
STAGE_AUTHORITIES = (SSN_AUTHORITY, *LEGACY_AUTHORITIES, *SECONDARY_AUTHORITIES, TARGET_AUTHORITY)

ATTRIBUTE_COLUMNS = ["last_name", "first_name", "middle_name", "sex", "birth_date", "street",
                     "other_designation", "city", "state", "zip"]
MASTER_ID_COLUMNS = ["ssn", "legacy_id_1", "legacy_id_2", "secondary_id", "target_id"]
MASTER_COLUMNS = ["ent_id", *ATTRIBUTE_COLUMNS, *MASTER_ID_COLUMNS]
CONTACT_COLUMNS = ["phone", "email_address", "phone_business", "phone_cell", "ethnicity",
                   "primary_language", "race", "emerg_contact_name", "emerg_contact_phone"]
DIM_COLUMNS = [*MASTER_COLUMNS, *CONTACT_COLUMNS]
STAGE_COLUMNS = ["objid", "ent_id", "id_value", "id_type", "authority_id", *ATTRIBUTE_COLUMNS]


def _blank_strings(df: DataFrame) -> DataFrame:
    return df.select(*[blank_to_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def code_lookup(codes: DataFrame, category: str, id_name: str, code_name: str) -> DataFrame:
    """(id, code) pairs of one code category.

    No broadcast hint: the planner broadcasts the lookup when the code
    table's files are under the broadcast threshold (a size known before
    the join runs) and falls back to a sort-merge join otherwise.
    """
    return codes.filter(F.col("category") == category).select(
        F.col("code_id").alias(id_name), F.col("code").alias(code_name))


def current_names(names: DataFrame, name_type: str = "L", current: int = 1) -> DataFrame:
    return names.filter((F.col("name_type") == name_type) & (F.col("current_flag") == current))


def current_addresses(addresses: DataFrame, addr_type: str = "Home", current: int = 1) -> DataFrame:
    return addresses.filter((F.col("addr_type") == addr_type) & (F.col("current_flag") == current))


def current_attributes(persons: DataFrame, names: DataFrame, addresses: DataFrame, current: int = 1,
                       hot_rows: int = 1_000_000) -> DataFrame:
    """Every entity with its current legal names and current home addresses (left joins).

    The type and current tests restrict the joined rows, not the entities, so
    an entity without them keeps one row with NULLs; several current rows fan out.
    """
    n = current_names(names, current=current).select("objid", "last_name", "first_name", "middle_name")
    a = current_addresses(addresses, current=current).select("objid", "street", "other_designation", "city",
                                            "state_code_id", "zip")
    # Each entity is one row, but may hold a large share of the names or addresses.
    many_names, many_homes = (hot_keys(df, ["objid"], hot_rows) for df in (n, a))
    named = both_skew_join(persons, n, ["objid"], "left", hot=(many_names.limit(0), many_names))
    return both_skew_join(named, a, ["objid"], "left", hot=(many_names, many_homes))


def decode_sex_state(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace sex and state code ids by their codes; NULL or unknown ids give NULL."""
    sex = code_lookup(codes, "SEX", "sex_code_id", "sex")
    state = code_lookup(codes, "STATE", "state_code_id", "state")
    return df.join(sex, "sex_code_id", "left").join(state, "state_code_id", "left")


# Staging profiles: the active flag required of entities and identifier rows,
# and the current flag required of names and addresses.
PROFILES = {"active": (1, 1), "inactive": (0, 0)}


def stage_person(persons: DataFrame, identifiers: DataFrame, names: DataFrame, addresses: DataFrame,
                 codes: DataFrame, authorities: tuple[int, ...] = STAGE_AUTHORITIES,
                 profile: str = "active", hot_rows: int = 1_000_000) -> DataFrame:
    """One row per active identifier of an active real entity, with its current attributes.

    Entities must have ``active_flag = 1`` and ``pseudo_person_flag = 0``;
    identifier rows must be active and from a listed authority. Each one is
    joined to every current legal name and current home address (left joins)
    and to the sex and state codes. Empty strings become NULL.

    The ``inactive`` profile takes retired entities instead: entity and
    identifier rows with active flag 0 and names and addresses with current
    flag 0. A different source system is staged by passing its authorities.
    """
    active, current = PROFILES[profile]
    people = persons.filter((F.col("active_flag") == active) & (F.col("pseudo_person_flag") == 0))
    ids = identifiers.filter((F.col("active_flag") == active) & F.col("authority_id").isin(list(authorities)))
    entity = decode_sex_state(current_attributes(people, names, addresses, current), codes)
    # One entity may own a large share of the identifier rows: salt it across tasks.
    staged = skew_join(
        ids.select("objid", "id_value", "id_type", "authority_id"),
        entity.select("objid", "ent_id", "last_name", "first_name", "middle_name", "sex",
                      "birth_date", "street", "other_designation", "city", "state", "zip"),
        ["objid"], "inner", hot_rows)
    return _blank_strings(staged.select(*STAGE_COLUMNS))


def person_master(stage: DataFrame) -> DataFrame:
    """One wide row per entity and attribute set, one column per identifier system.

    Groups by ``ent_id`` and all staged attributes (NULLs group together); the
    greatest id by binary string order wins within each system, and the
    secondary id is the first present of authorities 301, 302, 303.
    """
    auth = F.col("authority_id")
    cases = {
        "ssn": auth == SSN_AUTHORITY,
        "legacy_id_1": auth == LEGACY_AUTHORITIES[0],
        "legacy_id_2": auth == LEGACY_AUTHORITIES[1],
        "_s1": auth == SECONDARY_AUTHORITIES[0],
        "_s2": auth == SECONDARY_AUTHORITIES[1],
        "_s3": auth == SECONDARY_AUTHORITIES[2],
        "target_id": auth == TARGET_AUTHORITY,
    }
    wide = pivot_max(stage, ["ent_id", *ATTRIBUTE_COLUMNS], "id_value", cases)
    return wide.withColumn("secondary_id", first_present("_s1", "_s2", "_s3")).select(*MASTER_COLUMNS)


SPLIT_ID_COLUMNS = ["ssn", "legacy_id_1", "legacy_id_2", "secondary_id_1", "secondary_id_2", "secondary_id_3"]
INACTIVE_KEY = ["first_name", "last_name", "sex", "birth_date", "ent_id", "legacy_id_1", "legacy_id_2"]


def person_master_variant(stage: DataFrame, variant: str = "active") -> DataFrame:
    """The master in one of its variants.

    * ``active``: :func:`person_master`.
    * ``inactive``: one row per first name, last name, sex, birth date,
      enterprise id and the two legacy ids; among rows sharing those, the
      least by all other columns (NULLs last), so the survivor is fixed.
    * ``build``: rows the ``substring`` junk rules keep.
    * ``split``: the three secondary ids stay in their own columns and there
      is no target id; they are coalesced later, in the dimension.
    """
    if variant == "split":
        auth = F.col("authority_id")
        cases = {"ssn": auth == SSN_AUTHORITY, "legacy_id_1": auth == LEGACY_AUTHORITIES[0],
                 "legacy_id_2": auth == LEGACY_AUTHORITIES[1]}
        cases.update({f"secondary_id_{i + 1}": auth == a for i, a in enumerate(SECONDARY_AUTHORITIES)})
        return pivot_max(stage, ["ent_id", *ATTRIBUTE_COLUMNS], "id_value", cases).select(
            "ent_id", *ATTRIBUTE_COLUMNS, *SPLIT_ID_COLUMNS)
    master = person_master(stage)
    if variant == "active":
        return master
    if variant == "build":
        return master.filter(junk_flags("substring")["kept"])
    if variant == "inactive":
        rest = [c for c in MASTER_COLUMNS if c not in INACTIVE_KEY]
        order = [x for c in rest for x in (F.col(c).isNull(), F.col(c))]
        return keep_first(master, INACTIVE_KEY, order).select(*MASTER_COLUMNS)
    raise ValueError(f"unknown master variant {variant!r}")


def first_contacts(contacts: DataFrame) -> DataFrame:
    """The oldest (lowest ``record_num``) contact record of each enterprise id."""
    keyed = contacts.filter(F.col("ent_id").isNotNull())
    return keep_first(keyed, ["ent_id"], [F.col("record_num")])


def enrich_first_contact(master: DataFrame, contacts: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``fields`` from each row's oldest contact record; the row count is unchanged."""
    first = first_contacts(contacts.select("ent_id", "record_num", *fields))
    return master.join(first, "ent_id", "left")


def dim_person(master: DataFrame, contacts: DataFrame, rules: str = "exact") -> DataFrame:
    """The person dimension: master rows plus nine contact fields, junk people dropped.

    The contact fields come from the oldest secondary record of the same
    enterprise id and replace any master value, even when NULL. A row is kept
    only when the junk rules are known to be false for it. A split master has
    its secondary ids coalesced here, in priority order.
    """
    if "secondary_id_1" in master.columns:
        master = master.withColumn("secondary_id", first_present("secondary_id_1", "secondary_id_2", "secondary_id_3")) \
            .withColumn("target_id", F.lit(None).cast("string")).select(*MASTER_COLUMNS)
    enriched = enrich_first_contact(master, contacts, CONTACT_COLUMNS)
    enriched = enriched.select(*MASTER_COLUMNS, *[blank_to_null(F.col(c)).alias(c) for c in CONTACT_COLUMNS])
    return enriched.filter(junk_flags(rules)["kept"]).select(*DIM_COLUMNS)


def id_crosswalk(dim: DataFrame) -> DataFrame:
    """(ent_id, id_system, id_value) mappings, plus people still lacking a target id.

    Mapping rows are distinct and non-NULL. A person whose every dimension row
    has a NULL target id gets one ``MISSING_TARGET`` row with NULL value.
    """
    systems = {"SSN": "ssn", "LEGACY1": "legacy_id_1", "LEGACY2": "legacy_id_2",
               "SECONDARY": "secondary_id", "TARGET": "target_id"}
    long = dim.select("ent_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("id_system"), F.col(v).alias("id_value")) for k, v in systems.items()
    ])).alias("_m")).select("ent_id", "_m.id_system", "_m.id_value")
    maps = long.filter(F.col("id_value").isNotNull()).distinct()
    missing = (dim.groupBy("ent_id").agg(F.count("target_id").alias("_n"))
               .filter(F.col("_n") == 0)
               .select("ent_id", F.lit("MISSING_TARGET").alias("id_system"),
                       F.lit(None).cast("string").alias("id_value")))
    return maps.unionByName(missing)


def known_nonduplicates(reviews: DataFrame) -> DataFrame:
    """Pairs reviewed as different people, as stored: not reordered or deduplicated."""
    return reviews.filter(F.col("verified") == 2).select("match_id", "ent_id", "match_ent_id")


def control_counts(named: dict[str, DataFrame]) -> DataFrame:
    """(extract_name, record_count) per named result; an empty result counts 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("record_count"))
             .select(F.lit(name).alias("extract_name"), "record_count") for name, df in named.items()]
    return union_all(parts)


def extract_lines_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("ent_id", "last_name", "first_name")]


PATIENT_ID_AUTHORITIES = (100, 201, 202, 301, 302, 303, 400)


def dim_patient_ids(persons: DataFrame, identifiers: DataFrame, names: DataFrame,
                    authorities: tuple[int, ...] = PATIENT_ID_AUTHORITIES) -> DataFrame:
    """One row per entity with the first (least) id of each authority and its current legal name.

    Identifier rows of any state count; empty values are ignored. The name is
    the current legal name with the latest ``created_ts`` (ties: least last
    name, then first name, NULLs last). Entities with no ids or names stay.
    """
    ids = identifiers.withColumn("id_value", blank_to_null("id_value"))
    cases = {f"id_{a}": F.col("authority_id") == a for a in authorities}
    wide = pivot_min(ids, ["objid"], "id_value", cases)
    # Names per entity are few by the data model, so a window per entity is safe here.
    w = Window.partitionBy("objid").orderBy(
        F.col("created_ts").desc_nulls_last(), F.col("last_name").asc_nulls_last(),
        F.col("first_name").asc_nulls_last())
    name = (current_names(names).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("objid", "last_name", "first_name"))
    out = persons.select("objid", "ent_id", "birth_date").join(name, "objid", "left").join(wide, "objid", "left")
    return out.select("objid", "ent_id", "last_name", "first_name", "birth_date", *cases.keys())
