"""Physical-plan checks: no nested-loop joins, no Python in column functions,
no single-task window over the data in global-order operators."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mdflow.catalog import SCHEMAS, read_table
from mdflow.jobs import files, ops, registry, text
from mdflow.plans import registry as R
from mdflow.sources.paths import read_lines
from mdflow.streaming import jobs as streams


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_either_key_and_reconcile_plans_have_no_nested_loops(spark, small):
    facts = read_table(spark, small, "encounter_facts")
    snap = R.latest_snapshot(read_table(spark, small, "registry_snapshots"))
    dim = spark.createDataFrame([("E1", "R1")], "ent_id string, legacy_id_1 string")
    for df in (R.either_key_matches(facts, snap), R.reconcile_encounters(facts, snap, dim),
               R.orphan_encounters(facts, snap, True), ops.duplicate_scores(spark, small)):
        p = plan(df)
        assert "NestedLoop" not in p and "Cartesian" not in p


@pytest.mark.parametrize("job", [text.char_codes, text.intersperse, text.mask_letters, text.upper_ascii,
                                 text.concat_skip_null, text.slice_values, text.quote_names,
                                 registry.stable_pseudonyms, registry.encrypt_identifiers, registry.format_dates,
                                 registry.filename_tokens, registry.recode_values])
def test_column_functions_stay_in_the_jvm(spark, small, job):
    p = plan(job(spark, small))
    assert "EvalPython" not in p and "ArrowEval" not in p


def _single_partition_inputs(p: str) -> list[str]:
    lines = p.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_global_order_windows_run_only_over_per_partition_totals(spark, small):
    dfs = [ops.assign_surrogate_keys(spark, small), files.balanced_buckets(spark, small),
           read_lines(spark, small + "/*.parquet")
           .select("file_path", "rec_num")]
    for df in dfs:
        for child in _single_partition_inputs(plan(df)):
            assert "Aggregate" in child, child


def test_filters_and_projection_reach_the_scan(spark, small):
    df = registry.latest_snapshot(spark, small).select("mrn")
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(load_dt), EqualTo(load_dt" in p
    assert "ReadSchema: struct<load_dt:timestamp_ntz,mrn:string>" in p
    grouped = read_table(spark, small, "person_identifiers").groupBy("objid").agg(F.max("id_value"))
    assert "partial_max" in plan(grouped)


def test_salted_stage_equals_unsalted_stage_on_odd_rows(spark, data_root):
    from collections import Counter
    from mdflow.jobs.person import ENTITY_TABLES
    from mdflow.plans import person as P
    tables = [read_table(spark, os.path.join(data_root, "odd"), t) for t in ENTITY_TABLES]
    # hot_rows=2 salts nearly every entity; the default salts none at this size.
    salted = P.stage_person(*tables, hot_rows=2)
    plain = P.stage_person(*tables)
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


@pytest.mark.parametrize("job", [
    lambda spark, tables: streams.version_history(read_table(spark, tables, "inbound_files")),
    lambda spark, tables: streams.registry_rows(read_table(spark, tables, "inbound_files")),
    files.scan_rejects,
    files.run_sql_report,
], ids=["version_history", "registry_rows", "scan_rejects", "run_sql_report"])
def test_python_gets_few_landed_files_at_a_time(spark, tmp_path, job):
    landed = [(1, "/data/inbound/calc", "a.csv", dt.datetime(2024, 5, 1), b"1,2,x\n")]
    spark.createDataFrame(landed, SCHEMAS["inbound_files"]).write.parquet(str(tmp_path / "inbound_files.parquet"))
    p = plan(job(spark, str(tmp_path)))
    assert "BatchEvalPython " in p and "ArrowEvalPython " not in p
