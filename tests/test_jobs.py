"""Jobs without reference SQL, checked by laws, round trips and plain-Python readings."""

import datetime as dt
import gzip
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mdflow.catalog import read_table
from mdflow.jobs import files, ops, registry, text
from mdflow.sinks import tables as tbl
from mdflow.streaming import jobs as streams


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def test_char_codes_and_intersperse_match_python(spark, small):
    names = table(small, "person_names")

    def nz(v):
        return v if v else None

    codes = Counter((n["objid"], n["last_name"], "".join(str(ord(c)) for c in nz(n["last_name"]))
                     if nz(n["last_name"]) else None) for n in names)
    assert Counter(tuple(r) for r in text.char_codes(spark, small).collect()) == codes
    spread = Counter((n["objid"], n["last_name"], ",".join(nz(n["last_name"])) if nz(n["last_name"]) else None)
                     for n in names)
    assert Counter(tuple(r) for r in text.intersperse(spark, small).collect()) == spread


def test_encrypt_identifiers_laws(spark, small):
    rows = registry.encrypt_identifiers(spark, small).collect()
    snaps = table(small, "registry_snapshots")
    assert len(rows) == len(snaps)
    by_ssn = {}
    for r, s in zip(sorted(rows, key=lambda r: (r.load_dt, r.mrn or "", r.ssn_back or "")),
                    sorted(snaps, key=lambda s: (s["load_dt"], s["mrn"] or "", s["ssn"] or ""))):
        if r.ssn_back is None:
            assert r.ssn_enc is None
            continue
        assert len(r.ssn_enc) == 16 * (len(r.ssn_back.encode()) // 16 + 1)
        assert by_ssn.setdefault(r.ssn_back, bytes(r.ssn_enc)) == bytes(r.ssn_enc)
    assert Counter(r.ssn_back for r in rows) == Counter(s["ssn"] or None for s in snaps)


def test_unpivot_cells_covers_every_cell(spark, small):
    cells = text.unpivot_cells(spark, small).collect()
    contacts = table(small, "person_contacts")
    assert len(cells) == len(contacts) * 13
    by_row = {}
    for c in cells:
        by_row.setdefault(c.row_num, {})[c.col_name] = c.col_value
    rendered = Counter(tuple(sorted(v.items())) for v in by_row.values())

    def text_of(k, v):
        if v is None:
            return None
        return v.strftime("%Y-%m-%d %H:%M:%S") if isinstance(v, dt.datetime) else str(v)
    want = Counter(tuple(sorted((k, text_of(k, v)) for k, v in c.items())) for c in contacts)
    assert rendered == want


def test_full_refresh_keeps_old_contents_when_a_run_fails(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    good = spark.createDataFrame([(1, "a")], "k long, v string")
    tbl.load_full_refresh(spark, good, target)
    bad = spark.createDataFrame([(2, "b")], "k long, v string").select(
        "k", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")).cast("string").alias("v"))
    with pytest.raises(Exception):
        tbl.load_full_refresh(spark, bad, target)
    assert [tuple(r) for r in tbl.read_current(spark, target, good.schema).collect()] == [(1, "a")]
    tbl.load_full_refresh(spark, spark.createDataFrame([(3, "c")], "k long, v string"), target)
    assert [tuple(r) for r in tbl.read_current(spark, target, good.schema).collect()] == [(3, "c")]


def test_snapshot_append_is_idempotent(spark, small):
    hist = os.path.join(tempfile.mkdtemp(prefix="hist-"), "h")
    snaps = read_table(spark, small, "registry_snapshots")
    newest = snaps.agg(F.max("load_dt")).first()[0]
    latest = snaps.filter(F.col("load_dt") == newest)
    n1 = registry.load_append_snapshot(spark, small, dt.datetime(2025, 1, 1, 2), hist).count()
    assert n1 == snaps.count() + latest.count()
    rerun = registry.load_append_snapshot(spark, small, dt.datetime(2025, 1, 1, 2), hist)
    assert rerun.count() == n1
    tbl.load_append_snapshot(spark, latest, hist, dt.datetime(2025, 1, 1, 2))
    after = tbl.read_history(spark, hist, snaps.schema)
    assert after.count() == n1
    assert after.filter(F.col("load_dt") == newest).count() == latest.count()


def test_merge_param_changes_is_idempotent(spark, small):
    target = os.path.join(tempfile.mkdtemp(prefix="params-"), "p")
    once = Counter(tuple(r) for r in ops.merge_param_changes(spark, small, target).collect())
    twice = Counter(tuple(r) for r in ops.merge_param_changes(spark, small, target).collect())
    assert once == twice


def test_vendor_feeds_count_written_lines(spark, small):
    out = tempfile.mkdtemp(prefix="feeds-")
    got = {r.outbound_file_id: r for r in registry.vendor_feeds(spark, small, out_dir=os.path.join(out, "f")).collect()}
    facts = Counter(r["source_system_cd"] for r in table(small, "encounter_facts"))
    assert set(got) == {1, 2, 5}
    assert got[1].recs_in_file == facts["SRC1"] and got[1].generated_filename == "src1_enc_20241231.txt"
    assert got[2].generated_filename == "src2_enc_20241215.txt.gz" and got[2].status == "COMPLETED"
    assert got[5].recs_in_file == facts["SRC5"]
    with gzip.open(next(p for p in __import__("glob").glob(os.path.join(out, "f", "files", "export-*", "2", "src2_enc_20241215.txt.gz")))) as fh:
        assert fh.readline().count(b",") >= 19


def test_session_stream_survives_restart_and_small_batches(spark, small):
    from pyspark.sql import Window
    events = read_table(spark, small, "session_events")
    want = Counter(tuple(r) for r in ops.session_audit(spark, small).collect())
    # Deliver the events as three files in arrival order; each file lands later.
    cut = events.withColumn("_b", F.ntile(3).over(Window.orderBy("received_ts", "event_id")))
    tables_dir = tempfile.mkdtemp(prefix="stream-tables-")
    folder = os.path.join(tables_dir, "session_events.parquet")
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    out = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "run")
    for b in (1, 2, 3):
        part = os.path.join(staging, f"b{b}")
        cut.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(part)
        os.makedirs(folder, exist_ok=True)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(folder, f"b{b}-{name}"))
        if b == 1:
            first = streams.stream_session_audit(spark, tables_dir, out_dir=out).count()
            assert 0 < first
    final = Counter(tuple(r) for r in streams.stream_session_audit(spark, tables_dir, out_dir=out).collect())
    assert final == want
    again = Counter(tuple(r) for r in streams.stream_session_audit(spark, tables_dir, out_dir=out).collect())
    assert again == want


def test_streams_equal_batch_in_one_file_per_batch(spark, small):
    tables_dir = tempfile.mkdtemp(prefix="stream-one-")
    folder = os.path.join(tables_dir, "events.parquet")
    events = read_table(spark, small, "events")
    events.repartition(4).write.parquet(folder)
    log = streams.stream_log_threshold(spark, tables_dir, max_files=1)
    want = events.filter(F.col("event_type") != "view").count()
    assert log.count() == want
