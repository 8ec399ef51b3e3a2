import datetime as dt
import glob
import gzip
import os
import random
from pathlib import Path

import pytest

from mdflow.catalog import SCHEMAS
from mdflow.jobs import feeds
from mdflow.plans.merges import current_ids, rekeyed
from mdflow.sinks import fs
from mdflow.sinks.tables import read_current, write_version

FACTS = SCHEMAS["encounter_facts"]
FEED = ("outbound_file_id long, vendor_cd string, file_type string, frequency string, active_flag string, ready_flag string, "
        "source_system_cd string, filename_spec string, delimiter string, compress_flag string, extract_dt date, thru_dt date, "
        "generated_filename string, recs_in_file long, status string")


def fact(source, day, **values):
    row = dict.fromkeys(FACTS.fieldNames()) | {"source_system_cd": source, "admit_dt": dt.datetime(2024, 5, day, 23, 59)} | values
    return tuple(row[c] for c in FACTS.fieldNames())


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up feeds and facts; one value holds a separator."""
    rows = [fact("A", 1), fact("A", 2, last_name="x"), fact("A", 2, last_name="x"), fact("A", 3), fact("B", 1, city="a|b"), fact("a", 1)]
    spark.createDataFrame(rows, FACTS).write.parquet(str(tmp_path / "encounter_facts.parquet"))
    day = lambda d: dt.date(2024, 5, d)
    f = lambda i, source, active="Y", ready="Y", mark="|", gz="N", first=None, last=None, vendor="V": (
        i, vendor, None, "DAILY", active, ready, source, "f_YYYYMMDD.txt", mark, gz, first, last, "old", 7, "COMPLETED")
    rows = [f(1, "A", first=day(2), last=day(2), gz="Y"), f(2, "A", first=day(2)), f(3, "B"), f(4, "B", mark=","), f(5, "A", ready="N"),
            f(6, "A", active=None), f(7, "none", gz="Y"), f(8, "A", vendor="W"), f(9, "none", gz="?")]
    spark.createDataFrame(rows, FEED).write.parquet(str(tmp_path / "outbound_feeds.parquet"))
    return str(tmp_path)


def test_the_feeds_are_sent_to_the_facts(spark, tables):
    facts = spark.read.schema(FACTS).parquet(os.path.join(str(tables), "encounter_facts.parquet"))
    wanted = spark.createDataFrame([(1, "A", "|", None, None)], "outbound_file_id long, source_system_cd string, delimiter string, extract_dt date, thru_dt date")
    plan = feeds.feed_lines(facts, wanted)._jdf.queryExecution().executedPlan().toString()
    sent = plan[plan.index("BroadcastExchange"):]
    assert plan.count("BroadcastExchange") == 1 and "enc_num" not in sent


def test_due_feeds_are_sent_and_the_others_keep_their_state(spark, tables, tmp_path):
    out = str(tmp_path / "run")
    got = {r.outbound_file_id: tuple(r)[1:] for r in feeds.run_outbound_feeds(spark, tables, dt.date(2024, 6, 1), vendor_cd="v", out_dir=out).collect()}
    assert got == {
        1: ("N", "f_20240502.txt", 2, "COMPLETED"), 2: ("N", "f_20240502.txt", 3, "COMPLETED"), 3: ("Y", "old", 7, "FAILED"),
        4: ("N", "f_20240601.txt", 1, "COMPLETED"), 5: ("N", "old", 7, "COMPLETED"), 6: ("Y", "old", 7, "COMPLETED"),
        7: ("N", "f_20240601.txt", 0, "COMPLETED"), 8: ("Y", "old", 7, "COMPLETED"), 9: ("N", "f_20240601.txt", 0, "COMPLETED")}
    (export,) = glob.glob(os.path.join(out, "files", "*"))
    written = {os.path.relpath(p, export): Path(p).read_bytes() for p in glob.glob(os.path.join(export, "[0-9]*", "*"))}
    assert written.keys() == {"1/f_20240502.txt", "2/f_20240502.txt", "4/f_20240601.txt", "7/f_20240601.txt", "9/f_20240601.txt"}
    assert gzip.decompress(written["1/f_20240502.txt"]).decode() == ("A|||x" + "|" * 15 + "05-02-2024 23:59:00|\n") * 2
    assert written["2/f_20240502.txt"].count(b"\n") == 3 and gzip.decompress(written["7/f_20240601.txt"]) == written["9/f_20240601.txt"] == b""


def test_history_has_each_run_of_a_feed(spark, tables, tmp_path):
    runs = [{"vendor_cd": "v", "frequency": "weekly"}, {"vendor_cd": "v"}, {}]
    got = feeds.feed_run_history(spark, tables, runs, str(tmp_path / "runs")).collect()
    assert {(r.outbound_file_id, r.run_id): (r.status, r.recs_in_file) for r in got} == {
        (1, 2): ("COMPLETED", 2), (2, 2): ("COMPLETED", 3), (3, 2): ("FAILED", None), (4, 2): ("COMPLETED", 1), (7, 2): ("COMPLETED", 0),
        (9, 2): ("COMPLETED", 0), (3, 3): ("FAILED", None), (8, 3): ("COMPLETED", 4)}
    assert all(r.start_ts <= r.end_ts and bool(r.err_msg) == (r.status == "FAILED") for r in got)


def test_a_feed_that_no_file_can_be_named_for_fails_alone(spark, tables, tmp_path):
    lines = spark.createDataFrame([(1, "a", False), (2, "b", False), (3, "c", True)], "outbound_file_id long, value string, unsafe boolean")
    names = spark.createDataFrame([(1, "../x", False), (2, "good name %41.txt", False), (3, "c", False), (4, None, True)], "outbound_file_id long, name string, compress boolean")
    got = {r.outbound_file_id: (r.lines, r.cause is None) for r in feeds.send_feeds(lines, names, str(tmp_path / "sent")).collect()}
    assert got == {1: (1, False), 2: (1, True), 3: (1, False), 4: (0, False)}


def plain_current(merges, start):
    best = {}
    for survivor, retired, at in merges:
        if survivor and retired and survivor != retired:
            best[retired] = min(best.get(retired, (0, "")), (-at, survivor)) if retired in best else (-at, survivor)
    seen, at = [], start
    while at in best and at not in seen:
        seen.append(at)
        at = best[at][1]
    return min(best[x] for x in seen[seen.index(at):])[1] if at in seen else at


def test_merge_chains_and_circles_are_followed_to_their_end(spark):
    rng = random.Random(3)
    ids = [f"E{i:02}" for i in range(60)]
    merges = [(f"C{i + 1}", f"C{i}", i) for i in range(50)] + [("", "E1", 1), (None, "E1", 1), ("E1", "E1", 99)]
    merges += [(rng.choice(ids), rng.choice(ids), rng.randrange(9)) for _ in range(70)]
    table = spark.createDataFrame([(s, r, dt.datetime(2024, 1, 1) + dt.timedelta(t)) for s, r, t in merges * 2],
                                  "surviving_ent_id string, retired_ent_id string, merged_ts timestamp_ntz")
    everyone = [*ids, *(f"C{i}" for i in range(51)), None, "", "other"]
    facts = spark.createDataFrame([(i,) for i in everyone], "ent_id string")
    got = {r.ent_id: r.current_ent_id for r in rekeyed(facts, table).collect()}
    assert got == {i: plain_current(merges, i) for i in everyone}
    assert current_ids(table.limit(0)).count() == 0


def test_refresh_replaces_the_table_and_refuses_unknown_names(spark, tables, tmp_path):
    out = str(tmp_path / "tables")
    for _ in range(2):
        got = {(r.source_system_cd, r.admit_day.day): (r.deliveries, r.visits) for r in feeds.refresh_materialized(spark, tables, out_dir=out).collect()}
        assert got == {("A", 1): (1, 0), ("A", 2): (2, 0), ("A", 3): (1, 0), ("B", 1): (1, 0), ("a", 1): (1, 0)}
    with pytest.raises(ValueError):
        feeds.refresh_materialized(spark, tables, "unknown", out)


def test_a_write_that_stops_leaves_the_previous_version(spark, tmp_path, monkeypatch):
    one, two = (spark.createDataFrame([(i,)], "n int") for i in (1, 2))
    path = str(tmp_path / "table")
    assert read_current(spark, path, one.schema).count() == 0

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fs, "write_text", stop)
        write_version(spark, one, path)
    with pytest.raises(OSError):
        read_current(spark, path, one.schema)
    write_version(spark, one, path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fs, "write_text", stop)
        write_version(spark, two, path)
    assert [r.n for r in read_current(spark, path, one.schema).collect()] == [1]
    write_version(spark, two, path)
    assert [r.n for r in read_current(spark, path, one.schema).collect()] == [2]


def test_a_feed_with_an_unsafe_value_fails_alone(spark, tables, tmp_path):
    from mdflow.jobs.registry import vendor_feeds

    day = dt.date(2024, 6, 1)
    listed = [(1, "A", "a_YYYYMMDD.txt", "|", True, True, day, None, False), (2, "B", "b_YYYYMMDD.txt", "|", True, True, day, None, False)]
    got = {r.outbound_file_id: (r.recs_in_file, r.status) for r in vendor_feeds(spark, tables, listed, str(tmp_path / "feeds")).collect()}
    assert got == {1: (4, "COMPLETED"), 2: (0, "FAILED")}
