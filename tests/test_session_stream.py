import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mdflow.catalog import SCHEMAS
from mdflow.operators.sessions import session_audit
from mdflow.streaming.jobs import OPEN, SESSION_UPDATE_SCHEMA, closing_times, run_to_sink, session_ends, session_updates, stream_session_audit, stream_table


def event(i, kind, session, minute, user="U"):
    t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    return i, kind, session, user, None if session % 2 else "os", t, t, f"host{i}", None, "tty", "m"


def test_a_logoff_ends_the_latest_logon_before_it():
    got = closing_times(np.array([1, 5, 5, 9]), np.array([0, 3, 4, 5, 8]))
    assert got.tolist() == [4, 8, 8, OPEN]


def test_sessions_are_ended_apart_from_each_other():
    sessions, at = np.array([1, 0, 0, 1, 2, 2, 3]), np.array([5, 4, 9, 2, 1, 3, 7])
    logon = np.array([True, True, False, False, False, True, False])
    assert session_ends(sessions, at, logon).tolist() == [OPEN, 9, OPEN]


def test_many_sessions_share_one_state(spark, tmp_path):
    events = [event(2 * i + k, kind, i, i + k) for i in range(300) for k, kind in enumerate(["LOGON", "LOGOFF"])]
    spark.createDataFrame(events, SCHEMAS["session_events"]).write.parquet(str(tmp_path / "session_events.parquet"))
    updates = session_updates(stream_table(spark, str(tmp_path), "session_events"), groups=5)
    run_to_sink(updates, str(tmp_path / "updates"), str(tmp_path / "_ck"))
    got = spark.read.schema(SESSION_UPDATE_SCHEMA).parquet(str(tmp_path / "updates")).collect()
    assert {(r.event_id, r.logoff_ts) for r in got} == {(a[0], b[5]) for a, b in zip(events[::2], events[1::2])}
    assert spark.read.format("statestore").load(str(tmp_path / "_ck")).count() == 5


@pytest.fixture
def batches():
    """Made-up events in any order of arrival, some of them delivered again later."""
    rng = random.Random(8)
    events = [event(i, rng.choice(["LOGON", "LOGON", "LOGOFF"]), rng.randrange(6), rng.randrange(40), rng.choice(["U", "SYS"])) for i in range(120)]
    parts = [events[:60], events[60:90] + events[:20], events[:50], [event(900, "LOGOFF", 2, 41)], events[90:]]
    return [rng.sample(p, len(p)) for p in parts]


def test_batches_bring_changed_sessions_only_and_end_as_one_batch(spark, tmp_path, batches):
    folder, schema, seen = tmp_path / "tables" / "session_events.parquet", SCHEMAS["session_events"], defaultdict(list)
    run = str(tmp_path / "run")
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(str(folder))
        assert stream_table(spark, str(tmp_path / "tables"), "session_events").isStreaming
        got = stream_session_audit(spark, str(tmp_path / "tables"), out_dir=run)
        arrived = spark.createDataFrame([e for b in batches[:number + 1] for e in b], schema)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, session_audit(arrived).collect()))
    for r in spark.read.schema(SESSION_UPDATE_SCHEMA).parquet(f"{run}/updates").orderBy("version").collect():
        seen[r.event_id].append(r)
    assert all(a.logoff_ts != b.logoff_ts for rows in seen.values() for a, b in zip(rows, rows[1:]))
    assert all([r.logon_ts is not None for r in rows] == [True] + [False] * (len(rows) - 1) for rows in seen.values())
