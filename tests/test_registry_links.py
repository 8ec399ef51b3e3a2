import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from mdflow.catalog import SCHEMAS
from mdflow.jobs import registry
from mdflow.plans.matching import SCORE_WEIGHTS, TIERS, best_matches

TABLES = [os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")]


@pytest.mark.parametrize("tables", TABLES)
def test_versions_give_back_every_load(spark, tables):
    columns = SCHEMAS["registry_snapshots"].fieldNames()
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/registry_snapshots.parquet").select(*columns).collect()]
    low = lambda r: tuple((v is not None, v if v is not None else 0) for v in r)
    update = columns.index("last_update_dt")
    records = {}
    for r in rows:
        if r[1]:
            old = records.get(r[:2])
            records[r[:2]] = r if old is None else max(old, r, key=lambda x: low((x[update], *x[2:])))
    loads = sorted({r[0] for r in rows})
    versions = registry.registry_history(spark, tables).collect()
    valid = {}
    for v in versions:
        for load in loads:
            if v.valid_from <= load and (v.valid_to is None or load < v.valid_to):
                assert (load, v.mrn) not in valid
                valid[load, v.mrn] = (load, *tuple(v)[:-2])
    assert valid == records
    runs = sum(records.get((load, m), (0,) * 3)[2:] != records.get((before, m), (0,) * 3)[2:] if before else True
               for load, m in records for before in [dict(zip(loads[1:], loads, strict=False)).get(load)])
    assert len(versions) == runs


def test_best_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    pick = lambda *v: rng.choice([None, "", *v])
    person = lambda: (pick("A", "B", "a"), pick("x", "y"), pick("m"), pick("F", "M"), rng.choice([None, dt.date(1990, 1, 1), dt.date(1991, 1, 1)]), pick("1", "2"))
    records = [(f"R{i}" if i % 9 else None, *person()) for i in range(60)]
    people = [(f"E{i % 50:02}", *person()) for i in range(60)]
    fields = "last_name string, first_name string, middle_name string, sex string, birth_date date, ssn string"
    got = best_matches(spark.createDataFrame(records, "mrn string, " + fields), spark.createDataFrame(people, "ent_id string, " + fields), hot_rows=5)
    names = list(SCORE_WEIGHTS)
    expected = []
    for mrn, *r in records:
        by_score = defaultdict(set)
        for ent, *p in people:
            same = {n for n, a, b in zip(names, r, p, strict=True) if a and a == b}
            if any(set(t) <= same for t in TIERS):
                by_score[sum(SCORE_WEIGHTS[n] for n in same)].add(ent)
        top = max(by_score, default=None)
        expected.append((mrn, min(by_score[top]) if by_score else None, top, len(by_score[top]) if by_score else 0))
    assert Counter(tuple(r) for r in got.select("mrn", "ent_id", "score", "tied").collect()) == Counter(expected)
