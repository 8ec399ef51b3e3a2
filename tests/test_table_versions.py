import os

import pytest

from mdflow.sinks import fs
from mdflow.sinks.tables import RefreshedTable, read_current, read_versions


def numbers(*values):
    return [(v,) for v in values]


def test_kept_versions_stay_readable(spark, tmp_path):
    path, schema = str(tmp_path / "t"), spark.createDataFrame([], "n int").schema
    assert read_versions(spark, path, schema).count() == 0
    table = RefreshedTable(spark, path)
    for v in range(1, 5):
        table.replace(spark.createDataFrame(numbers(v, v, None), schema))
    reader = read_current(spark, path, schema)  # begins before the clean-up
    for _ in range(2):
        table.expire(keep=2)
        rows = read_versions(spark, path, schema).collect()
        assert sorted(rows, key=str) == sorted([(v, n) for v in (3, 4) for n in (v, v, None)], key=str)
    assert reader.count() == 3 and len(os.listdir(f"{path}/versions")) == 2
    with pytest.raises(ValueError):
        table.expire(keep=0)


def test_a_clean_up_that_breaks_off_damages_nothing_and_goes_on_later(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), spark.createDataFrame([], "n int").schema
    table, delete, calls = RefreshedTable(spark, path), fs.delete, []
    for v in (1, 2, 3):
        table.replace(spark.createDataFrame(numbers(v), schema))

    def breaks(session, target):
        calls.append(target)
        if len(calls) == 2:
            raise OSError("lost")
        delete(session, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fs, "delete", breaks)
        table.expire(keep=1)
    assert {tuple(r) for r in read_versions(spark, path, schema).collect()} == {(2, 2), (3, 3)}
    table.expire(keep=1)
    assert read_versions(spark, path, schema).collect() == [(3, 3)] and len(os.listdir(f"{path}/versions")) == 1


def test_versions_of_other_runs_are_left_alone(spark, tmp_path):
    path, schema = str(tmp_path / "t"), spark.createDataFrame([], "n int").schema
    RefreshedTable(spark, path).replace(spark.createDataFrame(numbers(1), schema))
    table = RefreshedTable(spark, path)
    for v in (2, 3):
        table.replace(spark.createDataFrame(numbers(v), schema))
    table.expire(keep=1)
    assert {tuple(r) for r in read_versions(spark, path, schema).collect()} == {(1, 1), (3, 3)}
