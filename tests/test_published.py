import gzip
import os

import pytest
from pyspark.errors import PythonException

from mdflow.sinks.published import publish_contents, publish_lines

FILES = "id long, name string, bytes binary"


def test_equal_names_and_earlier_exports_are_kept(spark, tmp_path):
    rows = [(1, "a b.txt", b"x\r\ny"), (2, "a b.txt", b"\x00\xff"), (3, "é%20.bin", None)]
    files = spark.createDataFrame(rows, FILES)
    exports = [publish_contents(files, f"file://{tmp_path}/out", "id", "name", "bytes") for _ in range(2)]
    for export in exports:
        assert {(r.key, r.name, bytes(r.bytes)) for r in export.contents().collect()} == {(k, n, c or b"") for k, n, c in rows}
        assert {r.key: r.size for r in export.files.collect()} == {1: 4, 2: 2, 3: 0}


def test_a_failed_export_leaves_nothing_to_be_seen(spark, tmp_path):
    files = spark.createDataFrame([(1, "good", b"x"), (2, "../bad", b"y")], FILES)
    with pytest.raises(PythonException):
        publish_contents(files, str(tmp_path), "id", "name", "bytes")
    assert all(n.startswith("_") for n in os.listdir(tmp_path))


def test_lines_of_many_tasks_become_one_file(spark, tmp_path):
    lines = spark.range(0, 10_000, 1, 7).selectExpr("id % 3 AS key", "CAST(id AS STRING) AS value")
    files = spark.createDataFrame([(0, "f", True), (1, "f", False), (5, "none", False)], "key long, name string, compress boolean")
    export = publish_lines(lines, files, str(tmp_path))
    found = {r.key: bytes(r.bytes) for r in export.contents().collect()}
    found[0] = gzip.decompress(found[0])
    assert found.keys() == {0, 1, 5} and found[5] == b""
    for key in (0, 1):
        assert sorted(map(int, found[key].split())) == list(range(key, 10_000, 3))
    assert not os.path.exists(os.path.join(export.folder, "parts"))
