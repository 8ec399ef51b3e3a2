"""File scans, line counts, storage and file extracts against plain-Python readings of the same files."""

import gzip
import os
from collections import Counter

import pytest
from mdflow.jobs import text

FOLDERS = ["sf0.001", "odd"]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def test_gzip_members_are_concatenated(spark):
    from mdflow.sources.files import file_text
    data = gzip.compress(b"a\n") + gzip.compress(b"b\n")
    df = spark.createDataFrame([("x.gz", bytearray(data)), ("y.txt", bytearray(b"c"))], "n string, c binary")
    assert [r[0] for r in df.select(file_text("n", "c")).collect()] == ["a\nb\n", "c"]
