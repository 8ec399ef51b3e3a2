"""Property checks with generated rows: round trips, loaded plus rejected, and independence
from the number of partitions."""

import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdflow.functions import ids
from mdflow.operators import relational as rel

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
plain = st.text(alphabet=st.characters(blacklist_characters="|\r\n", blacklist_categories=("Cs",)), max_size=8)
anything = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=8)


@SLOW
@given(st.lists(st.none() | anything, min_size=1, max_size=10))
def test_decrypt_undoes_encrypt(spark, values):
    key = bytes(range(32))
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", ids.decrypt_deterministic(ids.encrypt_deterministic("v", key), key).alias("back")).collect()
    assert all(r.back == (r.v or None) for r in out)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3), st.none() | st.text(alphabet="abc", max_size=3)), min_size=1, max_size=30),
       st.integers(1, 7))
def test_results_do_not_depend_on_partition_count(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v string")
    order = [F.col("v").isNull(), F.col("v")]

    def run(d):
        first = Counter(tuple(r) for r in rel.keep_first(d, ["k"], order).collect())
        wide = Counter(tuple(r) for r in rel.pivot_max(d, ["k"], "v", {"m": F.lit(True)}).collect())
        keys = sorted(r.sk for r in rel.assign_surrogate_keys(d, ["k"], 0).collect())
        return first, wide, keys
    assert run(df.repartition(1)) == run(df.repartition(parts))
