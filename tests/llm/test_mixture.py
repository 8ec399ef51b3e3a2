import pytest

from mdflow.llm.jobs import source_targets, word_counts
from mdflow.llm.mixture import mix_sources


def plain_targets(sizes):
    """Deal the excess over the caps again until there is none."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    capped, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in capped]
        level = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = [s for s in open_ if level[s] > 2 * sizes[s]]
        if not over:
            return capped | level
        for s in over:
            capped[s] = 2.0 * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("sizes", [{"b": 10, "a": 900, None: 90, "z": 400}, {"a": 5}, {"a": 0, "b": 100}, {"a": 1, "b": 1, "c": 1000}])
def test_targets_match_repeated_dealing(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_sources_come_near_their_targets(spark):
    rows = [(i, "ab"[i % 5 == 0], 40 + i * 7 % 90) for i in range(3000)] + [(9000, "c", 5000), (9001, "c", 100), (9002, None, 0), (9003, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").selectExpr("*", "array(source) AS members", "3 AS copies")
    targets = spark.createDataFrame([("a", 90_000.0), ("b", 70_000.0), ("c", 5_000.0), (None, 0.0)], "source string, target double")
    taken = {}
    first = mix_sources(docs, targets).orderBy("doc_id").collect()
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * (r["size"] or 0)
    assert taken["a"] == pytest.approx(90_000, rel=0.01) and taken["b"] == pytest.approx(70_000, rel=0.01) and taken["c"] == pytest.approx(5_000, rel=0.03)
    assert first == mix_sources(docs.repartition(5), targets).orderBy("doc_id").collect()


def test_overlapping_sources_share_documents(spark):
    docs = spark.createDataFrame([(i, 10, ["x", "y"] if i < 100 else ["x"]) for i in range(200)], "doc_id long, size long, members array<string>")
    targets = spark.createDataFrame([("x", 1000.0), ("y", 1000.0)], "source string, target double")
    assert {r.copies for r in mix_sources(docs, targets).collect()} == {1}  # y takes the shared half, x the rest


def test_word_counts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a  b\tc\x1cd", "s"), (2, None, None), (3, " ", "s")], "doc_id long, text string, source string")
    assert sorted(r["size"] for r in word_counts(docs).collect()) == [0, 0, 3]
    empty = spark.createDataFrame([], "doc_id long, size long, members array<string>")
    assert mix_sources(empty, spark.createDataFrame([], "source string, target double")).count() == 0
