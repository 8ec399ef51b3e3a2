import zlib
from collections import Counter

import pytest
from corpora import corpus, prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: copies, odd texts, insults with labels, and an invented mail address."""
    import random

    rng, folder = random.Random(5), str(tmp_path_factory.mktemp("tables"))
    texts = [*corpus(5, 150), *(prose(rng, 30) + " zidiot " + prose(rng, 9) for _ in range(60)), "write to jo@mail.example.com " + prose(rng, 20)]
    rows = [(i, t, None, [None, "a", "b"][i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[0], (None, "a text without a key", None, "a", 3)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, None, int("zidiot" in (t or ""))) for i, t in enumerate(texts) if i % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables):
    docs = before = spark.read.parquet(f"{tables}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), None if name == "packing" else SCHEMA)
        seen[name] = docs
        assert name == "packing" or docs.columns == before.columns
    texts = {name: [r.text for r in df.collect()] for name, df in seen.items() if name != "packing"}
    assert not any("zidiot" in (t or "") for t in texts["toxicity"]) and len(texts["toxicity"]) == before.count() - 60
    counts = Counter(t or "" for t in texts["near-duplicates"])
    assert max(counts.values()) == 1 and len(counts) > 140
    assert "a text without a key" in counts
    masked = [t for t in texts["personal data"] if t and t.startswith("write to")]
    assert masked and masked[0].startswith("write to <email> ")
    taken = Counter(texts["source mix"])
    assert set(taken.values()) <= {1, 2} and 2 in taken.values()
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in seen["packing"].collect())
    packed = seen["packing"].groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in packed) <= 2048


def test_empty_documents(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0
