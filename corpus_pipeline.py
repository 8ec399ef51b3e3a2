"""From raw documents to packed training sequences, in five stages.

Toxic documents are dropped, one of each group of near-duplicates is kept,
personal data is masked, sources are mixed to their target weights, and what is
left is packed into sequences. Each stage takes ``(spark, docs, tables_dir)``, and
all but the last return documents again. :func:`run` writes what each stage
returns and reads it back, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdflow.llm.jobs import source_targets, toxicity_model, word_counts
from mdflow.llm.mixture import mix_sources
from mdflow.llm.packing import packed_documents
from mdflow.llm.personal_data import personal_data, redacted
from mdflow.llm.simhash import near_duplicates
from mdflow.llm.tables import corpus_table, saved
from mdflow.llm.tokens import tokenizer_path
from mdflow.llm.toxicity import score_toxicity


def _with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a hash that only exact repeats share; keys may be null or repeated."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from the labelled documents of the tables."""
    return score_toxicity(docs, toxicity_model(spark, tables_dir)).filter("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that SimHash fingerprints link."""
    docs = _with_row(docs)
    kept = near_duplicates(docs, "_row").select(F.col("component_id").alias("_row")).distinct()
    # A second hash keeps different documents that happen to share the first.
    named = docs.join(kept, "_row").withColumn("_check", F.xxhash64(F.lit(1), "doc_id", "source", "text"))
    return named.dropDuplicates(["_row", "_check"]).drop("_row", "_check")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with each span of personal data replaced by its kind, and their new length."""
    masked = personal_data(docs, with_text=True).withColumn("text", redacted(F.col("text"), F.col("spans")))
    length = F.when(F.size("spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    docs = _with_row(docs)
    sized = saved(word_counts(docs, "_row"), "pipeline-sizes")
    mixed = mix_sources(sized.withColumn("members", F.array("source")), saved(source_targets(sized), "pipeline-targets"))
    copies = mixed.filter("copies > 0").groupBy("_row").agg(F.max("copies").alias("_copies"))
    return docs.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_row", "_copies", "_copy")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each piece of each document, their checksum, and where they lie in the sequences of 2048 tokens."""
    return packed_documents(docs, tokenizer_path("word_bpe_49k.json")).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of ``tables_dir``."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
