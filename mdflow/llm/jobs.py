"""Corpus jobs: one function for each, taking ``(spark, tables_dir)`` and reading whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdflow.llm.cover_tree import near_vectors
from mdflow.llm.language import identify_languages, train_languages
from mdflow.llm.mixture import capped_targets, mix_sources
from mdflow.llm.packing import packed_documents
from mdflow.llm.passages import repeated_passages
from mdflow.llm.personal_data import KINDS, personal_data, span_list
from mdflow.llm.repeated_strings import cut_repeated_strings
from mdflow.llm.simhash import near_duplicates
from mdflow.llm.tables import corpus_table, saved
from mdflow.llm.tokens import tokenizer_path
from mdflow.llm.toxicity import ToxicityModel, draw_labels, score_toxicity, train_toxicity
from mdflow.llm.url_rules import judge_urls
from mdflow.llm.whitening import whiten
from mdflow.llm.winnowing import WORD, compare_with_edits

SOURCE_WEIGHTS = (3, 1, 2)
#: (host, path, verdict): whole domains, and parts of sites by the start of their path.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def source_targets(sized: DataFrame, share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """(source, source_size, target): ``share`` times all words, dealt to the sources by cyclic weights."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    weighed = sources.withColumn("weight", weights[F.pmod(order, F.lit(len(SOURCE_WEIGHTS)))])
    return capped_targets(weighed, "source_size", "weight", share, cap).drop("weight")


def word_counts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, source, size): number of words of each text, 0 for a null one."""
    return docs.select(key, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mix of all sources: how many words it takes of each document, repeats included."""
    sized = saved(word_counts(corpus_table(spark, tables_dir, "documents")), "mix-sizes")
    targets = saved(source_targets(sized), "mix-targets")
    mixed = mix_sources(sized.withColumn("members", F.array("source")), targets)
    return mixed.join(targets, mixed["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def held_out() -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Model learned from the labelled documents that are not held out."""
    labels = draw_labels(corpus_table(spark, tables_dir, "labels").filter(~held_out()))
    texts = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return train_toxicity(texts.join(F.broadcast(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, with a mark on those whose labels the model has not seen."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, tables_dir)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packed_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the least document it is linked to."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds mail or network addresses, card and phone numbers; counts are of strict matches."""
    found = personal_data(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    strict = F.filter("spans", lambda s: s["strict"])
    numbers = F.transform(strict, lambda s: s["number"])
    counts = [(F.size(numbers) - F.size(F.array_remove(numbers, n))).cast("long").alias(f"n_{k}") for n, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(strict), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowing fingerprint of each document, and how well it survives an edit of a quarter of the text."""
    return compare_with_edits(corpus_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(corpus_table(spark, tables_dir, "embeddings"))


def cut_digests(cut: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256) of texts whose repeated strings were cut."""
    return cut.select(key, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of what is left of each document without strings of 400 bytes that occur more than once."""
    return cut_digests(cut_repeated_strings(corpus_table(spark, tables_dir, "documents")))


def near_duplicate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that also occur, nearly or exactly, in another document."""
    return repeated_passages(corpus_table(spark, tables_dir, "documents"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the url rules for each web page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings projected on their four leading components and scaled to unit variance, with exact distances from the mean."""
    return whiten(corpus_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, with a mark on the quarter that the model has not learned from."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return identify_languages(docs.drop("lang"), train_languages(docs.filter(~held))).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score")
