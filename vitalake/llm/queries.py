"""The corpus operators bound to a folder of tables, with the settings used in production.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns a
row for each document. Models learn from three quarters of the documents, so that the
others, marked ``held_out``, show how well they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.llm import decontamination, extraction, language, licenses, mixing, passages, phrases, quality, rules, secrets, sharding, simhash
from vitalake.sources.tables import read_table

#: Documents that models may learn from, by their key.
TRAINING = "pmod(crc32(cast(doc_id as string)), 4) != 2"
_HELD_OUT = f"not ({TRAINING}) as held_out"


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the places of assigned, access and hex secrets, and the places of all secrets."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    kinds = [rule.kind for rule in secrets.RULES[:3]]
    each = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(each) - F.size(F.array_remove(each, k))).cast("long").alias(f"n_{k}") for k in kinds]
    base = F.filter("secrets", lambda s: s["rule"] < len(kinds))
    return found.select("doc_id", *counts, F.sha2(secrets.list_spans(base), 256).alias("base_sha256"), secrets.list_spans(F.col("secrets")).alias("spans"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, all columns, with its slot and its shard out of 256."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), 256)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document that near duplicates lead to."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    scores = quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), training=TRAINING, threshold=0.7)
    return scores.select("doc_id", F.expr(_HELD_OUT), "score", "predicted")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; its source is its host."""
    return rules.apply_rules(read_table(spark, folder, "documents"), host="source")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    documents = read_table(spark, folder, "documents")
    return licenses.scan_licenses(documents, licenses.fit_licenses(documents), keep=["doc_id"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those of known language."""
    documents = read_table(spark, folder, "documents")
    found = language.identify_languages(documents, language.fit_languages(documents.where(TRAINING)), keep=["doc_id"])
    return found.select("doc_id", F.expr(_HELD_OUT), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are benchmark text, and of which items."""
    found = decontamination.find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), size=10, keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document gives to a mixture in which the sources weigh 5, 2 and 1 in turn."""
    return mixing.mixture(read_table(spark, folder, "documents"), weights=(5, 2, 1), most=3).select("doc_id", "size", "source_size", "target", "taken")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 20 words or more said before, and a digest of the rest."""
    cut = passages.remove_repeats(read_table(spark, folder, "documents"), size=20, keep=["doc_id"])
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return extraction.extract_text(pages, extraction.fit_pages(pages), keep=["page_id", "url"])


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"), longest=3, least=10, absorb=50, best=2000)
