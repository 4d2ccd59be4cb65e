"""From raw documents to the shards of a training corpus.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with their columns; the last adds ``slot`` and ``shard``. Stages are written to the shared
checkpoint folder in between, so that an executor lost in one does not undo another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalake.llm import decontamination, mixing, quality, sharding, simhash
from vitalake.llm.queries import TRAINING
from vitalake.session import store
from vitalake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"), training=TRAINING, threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold text of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"), size=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources weigh 5, 2 and 1 in turn; one taken twice has two rows."""
    return mixing.mix_documents(docs, weights=(5, 2, 1), most=3)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, 256)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
