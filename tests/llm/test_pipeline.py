"""The corpus pipeline over a small made-up corpus, and its stages on odd rows."""

import numpy as np
import pytest

import corpus_pipeline
from vitalake.llm import queries

EXAM = " ".join(f"question{i}" for i in range(12))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0 to 299, every fourth of them junk, then copies and benchmark text; all texts are made up."""
    rng = np.random.default_rng(11)
    words = np.array([f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"])
    texts = [" ".join(rng.choice(words, rng.integers(60, 1200))) if i % 4 else "$$$ ### 0 | " * int(rng.integers(20, 300)) + str(i) for i in range(300)]
    long = " ".join(rng.choice(words, 900))
    texts += [texts[1], long, long + " end", f"{texts[2][:150]} {EXAM} {texts[3]}"]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("exam", EXAM), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    got = corpus_pipeline.run(spark, corpus)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "slot", "shard"]
    assert sorted(r["doc_id"] for r in got.collect()) == [i for i in range(300) if i % 4] + [301]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, corpus, odd, empty, name, stage):
    kept = stage(spark, odd, corpus)
    last = name == corpus_pipeline.STAGES[-1][0]
    assert set(kept.columns) == set(odd.columns) | ({"slot", "shard"} if last else set())
    assert {r["text"] for r in kept.select("text").collect()} <= {r["text"] for r in odd.select("text").collect()}
    assert stage(spark, empty, corpus).count() == 0


def test_placement_returns_whole_documents(spark, corpus):
    placed, documents = queries.shard_placement(spark, corpus), spark.read.parquet(f"{corpus}/documents.parquet")
    assert placed.columns == [*documents.columns, "slot", "shard"]
    assert sorted(placed.drop("slot", "shard").collect()) == sorted(documents.collect())
