"""Every operator on tables with nulls in every column and with columns named like its own."""

import pytest

from vitalake.llm import decontamination, language, licenses, mixing, passages, quality, rules, secrets, sharding, simhash

OTHER = ["size", "draw", "of", "times", "copies", "node", "component_id", "key", "host", "body", "id", "cuts", "t", "k0", "c0", "stats",
         "row", "words", "n_hit", "items", "hit_ranges", "slot", "shard", "licenses", "lang_pred", "score", "kept", "kept_text", "target"]


@pytest.fixture(scope="module")
def rows(spark):
    """Rows without a key, a text, a source or anything, some of them repeated."""
    text = " ".join(f"w{i}" for i in range(50))
    some = [(None, text, "a", "en"), (None, None, None, None), (None, None, None, None), (1, text, None, None), (2, None, "a", "en"), (3, text, "a", None), (3, text, "a", None)]
    schema = ", ".join(f"`{name}` string" for name in OTHER)
    return spark.createDataFrame([(*r, *([None, "x"][i % 2] for _ in OTHER)) for i, r in enumerate(some)], f"doc_id long, text string, source string, lang string, {schema}")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(None, "w1 w2"), (1, None), (2, "w3 w4"), (2, "w3 w4")], "item_id long, text string")


OPERATORS = {
    "secrets": lambda d, labels, items: secrets.find_secrets(d),
    "sharding": lambda d, labels, items: sharding.assign_shards(d, 8),
    "near duplicates": lambda d, labels, items: simhash.near_duplicates(d),
    "quality": lambda d, labels, items: quality.score_quality(d, labels),
    "rules": lambda d, labels, items: rules.apply_rules(d),
    "licenses": lambda d, labels, items: licenses.scan_licenses(d, licenses.fit_licenses(d)),
    "languages": lambda d, labels, items: language.identify_languages(d, language.fit_languages(d)),
    "benchmark": lambda d, labels, items: decontamination.find_benchmark_text(d, items),
    "mixture": lambda d, labels, items: mixing.mixture(d),
    "repeats": lambda d, labels, items: passages.remove_repeats(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_has_an_answer(rows, labels, benchmark, name):
    found = OPERATORS[name](rows, labels, benchmark).collect()
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0)
    assert sorted(map(key, found)) == sorted(map(key, rows.collect()))


def test_filters_keep_columns(rows, labels, benchmark):
    for kept in (simhash.drop_near_duplicates(rows), quality.keep_good(rows, labels), decontamination.remove_contaminated(rows, benchmark), mixing.mix_documents(rows)):
        assert kept.columns == rows.columns
        assert set(kept.collect()) <= set(rows.collect())
