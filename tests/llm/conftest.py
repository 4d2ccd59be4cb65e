import pytest

#: Rows with every odd case: nulls, empty, blank and long texts, repeated rows, repeated passages.
PASSAGE = " ".join(f"word{i}" for i in range(40))
ODD = [
    (1, None, "a", "en"), (2, "", "a", "en"), (3, " \n\t ", None, None), (4, f"Start here {PASSAGE} end", "a", "en"), (5, f"{PASSAGE} and more", "b", None),
    (6, f"{PASSAGE} and more", "b", "en"), (6, f"{PASSAGE} and more", "b", "en"), (7, "one two", "c", "de"), (8, "x " * 30_000, "c", "de"), (9, "Ünï cödé ÉÀ 你好", None, "fr"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Documents with extra columns whose names operators also use."""
    schema = "doc_id long, text string, source string, lang string, n_words string, score string, shard string, fingerprint string, secrets string"
    return spark.createDataFrame([(*r, "extra", "extra", "extra", "extra", "extra") for r in ODD], schema)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
