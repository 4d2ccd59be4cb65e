import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitalake.llm import decontamination, language, licenses, mixing, quality, rules, secrets, sharding, simhash


def by_key(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_simhash_bits_and_groups(spark, odd, empty):
    text = "The Quick brown fox jumps over the lazy dog again and again"
    words = text.lower().split()
    digests = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    assert int.from_bytes(simhash.simhash(text), "big") == sum(1 << b for b in range(64) if 2 * sum(d >> b & 1 for d in digests) > len(digests))
    groups = by_key(simhash.near_duplicates(odd))
    assert [groups[k]["component_id"] for k in (1, 2, 3, 5, 6)] == [1, 1, 1, 5, 5]
    assert simhash.near_duplicates(empty).count() == 0
    assert sorted(simhash.drop_near_duplicates(odd).toPandas()["doc_id"]) == [1, 4, 5, 7, 8, 9]


def test_close_fingerprints_are_linked(spark):
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 2**63, 300).tolist()
    for x in list(bits[:200]):
        for b in rng.choice(63, 4, replace=False).tolist():
            x ^= 1 << b
        bits.append(x)
    bits = sorted(set(bits))
    group = {i: i for i in range(len(bits))}
    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    points = spark.createDataFrame(list(zip(bits, range(len(bits)), strict=True)), "fingerprint long, node long")
    found = {r["node"]: r["component"] for r in simhash.connected_components(simhash.close_links(points)).collect()}
    assert {k: found.get(k, k) for k in group} == group


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_benchmark_text(spark, odd, block_chars):
    items = [(1, "WORD3, word4 word5; word6 word7 word8 word9 word10 word11 word12 word13"), (2, "two"), (3, None), (4, ""), (5, "not there at all")]
    found = by_key(decontamination.find_benchmark_text(odd, spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars))
    assert {k: (r["n_hit"], r["items"]) for k, r in found.items() if r["n_hit"]} == {4: (11, ["1"]), 5: (11, ["1"]), 6: (11, ["1"]), 7: (1, ["2"])}
    assert found[1]["n_words"] == 0


@pytest.mark.parametrize("block_chars", [10**6, 10])
def test_benchmark_text_without_id(spark, odd, block_chars):
    items = spark.createDataFrame([(None, "one two"), (2, "two"), (None, "word3 word4 word5")], "item_id long, text string")
    found = by_key(decontamination.find_benchmark_text(odd, items, block_chars=block_chars))
    assert {k: (r["n_hit"], r["items"]) for k, r in found.items() if r["n_hit"]} == {4: (3, []), 5: (3, []), 6: (3, []), 7: (2, ["2"])}
    assert not {4, 5, 6, 7} & {r["doc_id"] for r in decontamination.remove_contaminated(odd, items, block_chars=block_chars).collect()}


def test_secrets_equal_regular_expressions(spark, odd, empty):
    # Credentials below are made up for the test.
    texts = ["é token = 'abcdefgh1' x", "token:secret: abcdefgh1", "PassWord=short", "AKIA" + "Z" * 12 + " " + "0f" * 16, "api_key: 12345678, apikey=123456789", None, "tokentoken=aaaaaaaaa " * 3]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = {"assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    for r in secrets.find_secrets(df).collect():
        want = sorted((m.start(), i, m.end(), kind) for i, (kind, (p, g, n)) in enumerate(plain.items()) for m in re.finditer(p, r["text"] or "") if len(m[g]) >= n)
        assert [tuple(s) for s in r["secrets"]] == want
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("ab(cd|ef)?g+") == []
    assert secrets.trigram_query("abcd[0-9]+") == [[frozenset({"abc", "bcd"})]]
    assert all(not r["secrets"] for r in secrets.find_secrets(odd).collect())
    assert secrets.find_secrets(empty).count() == 0


def test_many_secrets_in_one_text(spark):
    # A list of checksums, made up for the test.
    text = "\n".join(f"{i:032x} file{i}" for i in range(400_000))
    df = spark.createDataFrame([(text,)], "text string").repartition(1)
    start = time.monotonic()
    (found,) = secrets.find_secrets(df).select(F.transform("secrets", lambda s: s["start"])).first()
    assert found == [m.start() for m in re.finditer("[0-9a-f]{32,}", text)]
    assert time.monotonic() - start < 120  # work that grows with the square would take over an hour


def test_rule_counts_and_hosts(spark, odd, empty):
    text = "a b c d e f g h a b c d e f g h\n#x#\n#x#\n \n \n"
    r = rules.count_text(spark.createDataFrame([(text,)], "text string")).first()
    assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (18, 22, 4, 1, 16)
    assert {k for k, r in by_key(rules.apply_rules(odd)).items() if r["kept"]} == {5, 6}  # most documents of host a fail
    assert rules.apply_rules(empty).count() == 0
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 or i < 500 else "bad", "clean" if i < 500 else "mixed") for i in range(1000)] + [(i, "bad" if i % 5 else good, "junk") for i in range(1000, 1500)]
    kept = rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").toPandas()["doc_id"]
    assert len(kept) == 950 and kept.max() < 1000  # what a bad host has of good text goes with it


def test_mixture_meets_targets(spark, odd, empty):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(0, 50)), [None, "a", "b", "c", "tiny"][min(int(rng.integers(0, 400)) // 90, 4) if i > 5 else 4]) for i in range(4000)]
    got = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    per = got.merge(spark.createDataFrame(rows, "doc_id long, text string, source string").select("doc_id", "source").toPandas(), on="doc_id").groupby("source", dropna=False).agg(
        taken=("taken", "sum"), size=("size", "sum"), target=("target", "first"))
    assert (abs(per.taken - per.target) <= 25 + 1e-6).all() and abs(per.target.sum() - got["size"].sum()) < 1e-3
    assert (got.taken <= 3 * got["size"]).all() and (per.target <= 3 * per["size"] + 1e-6).all()
    mixed = mixing.mix_documents(odd)
    assert mixed.columns == odd.columns and mixed.count() == mixing.mixture(odd).agg({"times": "sum"}).first()[0]
    assert mixing.mixture(empty).count() == 0


def test_sharding_is_even_and_stable(spark, odd):
    before, after = sharding.fill_table([f"s{i}" for i in range(20)], 2003), sharding.fill_table([f"s{i}" for i in range(19)], 2003)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a != b for a, b in zip(before, after, strict=True) if a != 19]) < 0.2
    with pytest.raises(ValueError):
        sharding.fill_table(["a"], 100)
    placed = sharding.assign_shards(odd, 4)
    assert placed.count() == odd.count() and len(set(placed.where("doc_id = 6").toPandas()["shard"])) == 1


def test_quality_learns_and_handles_odd_rows(spark, odd, empty):
    rng = np.random.default_rng(2)
    words = ["alpha", "beta", "gamma", "delta", "of", "the"]
    rows = [(i, " ".join(w + "$$$" * (i % 4 == 0) for w in rng.choice(words, 60))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(300, None), (9999, 1)], "doc_id long, quality int")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = by_key(quality.score_quality(documents, labels))
    assert np.mean([scores[i]["predicted"] == (i % 4 != 0) for i in range(300, 400)]) > 0.95  # not learned from
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, labels).collect())
    assert {r["score"] for r in quality.score_quality(odd, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(empty, labels).count() == 0
    assert quality.keep_good(documents, labels).columns == documents.columns
    assert quality.isotonic(np.array([1.0, 0, 2, 1]), np.ones(4)).tolist() == [0.5, 0.5, 1.5, 1.5]


def test_languages_and_licenses(spark, odd, empty):
    rng = np.random.default_rng(4)
    said = {"en": "the and of with that this", "de": "und der die nicht ein auch", "fr": "les des une dans pour avec", "es": "los del una para con como"}
    rows = [(i, " ".join(rng.choice(said[k].split(), 30)), k) for i in range(400) for k in [list(said)[i % 4]]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_key(language.identify_languages(documents, language.fit_languages(documents.where("doc_id < 300"))))
    assert np.mean([found[i]["lang_pred"] == rows[i][2] for i in range(300, 400)]) > 0.98
    got = by_key(language.identify_languages(odd, language.fit_languages(odd)))
    assert [got[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3
    assert language.identify_languages(odd, language.fit_languages(empty)).where("lang_pred != 'und'").count() == 0
    texts = ["some text\nReleased under the MIT License.\nmore", "Licensed under the Apache License, Version 2.0", "a driving license is required", None, "", "no such thing here"]
    model = licenses.fit_licenses(documents)
    marked = by_key(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    assert [marked[i]["licenses"] for i in range(6)] == [["mit"], ["apache"], [], [], [], []]
    assert licenses.scan_licenses(odd, licenses.fit_licenses(empty)).count() == odd.count()


def test_licenses_in_any_wording_and_place(spark):
    rng = np.random.default_rng(6)
    words = np.array([f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"])
    prose = lambda n: " ".join(rng.choice(words, n))
    model = licenses.fit_licenses(spark.createDataFrame([(i, prose(60)) for i in range(400)], "doc_id long, text string"))
    said = [("SPDX-License-Identifier: GPL-2.0-only", ["gpl"]), ("Licensed under CC BY 3.0", ["cc"]), ("Shipped under the MIT License", ["mit"]), ("Released under the GNU General Public License, version 2", ["gpl"]),
            ("SPDX-License-Identifier: LGPL-3.0-only", ["lgpl"]), ("Licensed under either of the Apache License, Version 2.0 or the MIT license", ["apache", "mit"]),
            (f"Released under the MIT License. {prose(300)} Distributed under the Apache License, Version 2.0", ["apache", "mit"]), (prose(400), []), ("He studied at MIT and moved to Boston", []),
            ("study at Harvard or MIT next year", []), ("research under MIT professors", []), ("played under the BSD banner", []), ("The MIT license plate was stolen", []), ("an interview with Mozilla engineers", []),
            ("Distributed under the Boost Software License, Version 1.0", ["boost"]), ("This program is made available under the terms of the Eclipse Public License 2.0", ["epl"]),
            ("licensed under the GNU Affero General Public License v3", ["agpl"]), ("This work is released into the public domain", ["public domain"]), ("The code is MIT licensed", ["mit"])]
    rows = [(text, want) for text, want in said] + [(f"{prose(203)} {text} {prose(300)}", want) for text, want in said]
    got = by_key(licenses.scan_licenses(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string"), model))
    assert [(text, got[i]["licenses"]) for i, (text, _) in enumerate(rows)] == rows


def test_crowded_anchors_are_split(spark):
    rng = np.random.default_rng(8)
    bits = np.unique(rng.integers(0, 1 << 14, 3000) << 46 | rng.integers(0, 4, 3000) << 30)  # all share the lowest part
    points = spark.createDataFrame(list(zip(bits.tolist(), range(len(bits)), strict=True)), "fingerprint long, node long")
    first, across, down = simhash._grids(points, 100)
    assert (across * down).max() > 100 and len(np.unique(first)) == simhash.ANCHORS
    close = np.bitwise_count(bits[:, None] ^ bits) <= 2
    label = np.arange(len(bits))
    simhash.unite(label, *np.nonzero(close))
    for cell in (100, 10**6):
        found = {r["node"]: r["component"] for r in simhash.connected_components(simhash.close_links(points, 2, cell)).collect()}
        assert [found.get(k, k) for k in range(len(bits))] == label.tolist()
