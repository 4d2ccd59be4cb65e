"""Every column of the corpus queries compared with plain Python on sample tables, and held-out accuracy of the learned ones."""

import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from vitalake.llm import queries

SPACES = "[^\x20\x09-\x0d]+"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(lake):
    rows = pq.read_table(os.path.join(lake, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows, key=lambda r: r["doc_id"])}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def digest(text):
    return sha256(text.encode()).hexdigest()


def answers(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_secret_scan(spark, lake, texts):
    plain = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8), "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    want = {}
    for key, text in texts.items():
        found = sorted((m.start(), i, m.end(), kind) for i, (kind, (p, g, n)) in enumerate(plain.items()) for m in re.finditer(p, text, re.ASCII) if len(m[g]) >= n)
        many = Counter(f[3] for f in found)
        want[key] = (*(many[k] for k in plain), digest(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in found)))
    assert answers(queries.secret_scan(spark, lake), "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_near_duplicate_groups(spark, lake, texts):
    bits = []
    for text in texts.values():
        words = re.findall(SPACES, lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        h = np.array([xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
        bits.append(sum(1 << b for b in range(64) if 2 * int(np.sum(h >> np.uint64(b) & np.uint64(1))) > len(h)))
    keys, of = list(texts), np.array(bits, dtype=np.uint64)
    group = np.arange(len(keys))
    near = np.bitwise_count(of[:, None] ^ of) <= 4
    while True:  # each takes the smallest group among its neighbours until nothing changes
        new = np.where(near, group, len(keys)).min(axis=1)
        if (new == group).all():
            break
        group = new
    want = {k: (f"{b:016x}", keys[g]) for k, b, g in zip(keys, bits, group, strict=True)}
    assert answers(queries.near_duplicate_groups(spark, lake), "fingerprint", "component_id") == want


def test_quality_rules(spark, lake, texts):
    want = {}
    for key, text in texts.items():
        words, lines = re.findall(SPACES, text), [x for x in text.split("\n") if re.search(SPACES, x)]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        many = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if many[run] > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want[key] = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    found = queries.quality_rules(spark, lake)
    assert answers(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert found.where("base_failed and kept").count() == 0


def test_benchmark_overlap(spark, lake, texts):
    split = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))
    items = {}
    for r in pq.read_table(os.path.join(lake, "benchmark.parquet")).to_pylist():
        words = split(r["text"])
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            items.setdefault(tuple(words[i : i + n]), set()).add(r["item_id"])
    want = {}
    for key, text in texts.items():
        words, hit, names = split(text), set(), set()
        for n in {len(w) for w in items}:
            for i in range(len(words) - n + 1):
                if (run := tuple(words[i : i + n])) in items:
                    hit.update(range(i, i + n))
                    names |= items[run]
        names = sorted(str(x) for x in names if x is not None)
        want[key] = (len(words), len(hit), len(names), digest(",".join(names)), bool(hit))
    assert answers(queries.benchmark_overlap(spark, lake), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_repeated_text(spark, lake, texts):
    seen, want = set(), {}
    for key, text in texts.items():
        words, cut = re.findall(SPACES, text), set()
        for i in range(len(words) - 19):
            run = tuple(words[i : i + 20])
            if run in seen:
                cut.update(range(i, i + 20))
            seen.add(run)
        want[key] = (len(words), len(cut), digest(" ".join(w for i, w in enumerate(words) if i not in cut)))
    assert answers(queries.repeated_text(spark, lake), "n_words", "n_removed", "kept_sha256") == want


def test_source_mixture(spark, lake, texts):
    found = queries.source_mixture(spark, lake).toPandas()
    assert dict(zip(found["doc_id"], found["size"], strict=True)) == {k: len(re.findall(SPACES, t)) for k, t in texts.items()}
    source = {r["doc_id"]: r["source"] for r in pq.read_table(os.path.join(lake, "documents.parquet"), columns=["doc_id", "source"]).to_pylist()}
    groups = found.groupby(found["doc_id"].map(source), dropna=False)
    total = {k: g["size"].sum() for k, g in groups}
    order = sorted((k for k in total if isinstance(k, str))) + [k for k in total if not isinstance(k, str)]
    weight, target, left = {k: (5, 2, 1)[i % 3] for i, k in enumerate(order)}, {}, float(sum(total.values()))
    while True:
        open_ = [k for k in order if k not in target]
        share = {k: left * weight[k] / sum(weight[x] for x in open_) for k in open_}
        if not (over := [k for k in open_ if share[k] > 3 * total[k]]):
            break
        target |= {k: 3.0 * total[k] for k in over}
        left -= sum(target[k] for k in over)
    target |= share
    for k, g in groups:
        assert set(g["source_size"]) == {total[k]} and g["target"].tolist() == pytest.approx([target[k]] * len(g))
        assert abs(g["taken"].sum() - target[k]) <= g["size"].max()
    assert (found["taken"] <= 3 * found["size"]).all()


def test_learned_queries_on_rows_held_out(spark, data_root):
    lake = os.path.join(data_root, "sf0.01")
    read = lambda name: pq.read_table(os.path.join(lake, name + ".parquet")).to_pylist()
    apart = lambda key: crc32(str(key).encode()) % 4 == 2
    said = {r["doc_id"]: r["lang"] for r in read("documents")}
    found = answers(queries.document_languages(spark, lake), "held_out", "lang_pred")
    assert {k: v[0] for k, v in found.items()} == {k: apart(k) for k in said}
    assert np.mean([found[k][1] == v for k, v in said.items() if apart(k) and v is not None]) > 0.95
    scores = answers(queries.quality_scores(spark, lake), "held_out", "score", "predicted")
    assert {k: v[0] for k, v in scores.items()} == {k: apart(k) for k in said}
    assert all(p == (s >= 0.7) for _, s, p in scores.values())
    good, bad = ([scores[r["doc_id"]][1] for r in read("labels") if r["quality"] == q and r["doc_id"] in scores and apart(r["doc_id"])] for q in (1, 0))
    assert np.mean([[(a > b) + (a == b) / 2 for a in good] for b in bad]) > 0.95
