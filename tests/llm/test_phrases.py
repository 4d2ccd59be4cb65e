import re
from collections import Counter

import numpy as np
import pytest

from vitalake.llm import phrases


def plain(rows, longest=3, least=10, absorb=50, best=2000):
    """The same phrases, counted one by one."""
    f, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    f[lang or "und", tuple(words[i:j])] += 1
    found = {}
    for (lang, p), a in f.items():
        if len(p) > 1 and a >= least:
            found[lang, p] = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
    out = []
    for lang in total:
        mine = {p: cut for (spoken, p), cut in found.items() if spoken == lang}
        gone = {p[i:j] for p in mine for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * f[lang, p] >= absorb * f[lang, p[i:j]]}
        ranked = sorted((-cut[0], -f[lang, p], " ".join(p).encode(), cut) for p, cut in mine.items() if p not in gone)[:best]
        out += [(lang, i + 1, p.decode(), -a, cut[2], cut[3], total[lang], cut[0]) for i, (_, a, p, cut) in enumerate(ranked)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = np.array(["New", "york", "CITY", "the", "of", "é", "Ünï", "a\x00b", "x y", "zz"])
    gaps = np.array([" ", " ", " ", "\t", "  ", ". ", ", ", "\n", "!?", "\r\n", "\x0b"])
    text = lambda: "".join(str(w) + str(g) for w, g in zip(rng.choice(words, 80, p=[.2, .2, .1, .1, .1, .1, .05, .05, .05, .05]), rng.choice(gaps, 80), strict=True))
    some = [(text(), lang) for lang in ("en", "de", None, "und") for _ in range(20)]
    return some + some[:5] + [(None, "en"), ("", "en"), (" ,\n", "fr"), ("one two", None), (None, None)]


@pytest.mark.parametrize("longest, best, shard", [(3, 2000, 8 << 20), (4, 7, 300), (2, 2000, 1)])
def test_phrases_equal_plain_counts(spark, rows, longest, best, shard):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "text string, lang string, phrase string, f string").repartition(3)
    found = phrases.collocations(df, longest=longest, best=best, shard_bytes=shard)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, longest=longest, best=best) != []


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
