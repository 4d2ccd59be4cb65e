import re

import numpy as np
import pyarrow as pa

from vitalake.llm.passages import _read_proofs, remove_repeats
from vitalake.llm.words import LETTERS, SPACED, buffer, find_words


def brute_force(rows, size):
    seen, out = set(), {}
    for key, text in sorted(set(rows)):
        words, cut = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i : i + size])
            if run in seen:
                cut.update(range(i, i + size))
            seen.add(run)
        out[key] = len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut)
    return out


def test_words_match_regular_expressions():
    texts = ["", "a", " b", "Ab-C é9 ", None, "\x0b\x1cx", "end"]
    for alphabet, pattern, fold in ((SPACED, r"[^\x20\x09-\x0D]+", str), (LETTERS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", str.lower)):
        words = find_words(*buffer(pa.array(texts)), alphabet)
        want = [re.findall(pattern, fold(t or "")) for t in texts]
        assert np.diff(words.bounds).tolist() == [len(w) for w in want]
        flat = [w for own in want for w in own]
        assert len(set(words.hashes.tolist())) == len(set(flat))


def test_odd_rows(odd, empty):
    got = remove_repeats(odd).collect()
    want = brute_force([(r["doc_id"], r["text"]) for r in odd.collect()], 20)
    assert len(got) == odd.count()
    assert all((r["n_words"], r["n_removed"], r["kept_text"]) == want[r["doc_id"]] for r in got)
    assert remove_repeats(empty).count() == 0


def test_random_texts_with_few_words(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(["a", "b", "c"], rng.integers(0, 60)))) for i in range(120)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size=6).collect()
    want = brute_force(rows, 6)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == want


def test_proofs_read_the_words_only():
    data, offsets = buffer(pa.array(["a b\n\tc d", "x a b c", "a bc d"]))
    words = find_words(data, offsets, SPACED)
    one, two, other = _read_proofs(data, words, np.array([0, 5, 8]), np.array([3, 8, 11]))
    assert one == two != other
    assert len(_read_proofs(data, words, np.array([], int), np.array([], int))) == 0
