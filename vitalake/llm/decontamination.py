"""Finding benchmark text in training documents.

Every run of ``size`` words of a benchmark item is looked up in every document,
whatever its case and punctuation. The windows of the benchmark travel to the
executors as a hash set. Its size is bounded: a benchmark larger than
``block_chars`` is dealt into several sets. The documents then pass by one set after the
other, and only the places found are kept in between, so that neither the driver nor an
executor holds more than one set.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import LETTERS, buffer, find_words, map_texts
from vitalake.session import store

FOUND = "n_words long, n_hit long, hit_ranges array<int>, items array<string>"


class WindowSet:
    """The word windows of some benchmark items, for looking up many at once."""

    def __init__(self, items: list[str | None], texts: pa.Array, size: int):
        words = find_words(*buffer(texts), LETTERS)
        self.items, self.words = np.array(items, dtype=object), words.hashes
        runs: dict[int, list[tuple[int, int]]] = {}
        for item, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            n = min(size, b - a)
            for start in range(a, b - n + 1 if n else a):
                runs.setdefault(int(n), []).append((start, item))
        self.by_length = {}
        for n, found in runs.items():
            starts, owner = np.array(found, dtype=np.int32).T
            key = words.windows(n)[starts]
            order = np.lexsort((owner, key))
            seen = np.zeros(1 << max(16, int(len(key) * 16).bit_length()), dtype=bool)
            shift = np.uint64(65 - len(seen).bit_length())
            seen[key >> shift] = True
            self.by_length[n] = key[order], starts[order], owner[order], seen, shift

    def find(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and item of every occurrence of a window."""
        out = [np.zeros((3, 0), dtype=np.int64)]
        for n, (keys, starts, owner, seen, shift) in self.by_length.items():
            digest = words.windows(n)
            at = np.flatnonzero(seen[digest >> shift] & words.whole(n))
            low, high = np.searchsorted(keys, digest[at]), np.searchsorted(keys, digest[at], side="right")
            times = high - low
            at, entry = np.repeat(at, times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            same = np.ones(len(at), dtype=bool)
            for k in range(n):  # a digest of the window is a hint, its words decide
                same &= words.hashes[at + k] == self.words[starts[entry] + k]
            out.append(np.stack((at[same], np.full(same.sum(), n), owner[entry[same]])))
        return tuple(np.concatenate(out, axis=1))


def _ranges(mask: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values, in turn."""
    return np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))


def _scan(held) -> Callable:
    def compute(texts: pa.Array, earlier: pa.Array | None = None, items: pa.Array | None = None) -> list[pa.Array]:
        table, words = held.value, find_words(*buffer(texts), LETTERS)
        at, n, owner = table.find(words)
        change = np.bincount(at, minlength=len(words.hashes) + 1) - np.bincount(at + n, minlength=len(words.hashes) + 1)
        text_of = words.text_of()
        found = [set() for _ in range(len(texts))] if items is None else [set(x) for x in items.to_pylist()]
        for pair in np.unique(text_of[at] * len(table.items) + owner) if len(at) else ():
            if (item := table.items[pair % len(table.items)]) is not None:
                found[pair // len(table.items)].add(item)
        for i, spans in enumerate(earlier.to_pylist() if earlier is not None else ()):
            np.add.at(change, np.array(spans[::2], dtype=np.int64) + words.bounds[i], 1)
            np.add.at(change, np.array(spans[1::2], dtype=np.int64) + words.bounds[i], -1)
        hit = np.cumsum(change)[:-1] > 0
        count = np.concatenate(([0], np.cumsum(hit)))[words.bounds]
        spans = [_ranges(hit[a:b]).tolist() if many else [] for a, b, many in zip(words.bounds[:-1], words.bounds[1:], np.diff(count), strict=True)]
        return [pa.array(np.diff(words.bounds)), pa.array(np.diff(count)), pa.array(spans, pa.list_(pa.int32())),
                pa.array([sorted(x) for x in found], pa.list_(pa.string()))]

    return compute


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", keep: list[str] | None = None, block_chars: int = 20_000_000) -> DataFrame:
    """Mark the benchmark text in every document.

    Adds ``n_words``; ``n_hit``, the words inside an occurrence of a benchmark
    window; ``hit_ranges``, the first word and the end of each hit passage in turn;
    and ``items``, the ids of the items found, sorted as text. A window is ``size``
    consecutive words of an item, or the whole item if it is shorter. Null and empty
    texts have no words: such a document is clean, such an item is found nowhere. The text
    of an item without an id counts as a hit, but ``items`` cannot name it. An
    empty benchmark leaves every document clean. Repeated rows are judged alike.

    A benchmark of more than ``block_chars`` characters is looked up in parts of about
    that size. For this the documents are written once to the shared folder and read
    again for each part.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body")).where("body is not null").distinct()
    chars = items.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = chars // block_chars + 1
    keep = list(documents.columns) if keep is None else keep

    def windows_of(block: int | None) -> Broadcast:
        part = items.where("false" if block is None else F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).toArrow()
        texts = part["body"].combine_chunks() if part.num_rows else pa.array([], pa.string())
        return documents.sparkSession.sparkContext.broadcast(WindowSet(part["item"].to_pylist(), texts, size))

    if blocks == 1:
        return map_texts(documents, text, _scan(windows_of(0)), FOUND, keep)
    names = {c: f"c{i}" for i, c in enumerate(documents.columns)}
    rows = store(documents.toDF(*names.values()).withColumn("row", F.monotonically_increasing_id()), "documents")
    marks = []
    for block in range(blocks):
        held = windows_of(block)
        marks.append(store(map_texts(rows, names[text], _scan(held), FOUND, ["row"]).where("n_hit > 0").select("row", "hit_ranges", "items"), "marks"))
        held.destroy()
    # A document has a mark for each part of the benchmark at most.
    found = reduce(DataFrame.union, marks).groupBy("row").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("hit_ranges", "items")])
    found = rows.join(found, "row", "left").withColumns({c: F.coalesce(c, F.array()) for c in ("hit_ranges", "items")})
    kept = [c for c in keep if c not in ("n_words", "n_hit", "hit_ranges", "items")]
    return map_texts(found, names[text], _scan(windows_of(None)), FOUND, [names[c] for c in kept], ["hit_ranges", "items"]).toDF(*kept, "n_words", "n_hit", "hit_ranges", "items")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, all columns, that hold no benchmark text. Options as for ``find_benchmark_text``."""
    names = documents.columns
    plain = documents.toDF(*[f"c{i}" for i in range(len(names))])
    marked = find_benchmark_text(plain, benchmark, text=f"c{names.index(options.pop('text', 'text'))}", **options)
    return marked.where("n_hit = 0").select(*plain.columns).toDF(*names)
