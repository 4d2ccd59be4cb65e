"""Words that belong together, found with an index of word numbers for each part of the corpus.

A task gathers the texts of a language into shards of some megabytes. Each shard gets an
FM-index over its word numbers: its places sorted by the words that start there, and the
word before each (the Burrows-Wheeler transform). All phrases of one length are intervals
of that order. Splitting an interval by the next word extends its phrase to the right;
sorting by the word before, with intervals kept apart, extends it to the left. So every
phrase up to a given length is listed with its count, and Spark adds up the shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.session import store

SHARD_BYTES = 8 << 20
#: A-Z count as a-z, a tab as a space, and each character that ends a piece as a line break.
_SAME = bytes.maketrans(bytes(range(65, 91)) + b"\t" + b".,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)


def number_words(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of a text as numbers from 1, with a 0 before, between and after its pieces, and the words by number."""
    data = np.frombuffer(text.translate(_SAME), np.uint8)
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    piece = np.cumsum(data == 10)[starts]
    breaks = np.cumsum(np.diff(piece, prepend=-1) != 0)
    numbers = np.zeros(len(starts) + (int(breaks[-1]) if len(breaks) else 0) + 1, np.int32)
    numbers[np.arange(len(starts)) + breaks] = words.indices.to_numpy() + 1
    return numbers, words.dictionary


def list_phrases(numbers: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the length, a place of every phrase and how often it occurs.

    The longest also stand for phrases with one word less that end their piece: their last
    number is 0. With those, how often a phrase occurs is the sum of its extensions to the
    right, so the phrases with one word less are not listed themselves.
    """
    rows = np.argsort(numbers, kind="stable")
    before = rows - 1  # Places sorted by two words, so that an interval of one can be split by the next.
    rows = before[np.argsort(numbers[before], kind="stable")] % len(numbers)
    first = numbers[rows]
    starts = np.diff(first, prepend=-1) != 0
    inside = first > 0
    for size in range(1, longest + 1):
        if size == 2:  # to the right
            after = numbers[(rows + 1) % len(numbers)]
            starts |= np.diff(after, prepend=-1) != 0
            inside, ends = inside & (after > 0), inside & (after == 0)
        elif size > 2:  # to the left
            interval = np.cumsum(starts)
            before = numbers[rows - 1]
            step = np.argsort(before, kind="stable")
            rows, before, interval = (rows[step] - 1) % len(numbers), before[step], interval[step]
            inside, ends = inside[step] & (before > 0), ends[step] & (before > 0)
            starts = (np.diff(before, prepend=-1) != 0) | (np.diff(interval, prepend=-1) != 0)
        if size != longest - 1:
            at = np.flatnonzero(starts)
            counts = np.diff(at, append=len(rows))
            wanted = (inside | ends if size == longest else inside)[at]
            yield size, rows[at[wanted]], counts[wanted]


def _shards(text: bytes, size: int) -> Iterator[bytes]:
    """Parts of ``size`` bytes and what is left of the last piece in each."""
    start = 0
    while start < len(text):
        end = re.compile(rb"[.,;:!?\n-\r]").search(text, start + size)
        stop = end.end() if end else len(text)
        yield text[start:stop]
        start = stop


def _count(texts: dict[str, list[str]], longest: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """The phrases of each shard: language, line break and all words but the last of the longest; that word; the count."""
    wide = pa.large_binary()
    space, none = pa.scalar(b" ", wide), pa.scalar(b"", wide)
    for lang, some in texts.items():
        before = pa.scalar(f"{lang}\n".encode(), wide)
        for shard in _shards("\n".join(some).encode(), shard_bytes):
            numbers, words = number_words(shard)
            words = pa.concat_arrays([pa.array([b""], wide), words])
            found = [(pa.array([before.as_py()], wide), pa.array([b""], wide), np.array([np.count_nonzero(numbers)]))]
            for size, at, counts in list_phrases(numbers, longest):
                parts = [words.take(pa.array(numbers[at + i])) for i in range(size)]
                last = parts.pop() if size == longest else pa.repeat(none, len(at))
                parts[0] = pc.binary_join_element_wise(before, parts[0], none)
                found.append((pc.binary_join_element_wise(*parts, space) if len(parts) > 1 else parts[0], last, counts))
            for start, last, counts in found:
                for i in range(0, len(start), 100_000):
                    texts_of = [c[i : i + 100_000].cast(pa.binary()).cast(pa.string()) for c in (start, last)]
                    yield pa.RecordBatch.from_arrays([*texts_of, pa.array(counts[i : i + 100_000], pa.int64())], names=["start", "last", "f"])


def count_phrases(documents: DataFrame, longest: int = 3, text: str = "text", lang: str = "lang", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """How often each phrase of up to ``longest`` words, at least two, occurs in each language: ``lang``, ``phrase``, ``f``.

    Phrases are runs of words between two of ``.,;:!?`` or line breaks. The phrase of no
    words counts all words. A null language is ``und``.
    """

    def run(batches):
        texts, size = {}, 0
        for batch in batches:
            for said, spoken in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(spoken, []).append(said)
                size += len(said)
                if size >= shard_bytes:
                    yield from _count(texts, longest, shard_bytes)
                    texts, size = {}, 0
        yield from _count(texts, longest, shard_bytes)

    rows = documents.where(F.length(F.col(f"`{text}`")) > 0).select(F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"))
    # Partitions by all words but the last hold what both kinds of sums need, so one shuffle serves
    # both. Measuring the last word keeps the optimizer from reading a column less for one of them.
    shards = rows.mapInArrow(run, "start string, last string, f long").repartition("start")
    sums = F.sum("f").alias("f"), F.max(F.length("last")).alias("end")
    longest_ones = shards.groupBy("start", "last").agg(*sums).where("end > 0").select(F.concat_ws(" ", "start", "last").alias("key"), "f")
    counts = shards.groupBy("start").agg(*sums).where("end >= 0").select(F.col("start").alias("key"), "f").union(longest_ones)
    phrase = F.substring_index("key", "\n", -1)
    return counts.select(F.expr("left(key, length(key) - length(substring_index(key, '\n', -1)) - 1)").alias("lang"), phrase.alias("phrase"), "f")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, absorb: int = 50, best: int = 2000,
                 text: str = "text", lang: str = "lang", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language, by how rarely their parts stand apart.

    A phrase that occurs ``a`` times, at least ``least``, is cut in two where it holds
    together worst: where ``floor(1000000 * a * a / (l * r))`` is lowest, ``l`` and ``r``
    being how often its two parts occur. Of equal cuts the first counts. A phrase goes if a
    longer one that holds it makes up ``absorb`` per cent of its occurrences or more.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score``. Equal scores are ordered by ``a``, then by phrase. Null and
    empty texts have no words, repeated rows count each time, and a null language is ``und``.
    """
    counts = count_phrases(documents, longest, text, lang, shard_bytes)
    known = store(counts.where((F.col("f") >= least) | (F.col("phrase") == "")).withColumn("words", F.split("phrase", " ", -1)), "phrases")
    phrases = known.where((F.size("words") > 1)).select("lang", "phrase", "words", F.col("f").alias("a"))
    every = F.expr("sequence(1, size(words) - 1)")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.transform(every, lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("words", 1, k), " ").alias("left"), F.array_join(F.slice("words", k + 1, F.size("words")), " ").alias("right")))).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as decimal(15,0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    inner = F.flatten(F.transform(F.expr("sequence(2, size(words) - 1)"), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " "))))
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    whole = weakest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorb * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = whole.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    n = known.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return top.join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
