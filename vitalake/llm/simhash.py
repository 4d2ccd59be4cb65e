"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their shingles differ in few of
them. Fingerprints within ``distance`` bits are found by anchor points. The 64 bits
fall into three parts of 21 or 22 bits, and two fingerprints that differ in at most
four bits have a part that differs in at most one. In each part the anchors are the
words of a code: the first 15 bits must be a word of the Hamming code of that length,
which has a word within one bit (its covering radius) of any 15 bits, and the others
are free. A fingerprint settles at its nearest anchor and visits every anchor within
that radius plus the threshold of one bit, so each close pair meets at an anchor.

There are at most ``ANCHORS`` anchors. Spark counts what comes to each, and a crowded one is
laid out as a grid: its settled fingerprints are dealt to rows, its visitors to columns,
and each cell is a task's work of bounded size. Every pair still meets in one cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from vitalake.llm.components import connected_components
from vitalake.llm.words import map_texts, mix
from vitalake.session import store

PARTS = ((0, 21), (21, 21), (42, 22))
CODED = 15
PAIRS_AT_ONCE = 1 << 20
ANCHORS = 3 << 18
CELL = 20_000


def simhash(text: str | None, shingle: int = 4) -> bytes:
    """The fingerprint of a text: the bits set in over half of its shingles' XXH64 digests (seed 42).

    Shingles are ``shingle`` lower-cased words (A-Z only) joined by a space, repeats
    included; a shorter text is one shingle. Without words all bits are 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return bytes(8)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    joined = b" ".join(words)
    runs = [joined[a:b] for a, b in zip(starts[:n].tolist(), (ends[-n:] - 1).tolist(), strict=True)]
    count = np.zeros(64, dtype=np.int64)
    for k in range(0, n, 10_000):
        digests = np.frombuffer(b"".join(map(xxh64_digest, runs[k : k + 10_000], repeat(42))), np.uint8)
        count += np.unpackbits(digests.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * count > n).tobytes()


def fingerprints(documents: DataFrame, text: str = "text", keep: list[str] | None = None, shingle: int = 4) -> DataFrame:
    """The columns ``keep`` and the ``fingerprint`` of each text, as a long."""
    def compute(texts):
        return [pa.array(np.frombuffer(b"".join(simhash(t, shingle) for t in texts.to_pylist()), ">i8").astype(np.int64))]

    return map_texts(documents, text, compute, "fingerprint long", documents.columns if keep is None else keep)


def _number(word: np.ndarray, part: int) -> np.ndarray:
    """Anchors counted from 0: the bits of a code word that check the others are left out."""
    one = np.uint64
    data = (word >> one(2) & one(1)) | (word >> one(4) & one(7)) << one(1) | (word >> one(8) & one(127)) << one(4)
    return data | word >> one(CODED) << one(11) | one(part << 18)


def _anchors(bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Rows of ``bits``, the anchor each goes to, and whether it settles there."""
    everyone = np.arange(len(bits))
    for part, (low, width) in enumerate(PARTS):
        own = (bits >> np.uint64(low)) & np.uint64((1 << width) - 1)
        syndrome = np.zeros(len(bits), dtype=np.uint64)  # 0 for a word of the code, else the bit to flip, from 1
        for i in range(CODED):
            syndrome ^= ((own >> np.uint64(i)) & np.uint64(1)) * np.uint64(i + 1)
        flip = lambda k: np.where(k > 0, np.uint64(1) << (np.maximum(k, 1) - 1).astype(np.uint64), 0).astype(np.uint64)
        home = own ^ flip(syndrome)
        yield everyone, _number(home, part), True
        yield everyone, _number(home, part), False
        for i in range(CODED, width):
            yield everyone, _number(home ^ np.uint64(1 << i), part), False
        for i in range(1, CODED + 1):
            other = syndrome ^ np.uint64(i)  # two flips, each pair once; a word of the code has no other within two bits
            at = np.flatnonzero((syndrome > 0) & (other > i))
            yield at, _number(own[at] ^ np.uint64(1 << (i - 1)) ^ flip(other[at]), part), False


def _crowds(batches):
    """How many fingerprints of a partition settle at each anchor, and how many visit it."""
    total = np.zeros((2, ANCHORS), dtype=np.int64)
    for batch in batches:
        found = list(_anchors(batch.column(0).to_numpy().view(np.uint64)))
        for home in (0, 1):
            total[home] += np.bincount(np.concatenate([r[1] for r in found if r[2] == home]).astype(np.int64), minlength=ANCHORS)
    at = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[1][at]), pa.array(total[0][at])], names=["anchor", "settled", "visits"])


def _grids(points: DataFrame, cell: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its first cell, and how many rows and columns its grid has; one of each if it is not crowded."""
    crowds = points.select("fingerprint").mapInArrow(_crowds, "anchor int, settled long, visits long").groupBy("anchor").agg(F.sum("settled").alias("settled"), F.sum("visits").alias("visits"))
    crowded = crowds.where((F.col("settled") > cell) | (F.col("visits") > cell)).toArrow()  # ANCHORS rows at most
    first, rows, columns = np.arange(ANCHORS), np.ones(ANCHORS, dtype=np.int64), np.ones(ANCHORS, dtype=np.int64)
    at = crowded["anchor"].to_numpy()
    rows[at], columns[at] = (np.maximum(1, -(-crowded[c].to_numpy() // cell)) for c in ("settled", "visits"))
    cells = rows[at] * columns[at]
    first[at] = ANCHORS + np.cumsum(cells) - cells
    return first, rows, columns


def _settle(grids):
    def run(batches):
        first, rows, columns = grids.value
        for batch in batches:
            bits, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found = list(_anchors(bits.view(np.uint64)))
            at, anchor = (np.concatenate([r[i] for r in found]).astype(np.int64) for i in (0, 1))
            home = np.repeat([r[2] for r in found], [len(r[0]) for r in found])
            times = np.where(home, columns[anchor], rows[anchor])
            copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at, anchor, home = (np.repeat(x, times) for x in (at, anchor, home))
            wide = columns[anchor]
            own = (mix(bits.view(np.uint64))[at] % np.where(home, rows[anchor], wide).astype(np.uint64)).astype(np.int64)
            cell = first[anchor] + np.where(home, own * wide + copy, copy * wide + own)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(bits[at]), pa.array(node[at]), pa.array(home)], names=["cell", "bits", "node", "home"])

    return run


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b`` in ``label``, which holds a smaller or the same row for each row."""
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def _compare(cell: np.ndarray, bits: np.ndarray, node: np.ndarray, home: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links that join what is close in the same cell; rows are sorted by cell."""
    settled, visits = np.flatnonzero(home), np.flatnonzero(~home)
    low = np.searchsorted(cell[visits], cell[settled])
    many = np.searchsorted(cell[visits], cell[settled], side="right") - low
    label, total = np.arange(len(cell)), np.cumsum(many)
    # A fingerprint has several rows here; they name the same node, so links through any of them count.
    start = 0
    while start < len(settled):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
        k = many[start:stop]
        one = np.repeat(settled[start:stop], k)
        two = visits[np.repeat(low[start:stop] - np.cumsum(k) + k, k) + np.arange(k.sum())]
        near = np.bitwise_count(bits[one] ^ bits[two]) <= distance
        unite(label, one[near], two[near])
        start = stop
    linked = node[label] != node
    return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], names=["a", "b"])


def close_links(points: DataFrame, distance: int = 4, cell: int = CELL) -> DataFrame:
    """Links ``a``, ``b`` between nodes that connect all fingerprints within ``distance`` bits.

    ``points`` has distinct longs ``fingerprint`` with their ``node``. At each anchor
    a chain of links is kept for each group, not all pairs. An anchor to which more than
    ``cell`` fingerprints come is split. ``distance`` is at most 4,
    for which the anchors are laid out.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the anchors cover distances from 0 to 4 bits")

    def run(batches):
        held = None
        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy(),
                   batch.column(3).to_numpy(zero_copy_only=False)]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            whole = int(np.searchsorted(held[0], held[0][-1]))  # the last cell may go on
            if whole:
                yield _compare(*(x[:whole] for x in held), distance)
                held = [x[whole:] for x in held]
        if held is not None:
            yield _compare(*held, distance)

    grids = points.sparkSession.sparkContext.broadcast(_grids(points, cell))
    rows = points.select("fingerprint", "node").mapInArrow(_settle(grids), "cell long, bits long, node long, home boolean")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest key that links lead to. Texts without words have
    fingerprint 0 and are linked like any other. Repeated rows get the same answer. A
    null key is no representative: alone it has a null component. Exact copies are one
    point, so however many there are, they are compared once.
    """
    marks = store(fingerprints(documents, text, [key], shingle), "fingerprints")
    points = store(marks.groupBy("fingerprint").agg(F.min(key).alias("node")).where("node is not null"), "points")
    groups = connected_components(close_links(points, distance))
    points = points.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(points, "fingerprint", "left").select(key, "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents, all columns, without those that have a near duplicate of smaller key.

    Rows without a key stay. Of rows that share a kept key, all stay.
    """
    groups = near_duplicates(documents, text, key, shingle, distance)
    return documents.join(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), key, "left_anti")
