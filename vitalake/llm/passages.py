"""Removing passages that a corpus repeats.

Every run of ``size`` words is an edge of the corpus's word graph (a De Bruijn graph
of words). An edge met again is a repeat. Most edges lie on paths without branches,
where each edge has one successor wherever it occurs, so a path is compared as a whole:

1. Each window of ``size`` words has an anchor, the ``ANCHOR`` consecutive words in it
   with the smallest digest. Equal windows have equal anchors. Neighbouring windows
   mostly share theirs; such a run of windows is a path.
2. Per anchor, Spark counts its paths and whether they all read the same. If they do,
   nothing branches there. Repeated and branching anchors are put into bit filters. A
   filter that is too full lets more rows through, which costs time but changes no result.
3. The second pass makes one edge of a repeated path, and one of each window of a path
   that branches. Of equal edges in one batch of documents only the first goes on; the
   others are repeats already. So an edge that half the corpus has is one row a batch.
4. Spark brings equal edges together, and all but the first occurrence are repeats. The
   text at the coordinates of an edge is read for this: edges are equal only if a
   second digest, of their very words, agrees too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from vitalake.llm.words import SPACED, Words, buffer, find_words, map_texts, mix, slices, windows
from vitalake.session import discard, store

ANCHOR = 6
MOST_FILTER_BITS = 1 << 29


def _smallest(x: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """The smallest (or another ``pick``) of each ``size`` consecutive numbers."""
    step = 1
    while 2 * step <= size:
        x, step = pick(x[:-step], x[step:]), 2 * step
    return pick(x[: len(x) - size + step], x[size - step :]) if size > step else x


def _window_anchors(words: Words, size: int) -> np.ndarray:
    """The anchor of each window, 0 for one that is not within one text."""
    if len(words.hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    part = min(ANCHOR, size)
    return np.where(words.whole(size), _smallest(windows(words.hashes, part), size - part + 1), np.uint64(0))


def _paths(words: Words, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each run with the same anchor in one text."""
    text = words.text_of()[: len(anchors)]
    new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])))[: len(anchors)]
    start = np.flatnonzero(new)
    many = np.diff(np.concatenate((start, [len(anchors)])))
    return start[anchors[start] != 0], many[anchors[start] != 0]


def _count_paths(texts: DataFrame, size: int) -> DataFrame:
    """``anchor`` of repeated paths, and whether it is ``branching``."""
    part = min(ANCHOR, size)

    def run(batches):
        for batch in batches:
            for piece in slices(batch, 0):
                words = find_words(*buffer(piece.column(0)), SPACED)
                anchors = _window_anchors(words, size)
                start, many = _paths(words, anchors)
                digest = words.spans(start, start + many + size - 1).view(np.int64)
                # An anchor that returns within reach may stand for equal windows in the same path.
                grams, edge = windows(words.hashes, part), np.zeros(size - part, dtype=np.uint64)
                chosen = _smallest(np.concatenate((edge, anchors, edge)), size - part + 1, np.maximum) if len(anchors) else grams
                at = np.flatnonzero(grams == chosen)
                again = grams[at[1:]][(grams[at[1:]] == grams[at[:-1]]) & (np.diff(at) <= size)]
                low, high = (np.full(len(again), x, dtype=np.int64) for x in (-1, 1))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (
                    (anchors[start].view(np.int64), again.view(np.int64)), (digest, low), (digest, high))], names=["anchor", "low", "high"])

    found = texts.mapInArrow(run, "anchor long, low long, high long").groupBy("anchor").agg(F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    return found.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("branching"))


def _bit_filters(anchors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For the leading bits of an anchor, whether it may be repeated, and whether it may branch.

    Each has about 16 bits for an anchor, 64 MB at most.
    """
    anchors = store(anchors, "anchors")
    width = min(MOST_FILTER_BITS, 1 << max(16, (16 * anchors.count()).bit_length())).bit_length() - 1
    slot = f"shiftrightunsigned(anchor, {64 - width})"
    bit = F.expr(f"shiftleft(1L, cast({slot} & 63 as int))")
    cells = anchors.groupBy(F.expr(f"shiftright({slot}, 6)").alias("cell")).agg(
        F.bit_or(bit).alias("repeated"), F.bit_or(F.when(F.col("branching"), bit).otherwise(F.lit(0).cast("long"))).alias("branching")).toArrow()
    discard(anchors)
    out = np.zeros((2, 1 << (width - 6)), dtype=np.int64)
    for bits, name in zip(out, ("repeated", "branching"), strict=True):
        bits[cells["cell"].to_numpy()] = cells[name].to_numpy()
    return out[0].view(np.uint64), out[1].view(np.uint64)


def _may_hold(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    slot = anchors >> np.uint64(64 - (len(bits).bit_length() + 5))
    return ((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool)


def _read_proofs(data: np.ndarray, words: Words, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A digest of the text from each word ``start`` to before ``stop``, whatever white space is between the words."""
    sizes = words.ends - words.starts
    place = np.concatenate(([0], np.cumsum(sizes + 1)))
    text = np.insert(data[SPACED.inside[data]], np.cumsum(sizes), ord(" ")).tobytes()
    runs = map(slice, place[start].tolist(), (place[stop] - 1).tolist())
    return np.frombuffer(b"".join(map(xxh3_64_digest, map(text.__getitem__, runs))), np.int64)


def _open_paths(data: np.ndarray, offsets: np.ndarray, bits: tuple[np.ndarray, np.ndarray], size: int) -> list[np.ndarray]:
    """Digest, proof, text, place in the text and number of windows of each path that may repeat, or of its windows if it may branch."""
    words = find_words(data, offsets, SPACED)
    anchors = _window_anchors(words, size)
    at, many = _paths(words, anchors)
    keep = _may_hold(bits[0], anchors[at])
    at, many = at[keep], many[keep]
    branches = _may_hold(bits[1], anchors[at])
    each = np.where(branches, many, 1)
    at = np.repeat(at - np.cumsum(each) + each, each) + np.arange(each.sum())
    many = np.repeat(np.where(branches, 1, many), each)
    text, end = words.text_of()[at], at + many + size - 1
    return [words.spans(at, end).view(np.int64), _read_proofs(data, words, at, end), text, at - words.bounds[text], many]


def _edges(texts: DataFrame, held, size: int) -> DataFrame:
    """The first of equal edges in each batch, and ``known`` passages that repeat one of these."""
    def run(batches):
        for batch in batches:
            found, ids = [], batch.column(1).to_numpy()
            done = 0
            for piece in slices(batch, 0):
                new = _open_paths(*buffer(piece.column(0)), held.value, size)
                new[2] = ids[new[2] + done]
                found.append(new)
                done += piece.num_rows
            edge, proof, id_, at, many = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((at, id_, proof, edge))
            new = np.concatenate(([True], (np.diff(edge[order]) != 0) | (np.diff(proof[order]) != 0)))[: len(order)]
            first = np.empty_like(order)
            first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            again = np.flatnonzero((id_ > id_[first]) | (at > at[first]))
            # Repeats that follow each other in a document and have one source are one passage.
            source, end = id_[first[again]], at[again] + many[again]
            start = np.concatenate(([True], (np.diff(id_[again]) != 0) | (np.diff(source) != 0) | (at[again][1:] != end[:-1])))[: len(again)]
            last = np.concatenate((start[1:], [True]))[: len(again)]
            own, lead = order[new], again[start]
            columns = ((edge[own], mix(id_[lead].view(np.uint64)).view(np.int64)), (proof[own], at[lead]), (id_[own], id_[lead]),
                       (at[own].astype(np.int32), at[lead].astype(np.int32)), ((at + many)[own].astype(np.int32), end[last].astype(np.int32)))
            known = pa.array(np.concatenate((id_[own], source[start])), mask=np.arange(len(own) + len(lead)) < len(own))
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in columns), known], names=["edge", "proof", "id", "at", "end", "known"])

    return texts.mapInArrow(run, "edge long, proof long, id long, at int, end int, known long")


def repeated_passages(documents: DataFrame, size: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Passages that also occur earlier: ``id``, ``start`` and ``end`` in words, and ``source_id``, where the first was found.

    A window of ``size`` words repeats if the same words also start earlier, in a
    document of smaller key or before it in the same one. The passages of a document
    may overlap. Windows are equal if both digests are, 128 bits in all.
    """
    texts = documents.select(F.col(text).alias("t"), F.col(key).cast("long").alias("id")).where("t is not null and id is not null")
    held = documents.sparkSession.sparkContext.broadcast(_bit_filters(_count_paths(texts.select("t"), size)))
    first = F.coalesce("known", F.min("id").over(Window.partitionBy("edge", "proof")))
    again = _edges(texts, held, size).withColumn("source_id", first).where("known is not null or id > source_id")
    return again.select("id", F.col("at").alias("start"), (F.col("end") + (size - 1)).alias("end"), "source_id")


def _without(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    total, removed, kept = [], [], []
    for text, cut in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        words = (text or "").encode().split()
        total.append(len(words))
        if cut:
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for span in cut:
                change[min(span["start"], len(words))] += 1
                change[min(span["end"], len(words))] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        removed.append(total[-1] - len(words))
        kept.append(b" ".join(words))
    return [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]


def remove_repeats(documents: DataFrame, size: int = 20, text: str = "text", key: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Cut from every document what earlier documents, or its own earlier words, already say.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by one
    space. The first occurrence of a passage stays. Windows are judged on the texts as
    given, not on what is left of them. Null and empty texts give 0, 0 and an empty text,
    texts of fewer than ``size`` words stay whole. Rows without a key stay whole and
    are no source. Rows that share a key are one document: what repeats in either is
    cut at the same place of both, and a row that is repeated whole is no repeat of itself.
    """
    keep = documents.columns if keep is None else keep
    cuts = repeated_passages(documents, size, text, key).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    names = [f"c{i}" for i in range(len(documents.columns))]
    place = dict(zip(documents.columns, names, strict=True))
    rows = documents.toDF(*names).join(cuts.hint("shuffle_hash"), F.col(place[key]).cast("long") == F.col("id"), "left")
    new = ["n_words", "n_removed", "kept_text"]
    keep = [c for c in keep if c not in new]
    return map_texts(rows, place[text], _without, "n_words long, n_removed long, kept_text string", [place[c] for c in keep], ["cuts"]).toDF(*keep, *new)
