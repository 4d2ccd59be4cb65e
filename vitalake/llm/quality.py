"""Quality scores for documents, learned from labelled ones.

A text is described by some twenty statistics of its characters and words. Random
Fourier features of these approximate a Gaussian kernel, so that a linear fit on them
is a smooth non-linear one. The fit is a ridge regression whose normal equations are
sums over documents: Spark sums them over all labelled rows, and only the sums, whose
size is fixed, reach the driver. Isotonic regression turns the result into a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import SPACED, buffer, find_words, map_texts
from vitalake.session import discard, store

BINS = 1000
_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".", b",;:", b"!", b"?", b"'\"()-",
           b"|", b"#$%&*", b"<>{}[]\\/=+^~_@`", bytes(range(128, 256)))


def describe(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text: shares of character groups, word lengths and repetition."""
    data, offsets = buffer(texts)
    words = find_words(data, offsets, SPACED)
    group = np.zeros((256, len(_GROUPS)))
    for k, members in enumerate(_GROUPS):
        group[list(members), k] = 1
    length = (words.ends - words.starts).astype(np.float64)
    rows = np.zeros((len(texts), len(_GROUPS) + 7))
    for i, (a, b, s, e) in enumerate(zip(offsets[:-1], offsets[1:], words.bounds[:-1], words.bounds[1:], strict=True)):
        if s == e:
            continue
        shares = np.bincount(data[a:b], minlength=256) @ group / (b - a)
        own, lines = length[s:e], np.count_nonzero(data[a:b] == 10) + 1
        rows[i] = [*np.sqrt(shares), np.log1p(e - s), own.mean(), own.std(), np.log1p(own.max()), np.log1p((e - s) / lines),
                   len(np.unique(words.hashes[s:e])) / (e - s), 1]
    return rows


@dataclass
class QualityModel:
    """Everything a score needs: scaling of the statistics, random features, weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -5, 5)
        return np.column_stack((np.cos(x @ self.waves + self.phase) * np.sqrt(2 / len(self.phase)), np.ones(len(x))))

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.steps)


def _bin(raw: np.ndarray) -> np.ndarray:
    return np.clip(np.floor((raw + 0.5) / 2 * BINS), 0, BINS - 1).astype(np.int32)


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``value`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks[-1]
            blocks[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def statistics(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` and the array ``stats`` of each text."""
    return map_texts(documents, text, lambda texts: [pa.array(describe(texts).tolist(), pa.list_(pa.float64()))], "stats array<double>",
                     documents.columns if keep is None else keep)


def _rows(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64).reshape(len(column), -1)


def fit_quality(labelled: DataFrame, label: str = "quality", features: int = 256, width: float = 6.0, ridge: float = 0.3) -> QualityModel | None:
    """A model from rows with ``stats`` and a 0/1 ``label``; None without labelled rows.

    ``width`` is that of the Gaussian kernel in standard deviations. All rows count.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col("stats").isNotNull()).select("stats", F.col(label).cast("double").alias("y"))
    size = len(_GROUPS) + 7
    sums = rows.agg(F.count("*"), *[f(F.get("stats", F.lit(i))) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    if not sums[0]:
        return None
    rng = np.random.default_rng(7)
    model = QualityModel(np.array(sums[1::2]), np.maximum(np.array(sums[2::2]), 1e-6), rng.normal(0, 1 / width, (size, features)), rng.uniform(0, 2 * np.pi, features))

    def products(batches):
        total = 0
        for batch in batches:
            z = np.column_stack((model.features(_rows(batch.column(0))), batch.column(1).to_numpy()))
            total = total + z.T @ z
        if np.ndim(total):
            cell = np.flatnonzero(np.triu(np.ones_like(total)))
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total.ravel()[cell])], names=["cell", "value"])

    table = rows.mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    n = features + 2
    total = np.zeros(n * n)
    total[table["cell"].to_numpy()] = table["value"].to_numpy()
    total = total.reshape(n, n)
    total = total + np.triu(total, 1).T
    penalty = np.eye(n - 1) * ridge
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])

    def binned(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_bin(model.raw(_rows(batch.column(0))))), batch.column(1)], names=["bin", "y"])

    counts = rows.mapInArrow(binned, "bin int, y double").groupBy("bin").agg(F.count("*").alias("n"), F.sum("y").alias("good")).toPandas().sort_values("bin")
    share = isotonic(counts["good"].to_numpy() / counts["n"].to_numpy(), counts["n"].to_numpy())
    middle = (counts["bin"].to_numpy() + 0.5) * 2 / BINS - 0.5
    # A slight slope over the whole range keeps the order of documents within a step.
    at = np.concatenate(([-2.0], middle, [3.0]))
    value = np.concatenate(([share[0]], share, [share[-1]]))
    model.steps = at, np.clip(0.998 * value + 0.002 * (at + 2) / 5, 0, 1)
    return model


def _learn(documents: DataFrame, labels: DataFrame, text: str, key: str, label: str, training: str) -> tuple[DataFrame, QualityModel | None]:
    stats = store(statistics(documents, text, [key]), "statistics")
    known = labels.select(F.col(key).alias("labelled"), F.col(label).alias("label"))
    return stats, fit_quality(stats.where(training).join(known, F.col(key) == F.col("labelled")), "label")


def score_quality(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                  training: str = "true", threshold: float = 0.7) -> DataFrame:
    """``key``, ``score`` (0 to 1, the chance of label 1) and ``predicted`` (1 from ``threshold`` on) of every document.

    Learns from the documents with a label that meet the SQL condition ``training`` on
    the key. Null and empty texts have fixed statistics and are scored by them. Without
    any label the score is 0.5. Repeated rows get the same score; of repeated labels
    each counts.
    """
    stats, model = _learn(documents, labels, text, key, label, training)

    def run(batches):
        for batch in batches:
            score = model.score(_rows(batch.column(1))) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=["k", "score", "predicted"])

    kind = stats.schema[key].dataType.simpleString()
    return stats.select(key, "stats").mapInArrow(run, f"k {kind}, score double, predicted int").withColumnRenamed("k", key)


def keep_good(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
              training: str = "true", threshold: float = 0.7) -> DataFrame:
    """The documents, all columns, that score ``threshold`` or more; all of them if there is no label.

    Learns like ``score_quality``, then scores the texts as they pass, so that they are not shuffled.
    """
    stats, model = _learn(documents, labels, text, key, label, training)
    discard(stats)
    if model is None:
        return documents
    names = [f"c{i}" for i in range(len(documents.columns))]
    scored = map_texts(documents.toDF(*names), names[documents.columns.index(text)], lambda texts: [pa.array(model.score(describe(texts)))], "score double", names)
    return scored.where(F.col("score") >= threshold).select(*names).toDF(*documents.columns)
