"""Hard negatives: vectors of other labels that score nearly as high as an anchor's own kind.

Every vector is stored with its norm and its angles to some reference directions. By the
triangle inequality for angles, the angle between two vectors lies between the difference
and the sum of their angles to each reference. Multiplied by the norms, and widened by more
than rounding can cost, its cosine bounds their inner product. Vectors lie in bins and,
inside a task, in tiles of similar direction; only tiles whose bounds overlap the window of
scores that an anchor still looks for are scored, in whole numbers.

Anchors meet the vectors in blocks: each task compares one block of anchors with one bin.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.session import store

TILE = 512
#: Norms from here on could give products beyond 64 bits.
MOST_NORM = 2.0**31
_NONE = np.iinfo(np.int64).min
_ROW = "id long, label int, vector binary, norm double, angles array<double>, near int"


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles to each reference direction; 0 for a vector without direction."""
    cosines = np.divide(vectors @ references.T, norms[:, None], out=np.ones((len(vectors), len(references))), where=norms[:, None] > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def index_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256, references: int = 16, bin_rows: int = 20_000) -> DataFrame:
    """Whole-number vectors with norms and angles, stored in bins of similar direction.

    A component becomes ``floor(scale * x)``. References are the ``references`` vectors with
    the smallest hash of their key. Rows without a key, label or vector, and those with a
    component that is null or not finite, are left out, as are those with a norm of ``2**31``
    or more after scaling. Of several rows with one key the greatest, by label and vector, counts.
    Shorter vectors are filled up with zeros.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    taken = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("int").alias("label"), x.alias("x")).dropna()
    taken = taken.where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)))
    taken = taken.groupBy("id").agg(F.max(F.struct("label", "x")).alias("row")).select("id", "row.*")
    total = taken.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    width = max(1, total[1] or 1)
    some = taken.orderBy(F.xxhash64("id"), "id").limit(references).collect()
    directions = np.eye(1, width) if not some else np.array([np.pad(r["x"], (0, width - len(r["x"]))) for r in some])
    directions = directions / np.maximum(np.abs(directions).max(axis=1, keepdims=True), 1e-300)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-300)

    def run(batches):
        for batch in batches:
            lists = batch.column(2)
            sizes = np.diff(lists.offsets.to_numpy())
            values = np.zeros((batch.num_rows, width))
            values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            with np.errstate(over="ignore"):
                values = np.floor(values * scale)
                norms = np.sqrt((values * values).sum(axis=1))
            fits = norms < MOST_NORM
            values, norms = values[fits], norms[fits]
            angles = _angles(values, norms, directions)
            yield pa.RecordBatch.from_arrays([
                *(c.filter(pa.array(fits)) for c in batch.columns[:2]), pa.array([v.tobytes() for v in values.astype(np.int32)], pa.binary()), pa.array(norms),
                pa.array(list(angles), pa.list_(pa.float64())), pa.array(angles.argmin(axis=1).astype(np.int32))], names=["id", "label", "vector", "norm", "angles", "near"])

    bins = math.ceil(max(1, total[0]) / bin_rows)
    placed = taken.mapInArrow(run, _ROW).withColumn("closest", F.array_min("angles"))
    return store(placed.repartitionByRange(bins, "near", "closest", "id").withColumn("bin", F.spark_partition_id()).drop("near", "closest"), "vectors")


def _bounds(norm: np.ndarray, angles: np.ndarray, norms: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each asking vector with any vector of a tile."""
    low, high = near.min(axis=0), near.max(axis=0)
    least = np.clip(np.maximum(angles - high, low - angles).max(axis=1) - 1e-6, 0, np.pi)
    most = np.where(angles + high <= np.pi, angles + high, np.where(angles + low >= np.pi, 2 * np.pi - angles - low, np.pi)).min(axis=1) + 1e-6
    top, bottom = np.cos(least), np.cos(np.minimum(most, np.pi))
    small, great = norm * norms.min(), norm * norms.max()
    slack = 1 + 1e-9 * great
    return np.minimum(bottom * small, bottom * great) - slack, np.maximum(top * small, top * great) + slack


def _search(asks: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the best ``most`` rows for each ask; scores without a row are the least number."""
    best = np.full((len(asks["id"]), most), _NONE)
    ids = np.full(best.shape, np.iinfo(np.int64).max)
    exact = np.float64 if asks["norm"].max(initial=0) * rows["norm"].max(initial=0) < 2**52 else np.int64
    order = np.lexsort((rows["id"], rows["angles"].min(axis=1), rows["angles"].argmin(axis=1)))
    for start in range(0, len(order), TILE):
        tile = {name: values[order[start : start + TILE]] for name, values in rows.items()}
        low, high = _bounds(asks["norm"], asks["angles"], tile["norm"], tile["angles"])
        overlap = np.flatnonzero((high >= np.maximum(asks["low"], best[:, -1])) & (low <= asks["high"]))
        for some in np.array_split(overlap, math.ceil(len(overlap) / 1024)) if len(overlap) else ():
            scores = (asks["vector"][some].astype(exact) @ tile["vector"].T.astype(exact)).astype(np.int64)
            fits = (asks["label"][some, None] == tile["label"]) == same
            fits &= (asks["id"][some, None] != tile["id"]) & (scores >= np.maximum(asks["low"], best[:, -1])[some, None]) & (scores <= asks["high"][some, None])
            who, what = np.nonzero(fits)
            who = np.concatenate((np.repeat(np.arange(len(some)), most), who))
            score = np.concatenate((best[some].ravel(), scores[fits]))
            found = np.concatenate((ids[some].ravel(), tile["id"][what]))
            ranked = np.lexsort((found, ~score, who))  # ~score falls as the score rises, and never overflows
            place = np.arange(len(who)) - np.searchsorted(who[ranked], who[ranked])
            ranked = ranked[place < most]
            best[some], ids[some] = score[ranked].reshape(-1, most), found[ranked].reshape(-1, most)
    return ids, best


def best_in_window(asks: DataFrame, index: DataFrame, same: bool, most: int, ask_rows: int = 20_000) -> DataFrame:
    """For each ask the ``most`` best other rows, of the ``same`` label or of others, that score from ``low`` to ``high``.

    ``asks`` are rows of the index with ``low`` and ``high``. Returns ``id``, ``high``,
    ``found``, ``score`` and ``rank``; equal scores are ordered by the id found.
    """
    bins = index.agg(F.max("bin")).first()[0]
    blocks = math.ceil(max(1, asks.count()) / ask_rows)
    left = asks.drop("bin").withColumn("block", F.pmod(F.xxhash64("id", "high"), F.lit(blocks)).cast("int")).withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins or 0))))
    right = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def arrays(table: pa.Table) -> dict[str, np.ndarray]:
        width, references = len(table["vector"][0].as_py()) // 4, len(table["angles"][0])
        plain = {name: table[name].to_numpy() for name in table.column_names if name in ("id", "label", "norm", "low", "high")}
        return plain | {"vector": _matrix(table["vector"], np.int32, width), "angles": table["angles"].combine_chunks().flatten().to_numpy().reshape(-1, references)}

    def run(ask: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["id", "high", "found", "score"]
        if not len(ask) or not len(rows):
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        asked = arrays(ask)
        found, score = _search(asked, arrays(rows), same, most)
        real = (score > _NONE).ravel()
        columns = (np.repeat(asked["id"], most), np.repeat(asked["high"], most), found.ravel(), score.ravel())
        return pa.table([pa.array(c[real]) for c in columns], names=names)

    near = left.groupBy("bin", "block").cogroup(right.groupBy("bin", "block")).applyInArrow(run, "id long, high long, found long, score long")
    order = Window.partitionBy("id", "high").orderBy(F.desc("score"), "found")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256, bin_rows: int = 20_000) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score nearly as high.

    ``anchor`` is a condition on the whole-number column ``id``, the key. Positives are other
    rows of the anchor's label, negatives are rows of another label whose score is between
    ``percent`` per cent of the positive's score and all of it. Scores are inner products of
    whole numbers; higher ones come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no row. See
    ``index_vectors`` for rows that take no part and for repeated keys.
    """
    index = index_vectors(rows, key, vector, label, scale, bin_rows=bin_rows)
    anchors = index.where(anchor)
    every = anchors.withColumn("low", F.lit(_NONE + 1)).withColumn("high", F.lit(-(_NONE + 1)))
    pairs = store(best_in_window(every, index, same=True, most=positives).select(
        F.col("id").alias("anchor_id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # A negative score has no window. Taking whole hundreds apart keeps the product within 64 bits.
    less = f"{100 - percent} * (positive_score div 100) + ({100 - percent} * (positive_score % 100)) div 100"
    windows = pairs.where("positive_score >= 0").select(F.col("anchor_id").alias("id"), F.expr(f"positive_score - ({less})").alias("low"), F.col("positive_score").alias("high")).distinct()
    found = best_in_window(store(anchors.join(windows, "id"), "windows"), index, same=False, most=negatives)
    found = found.select(F.col("id").alias("anchor_id"), F.col("high").alias("positive_score"), "rank", F.col("found").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.join(found, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
