"""Mixing sources to target weights, without sorting documents.

A source's share of the mixture may be less than it has, or more, so that its documents
repeat. Whole repetitions are easy. For the rest, each document draws a fixed number
from its key, and those below a threshold are taken once more. The threshold comes from
histograms: words are summed by source and leading bits of the draw, the bucket in which
the budget runs out is found, and only this bucket is divided again, until it holds a
single draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.timeline import number_rows
from vitalake.session import store

BITS = 12
LEVELS = 5


def _draw(key: Column) -> Column:
    """A number below 2 to the power of ``BITS * LEVELS``, fixed for each key."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("mixing")), 64 - BITS * LEVELS)


def set_targets(sources: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """Adds ``target``, the words that each source gives; ``sources`` has a row with ``source`` and ``source_size`` for each.

    In order of their names, null last, sources have the ``weights`` in turn. All words
    are shared out by weight. A source gives ``most`` times its words at most, and what
    it can't give is shared out among the others.
    """
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("order") - 1, F.lit(len(weights))).cast("int"))
    ordered = number_rows(sources, [F.col("source").asc_nulls_last()], "order")
    sources = store(ordered.select(*sources.columns, weight.alias("weight"), (most * F.col("source_size")).cast("double").alias("limit")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = F.col("limit") < level * F.col("weight")
        given, weight_left, now = sources.agg(F.sum(F.when(capped, F.col("limit")).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))), F.count_if(capped)).first()
        if now == full or not weight_left:
            return sources.withColumn("target", F.least("limit", level * F.col("weight")))
        level, full = (total - given) / weight_left, now


def plan_mixture(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """For each source: ``source_size``, ``target``, whole ``copies`` of all documents, and the ``threshold`` for one more.

    ``sizes`` has ``source``, ``size`` and ``draw`` for each document.
    """
    sources = set_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    copies = F.when(F.col("source_size") > 0, F.least(F.lit(most), F.floor(F.col("target") / F.col("source_size") + 1e-12))).otherwise(0)
    plan = sources.select("source", "source_size", "target", copies.cast("int").alias("copies"))
    need = F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size"))
    plan = store(plan.select("*", need.alias("need"), F.lit(0).cast("long").alias("prefix"), F.lit(0.0).alias("last")), "mixture")
    for level in range(1, LEVELS + 1):
        rest = BITS * (LEVELS - level)
        edge = plan.select(F.col("source").alias("of"), "need", "prefix")
        inside = sizes.join(edge, sizes["source"].eqNullSafe(edge["of"])).where(F.shiftright("draw", rest + BITS) == F.col("prefix"))
        buckets = inside.groupBy("of", "need", F.shiftright("draw", rest).alias("bucket")).agg(F.sum("size").alias("words"), (F.min("draw") < F.max("draw")).alias("several"))
        before = F.sum("words").over(Window.partitionBy("of").orderBy("bucket")) - F.col("words")
        # The last bucket that starts within the budget is where it runs out.
        found = buckets.withColumn("before", before).where("before <= need").groupBy("of").agg(
            F.max_by(F.struct("bucket", "before", "words", "several"), "bucket").alias("b"))
        joined = plan.join(found, plan["source"].eqNullSafe(found["of"]), "left")
        plan = store(joined.select("source", "source_size", "target", "copies", (F.col("need") - F.coalesce("b.before", F.lit(0))).alias("need"),
                                   F.coalesce("b.bucket", F.shiftleft("prefix", BITS)).alias("prefix"), F.coalesce("b.words", F.lit(0)).cast("double").alias("last"),
                                   F.coalesce("b.several", F.lit(False)).alias("several")), "mixture")
        if level == LEVELS or not plan.agg(F.bool_or("several")).first()[0]:
            break
    # What is left in the last bucket is taken if that comes closer to the target.
    end = F.col("prefix") + F.when((F.col("need") > F.col("last") / 2), 1).otherwise(0)
    return plan.select("source", "source_size", "target", "copies", F.shiftleft(end, rest).alias("threshold"))


def count_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _sized(documents: DataFrame, text: str, key: str, source: str) -> DataFrame:
    return store(documents.select(F.col(key).alias("key"), F.col(source).alias("source"), count_words(text).alias("size"), _draw(F.col(key)).alias("draw")), "sizes")


def _times() -> Column:
    return F.col("copies") + (F.col("draw") < F.col("threshold")).cast("int")


def mixture(documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """What each document gives to the mixture: ``key``, ``size`` in words, ``source_size``, ``target``, ``times`` and ``taken``.

    Documents without a source are a source of their own, the last. Null and empty texts
    have size 0 and give nothing. Rows with the same key are taken equally often. Reruns agree.
    """
    sizes = _sized(documents, text, key, source)
    plan = plan_mixture(sizes, weights, most).withColumnRenamed("source", "of")
    out = sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("times", _times())
    return out.select(F.col("key").alias(key), "size", "source_size", "target", "times", (F.col("size") * F.col("times")).alias("taken"))


def mix_documents(documents: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The documents of the mixture, all columns, each as often as it is taken."""
    plan = plan_mixture(_sized(documents, text, key, source), weights, most).withColumnRenamed("source", "of")
    names = [f"c{i}" for i in range(len(documents.columns))]
    place = dict(zip(documents.columns, names, strict=True))
    rows = documents.toDF(*names).withColumn("draw", _draw(F.col(place[key])))
    joined = rows.join(plan, F.col(place[source]).eqNullSafe(F.col("of"))).withColumn("times", _times()).where("times > 0")
    return joined.withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select(*names).toDF(*documents.columns)
