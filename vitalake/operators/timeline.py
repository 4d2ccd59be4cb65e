"""Running totals at given days, and row numbers, without a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.session import store


def total_before(asked: DataFrame, changes: DataFrame, keys: Sequence[str], day: str = "day", change: str = "change") -> DataFrame:
    """For each distinct ``keys`` and ``day`` of ``asked``, the ``total`` of ``changes`` on earlier days.

    Changes are summed per day before they are put in order, so a key with many of them
    is no more than its days, and no change is paired with a question. Nulls in a key or
    day match nothing and give no row.
    """
    both = changes.select(*keys, day, F.col(change).cast("long").alias("change"), F.lit(False).alias("asked")).union(
        asked.select(*keys, day, F.lit(0).cast("long"), F.lit(True)))
    days = both.dropna(subset=[*keys, day]).groupBy(*keys, day).agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("total", F.coalesce(F.sum("change").over(earlier), F.lit(0))).where("asked").select(*keys, day, "total")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds the place of each row, from 1, in the order of the whole table.

    Rows are sorted in ranges, one for each partition. The driver sees the number of
    rows in each, which is what the next range starts from.
    """
    ranges = store(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "ranges")
    starts, total = [], 0
    for part, rows in sorted(tuple(r) for r in ranges.groupBy("__part").count().collect()):
        starts.append((part, total))
        total += rows
    start = df.sparkSession.createDataFrame(starts, "__part int, __start long")
    inside = F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    numbered = ranges.withColumn("__inside", inside).join(F.broadcast(start), "__part")
    return numbered.select(*df.columns, (F.col("__start") + F.col("__inside")).alias(name))
