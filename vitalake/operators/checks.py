"""Integrity checks and data tests: orphans, unreferenced parents, date rules, unique, not null.

Keys match null-safely: a null foreign key matches only a null parent key.
Counts are of rows, repeats included. Reports aggregate each side to one
row per key before joining, so a key that holds a large share of a table
is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _key(df: DataFrame, key: str | Column) -> Column:
    return df[key] if isinstance(key, str) else key


def orphan_rows(child: DataFrame, fk: str | Column, parent: DataFrame, pk: str | Column) -> DataFrame:
    """Child rows whose key equals no parent key (null equals null).

    An anti join: parent keys never multiply child rows. Spark broadcasts
    the parent keys when their measured size allows and otherwise shuffles
    both sides on the key; adaptive execution splits a skewed child key.
    """
    pk_col = _key(parent, pk)
    parent_keys = parent.select(pk_col.alias("__pk"))
    fk_col = _key(child, fk)
    return child.join(parent_keys, fk_col.eqNullSafe(parent_keys["__pk"]), "left_anti")


def unreferenced_rows(parent: DataFrame, pk: str | Column, child: DataFrame, fk: str | Column) -> DataFrame:
    """Parent rows whose key no child row carries (null equals null)."""
    child_keys = child.select(_key(child, fk).alias("__fk")).distinct()
    return parent.join(child_keys, _key(parent, pk).eqNullSafe(child_keys["__fk"]), "left_anti")


def _null_safe_key(df: DataFrame, key: str | Column) -> list[Column]:
    """The key as two never-null columns (is-null flag, value or a filler) with null-safe equality."""
    k = _key(df, key)
    filler = F.lit("") if isinstance(df.select(k).schema.fields[0].dataType, T.StringType) else F.lit(0)
    return [F.isnull(k).alias("__kn"), F.coalesce(k, filler.cast(df.select(k).schema.fields[0].dataType)).alias("__kv")]


def key_counts(df: DataFrame, key: str | Column, name: str) -> DataFrame:
    """Rows per key value (null is one value), reduced map-side before the shuffle.

    The key is grouped in its null-safe two-column form, so a join on those
    columns reuses the aggregation's partitioning without another shuffle.
    """
    return df.groupBy(*_null_safe_key(df, key)).agg(F.count(F.lit(1)).alias(name))


def referential_integrity(child: DataFrame, fk: str | Column, parent: DataFrame, pk: str | Column) -> DataFrame:
    """One row: ``orphans`` (child rows with no parent) and ``unreferenced`` (parent rows with no child)."""
    c = key_counts(child, fk, "child_rows")
    p = key_counts(parent, pk, "parent_rows").withColumnsRenamed({"__kn": "__pkn", "__kv": "__pkv"})
    joined = c.join(p, (c["__kn"] == p["__pkn"]) & (c["__kv"] == p["__pkv"]), "full_outer")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("parent_rows").isNull(), F.col("child_rows"))), F.lit(0)).cast("long").alias("orphans"),
        F.coalesce(F.sum(F.when(F.col("child_rows").isNull(), F.col("parent_rows"))), F.lit(0)).cast("long").alias("unreferenced"),
    )


@dataclass(frozen=True)
class DateRule:
    """A rule broken when ``first`` is strictly before ``second``, both non-null."""

    name: str
    first: str
    second: str

    def broken(self) -> Column:
        a, b = F.col(self.first), F.col(self.second)
        return F.coalesce(a < b, F.lit(False))


def date_order_violations(df: DataFrame, rules: Sequence[DateRule]) -> DataFrame:
    """Count of rows breaking each rule, in one scan, as ``(rule, violations)``."""
    one = df.agg(*[F.count_if(r.broken()).alias(f"__v{i}") for i, r in enumerate(rules)])
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r.name).alias("rule"), F.col(f"__v{i}").cast("long").alias("violations"))
                    for i, r in enumerate(rules)
                ]
            )
        )
    )


def rule_breaking_rows(df: DataFrame, rules: Sequence[DateRule], keep: Sequence[str]) -> DataFrame:
    """One row per (row, rule broken) with the rule's name and the ``keep`` columns."""
    broken = F.filter(
        F.array(*[F.struct(F.lit(r.name).alias("rule"), r.broken().alias("hit")) for r in rules]),
        lambda s: s["hit"],
    )
    return df.select(*keep, F.explode(broken).alias("__r")).select(*keep[:1], F.col("__r.rule").alias("rule"), *keep[1:])


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value that occurs more than once, with its count; the test passes when empty."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null; the test passes when empty."""
    return df.where(F.col(column).isNull())


def check_values(df: DataFrame, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each column with a list of allowed texts, the rows on it, off it and null, and the distinct texts off it.

    Rows are counted per text first, so a common text is one row by the time they are judged.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in allowed])
    counts = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    sums, rows = [], []
    for i, (column, values) in enumerate(allowed.items()):
        own = F.col("column_name") == column
        inside = F.col("value").isin(list(values))
        sums += [F.sum(F.when(own & inside, F.col("n"))).alias(f"in{i}"), F.sum(F.when(own & ~inside, F.col("n"))).alias(f"out{i}"),
                 F.sum(F.when(own & F.col("value").isNull(), F.col("n"))).alias(f"null{i}"), F.count_if(own & ~inside).alias(f"texts{i}")]
        found = {"allowed": f"in{i}", "violations": f"out{i}", "nulls": f"null{i}", "violating_values": f"texts{i}"}
        rows.append(F.struct(F.lit(column).alias("column_name"), *[F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in found.items()]))
    return counts.agg(*sums).select(F.inline(F.array(*rows)))
