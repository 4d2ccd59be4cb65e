"""Projections, filters and set operations with the semantics the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_rename(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Keep ``columns`` and rename them, by position, to ``names``."""
    if len(columns) != len(names):
        raise ValueError("columns and names differ in length")
    return df.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns, or replace same-named ones in place, in one projection."""
    return df.withColumns(dict(exprs))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; naming a column the frame lacks is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value``; null rows drop out."""
    return df.where(F.col(column) == F.lit(value))


def filter_column_order(df: DataFrame, first: str | Column, second: str | Column, require_first: bool = False) -> DataFrame:
    """Rows where ``first`` is strictly before ``second``; nulls and equal values never qualify."""
    a = F.col(first) if isinstance(first, str) else first
    b = F.col(second) if isinstance(second, str) else second
    cond = a < b
    if require_first:
        cond = a.isNotNull() & cond
    return df.where(cond)


def exclude_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Drop rows whose value is listed; null rows stay."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(values)))


def union_all(*frames: DataFrame, by_name: bool = True) -> DataFrame:
    """Concatenate frames, keeping repeated rows; columns are matched by name by default."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=False) if by_name else out.union(f)
    return out


def inner_join_null_safe(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Equi join where null keys match each other; repeated keys multiply rows.

    The result keeps the left key column and drops the right one.
    """
    r = right.withColumnRenamed(right_on, "__rkey") if right_on in left.columns or right_on == left_on else right
    rkey = "__rkey" if r is not right else right_on
    joined = left.join(r, left[left_on].eqNullSafe(r[rkey]), "inner")
    return joined.drop(rkey)
