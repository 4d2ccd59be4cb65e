import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from vitalake.operators.checks import (
    orphan_rows,
    referential_integrity,
    unreferenced_rows,
)
from vitalake.operators.relational import drop_columns, exclude_values, inner_join_null_safe


def ids(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} bigint")


def test_orphans_null_equals_null(spark):
    child, parent = ids(spark, [1, None]), ids(spark, [2, None], "p")
    assert rows_of(orphan_rows(child, "k", parent, "p")) == [(1,)]
    child = ids(spark, [1, 1, None])
    assert len(orphan_rows(child, "k", ids(spark, [2], "p"), "p").collect()) == 3


def test_unreferenced_and_counts(spark):
    parent = ids(spark, [1, 2, 2, 3], "p")
    child = ids(spark, [1, 1, 5, None])
    assert rows_of(unreferenced_rows(parent, "p", child, "k")) == [(2,), (2,), (3,)]
    r = referential_integrity(child, "k", parent, "p").collect()[0]
    assert (r["orphans"], r["unreferenced"]) == (2, 3)


def test_null_safe_inner_join(spark):
    left = spark.createDataFrame([(None, "a"), (1, "b")], "k bigint, x string")
    right = spark.createDataFrame([(None, "c"), (1, "d"), (1, "e")], "k bigint, y string")
    assert rows_of(inner_join_null_safe(left, right, "k", "k")) == sorted(
        [(None, "a", "c"), (1, "b", "d"), (1, "b", "e")], key=repr
    )


def test_drop_unknown_column_fails(spark):
    with pytest.raises(ValueError):
        drop_columns(ids(spark, [1]), ["nope"])


def test_exclude_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    assert rows_of(exclude_values(df, "v", ["a"])) == sorted([("b",), (None,)], key=repr)
