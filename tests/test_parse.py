from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitalake.functions.parse import parse_dayfirst_date, parse_integer, parse_iso_date, parse_locale_number


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_locale_numbers(spark):
    got = one_col(spark, [" 12.300 ", "-405 ", "1.234,5", None, " 43.452 ", "80176,71", "0,005"],
                  lambda c: parse_locale_number(c, on_error="null"))
    assert got == [Decimal("12300.00"), Decimal("-405.00"), Decimal("1234.50"), None, Decimal("43452.00"),
                   Decimal("80176.71"), Decimal("0.01")]


def test_locale_number_errors(spark):
    assert one_col(spark, ["x", "N/D", "1-2", "+5"], lambda c: parse_locale_number(c, on_error="null")) == [None] * 4
    df = spark.createDataFrame([("x",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_locale_number(F.col("s"), on_error="raise")).collect()


def test_dayfirst_dates(spark):
    # Made-up dates, some deliberately invalid.
    got = one_col(spark, ["1/2/2024", "01/02/2024", "31/02/2024", "45491", "2024-07-18", None, "1/2/24"],
                  lambda c: parse_dayfirst_date(c, sentinels=["45491"], on_error="null"))
    assert got == [date(2024, 2, 1), date(2024, 2, 1), None, None, None, None, None]


def test_dayfirst_date_raises_but_not_on_sentinel(spark):
    ok = spark.createDataFrame([("45491",)], "s string")
    assert ok.select(parse_dayfirst_date(F.col("s"), sentinels=["45491"])).collect()[0][0] is None
    bad = spark.createDataFrame([("31/02/2024",)], "s string")
    with pytest.raises(Exception):
        bad.select(parse_dayfirst_date(F.col("s"))).collect()


def test_iso_dates(spark):
    # Deliberately broken dates, made up for the test.
    got = one_col(spark, ["1968-13-01", "0000-00-00", "12/05/1970", "1979-10-01", None],
                  lambda c: parse_iso_date(c, on_error="null"))
    assert got == [None, None, None, date(1979, 10, 1), None]


def test_integers(spark):
    got = one_col(spark, [" 1002469136", "-1", "12a", None, ""], lambda c: parse_integer(c, on_error="null"))
    assert got == [1002469136, -1, None, None, None]
