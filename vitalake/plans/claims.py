"""Claims: typed cleaning of the text export, its quarantine, summaries and date rules.

The export holds every column as text: Spanish-format amounts (dot for
thousands, comma for decimals, padded with blanks), day-first dates, an
accounting month key ``yyyyMM`` and certificate numbers that may be padded.
All cleaning is one projection; nothing here shuffles except the summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.parse import (
    parse_dayfirst_date,
    parse_failed,
    parse_integer,
    parse_locale_number,
)
from vitalake.operators.checks import DateRule, date_order_violations, rule_breaking_rows
from vitalake.operators.profile import approx_quantiles, describe
from vitalake.sources.tables import CLAIM_COLUMNS

AMOUNT_COLUMNS = ("OCURRIDO", "PAGOS", "COASEGURO", "IVAREC", "DEDUCIBLE")
DATE_COLUMNS = ("FECHA_OCURRIDO", "FECHA_PAGO", "FECHA_PRIMERGASTO", "MES_CONT")
# Spreadsheet serial number found in place of a payment date; it stands for a lost date.
PAYMENT_DATE_SENTINELS = ("45491",)
INTEGER_COLUMNS = {"CVE_MES": "int", "NumCertificado": "bigint"}

CLAIM_DATE_RULES = (
    DateRule("first_expense_before_occurrence", "FECHA_PRIMERGASTO", "FECHA_OCURRIDO"),
    DateRule("payment_before_occurrence", "FECHA_PAGO", "FECHA_OCURRIDO"),
    DateRule("payment_before_first_expense", "FECHA_PAGO", "FECHA_PRIMERGASTO"),
)


def _sentinels(column: str) -> tuple[str, ...]:
    return PAYMENT_DATE_SENTINELS if column == "FECHA_PAGO" else ()


def parsed_claim_column(column: str, on_error: str = "null") -> Column:
    """The typed value of one claims column under its parsing rule."""
    raw = F.col(column)
    if column in AMOUNT_COLUMNS:
        return parse_locale_number(raw, on_error=on_error)
    if column in DATE_COLUMNS:
        return parse_dayfirst_date(raw, sentinels=_sentinels(column), on_error=on_error)
    if column in INTEGER_COLUMNS:
        return parse_integer(raw, INTEGER_COLUMNS[column], on_error=on_error)
    return raw


def as_text(claims: DataFrame) -> DataFrame:
    """The claims export with every column as text, in export order."""
    return claims.select(*[F.col(c).cast("string").alias(c) for c in CLAIM_COLUMNS])


def clean_claims(claims: DataFrame, on_error: str = "null") -> DataFrame:
    """Typed claims: decimals for amounts, dates, integer month key and certificate number.

    Same rows (repeats kept) and column order as the export. Text that breaks
    its column's rule becomes null; ``on_error='raise'`` fails instead.
    """
    text = as_text(claims)
    return text.select(*[parsed_claim_column(c, on_error).alias(c) for c in CLAIM_COLUMNS])


def claim_parse_failures(claims: DataFrame) -> DataFrame:
    """One row per (claim row, column) whose non-null text breaks the column's rule.

    The payment-date sentinel is not a failure. Columns ``SINIESTRO``,
    ``column_name`` and ``raw_value`` (the text unchanged).
    """
    text = as_text(claims)
    checked = [c for c in CLAIM_COLUMNS if c in AMOUNT_COLUMNS or c in DATE_COLUMNS or c in INTEGER_COLUMNS]
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                parse_failed(c, parsed_claim_column(c), _sentinels(c)).alias("failed"),
            )
            for c in checked
        ]
    )
    return text.select(
        "SINIESTRO", F.explode(F.filter(cells, lambda s: s["failed"])).alias("__f")
    ).select("SINIESTRO", "__f.column_name", "__f.raw_value")


def claim_amount_summary(clean: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max and exact total per amount."""
    d = describe(clean, AMOUNT_COLUMNS, with_total=True)
    return d.select(
        "column_name",
        F.col("n").cast("long"),
        F.col("mean").cast("double"),
        F.col("std").cast("double"),
        F.col("min").cast("decimal(18,2)"),
        F.col("q25").cast("double"),
        F.col("q50").cast("double"),
        F.col("q75").cast("double"),
        F.col("max").cast("decimal(18,2)"),
        F.col("total").cast("decimal(28,2)"),
    )


def approx_amount_quartiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the amounts, each within ``n / accuracy`` ranks."""
    q = approx_quantiles(clean, AMOUNT_COLUMNS, [0.25, 0.5, 0.75], accuracy)
    return q.select(
        "column_name",
        "n",
        F.col("quantiles")[0].cast("decimal(18,2)").alias("q25"),
        F.col("quantiles")[1].cast("decimal(18,2)").alias("q50"),
        F.col("quantiles")[2].cast("decimal(18,2)").alias("q75"),
    )


def month_end_agrees(month_key: Column, month_end: Column) -> Column:
    """True when ``month_end`` is the last day of month ``yyyyMM``; null when either is null."""
    year = F.floor(month_key / 100)
    month = F.pmod(month_key, F.lit(100))
    same_month = (F.year(month_end) == year) & (F.month(month_end) == month)
    return F.when(month_key.isNull() | month_end.isNull(), F.lit(None).cast("boolean")).otherwise(
        same_month & (F.last_day(month_end) == month_end)
    )


def accounting_month_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (CVE_MES, MES_CONT) pairs with their claim rows and whether they agree."""
    return (
        clean.groupBy("CVE_MES", "MES_CONT")
        .agg(F.count(F.lit(1)).alias("claims"))
        .select(
            "CVE_MES",
            "MES_CONT",
            F.col("claims").cast("long"),
            month_end_agrees(F.col("CVE_MES"), F.col("MES_CONT")).alias("agrees"),
        )
    )


def claims_date_violations(clean: DataFrame) -> DataFrame:
    """One row per (claim row, date rule broken) with the three dates."""
    return rule_breaking_rows(
        clean, CLAIM_DATE_RULES, ["SINIESTRO", "FECHA_OCURRIDO", "FECHA_PRIMERGASTO", "FECHA_PAGO"]
    )


def claims_rule_counts(clean: DataFrame) -> DataFrame:
    return date_order_violations(clean, CLAIM_DATE_RULES)


def claim_code_name_pairs(claims: DataFrame) -> DataFrame:
    """Distinct (CIE10, DIAGNOSIS) pairs as given, their claim rows and the names sharing the code.

    Pairs are aggregated first (map-side), so a code holding many claims is
    one small group by the time names per code are counted.
    """
    pairs = claims.groupBy("CIE10", "DIAGNOSIS").agg(F.count(F.lit(1)).alias("claims"))
    per_code = Window.partitionBy("CIE10")
    return pairs.select(
        F.col("CIE10").alias("cie_code"),
        F.col("DIAGNOSIS").alias("cie_diagnosis"),
        F.col("claims").cast("long"),
        F.count(F.lit(1)).over(per_code).cast("long").alias("names_for_code"),
    )


def claims_development(claims: DataFrame) -> DataFrame:
    """Amounts paid by month of occurrence and months until they were booked, single and cumulative.

    Movements repeated whole pay once. Those without a valid day of occurrence or
    accounting month are left out. ``lag`` is negative for what was booked earlier.
    """
    text = as_text(claims).distinct()
    booked = F.trim("CVE_MES")
    booked = F.when(booked.rlike("^[0-9]{6}$"), F.try_to_date(F.concat(booked, F.lit("01")), "yyyyMMdd"))
    months = lambda day: F.year(day) * 12 + F.month(day)
    rows = text.select("SINIESTRO", parsed_claim_column("FECHA_OCURRIDO").alias("day"), booked.alias("booked"), parsed_claim_column("PAGOS").alias("paid"))
    cells = rows.dropna(subset=["day", "booked"]).groupBy(
        (F.year("day") * 100 + F.month("day")).cast("int").alias("occurrence_month"), (months("booked") - months("day")).cast("int").alias("lag")
    ).agg(F.count_distinct("SINIESTRO").alias("claims"), F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("paid"))
    upto = F.sum("paid").over(Window.partitionBy("occurrence_month").orderBy("lag"))
    return cells.withColumn("cumulative_paid", upto.cast("decimal(28,2)"))
