"""Whole-lake reports: shapes, nulls, distinct counts, date ranges and date rules per raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.parse import parse_iso_date
from vitalake.operators.checks import DateRule, check_values, date_order_violations
from vitalake.operators.profile import (
    approx_distinct_counts,
    column_ranges,
    distinct_counts,
    null_counts,
    table_shape,
)
from vitalake.operators.relational import union_all
from vitalake.plans.claims import DATE_COLUMNS as CLAIM_DATES
from vitalake.plans.claims import claims_rule_counts, clean_claims

TERM_RULES = (DateRule("end_before_start", "fecha_fin_periodo", "fecha_inicio_vigencia"),)

# ISO date columns of the raw tables, in report order.
ISO_DATE_COLUMNS = {
    "certificates": ("fecha_nacimiento",),
    "policy_terms": ("fecha_inicio_vigencia", "fecha_fin_periodo"),
    "consultations": ("fecha_consulta",),
}

# Values that the coded columns of the raw tables may hold.
ALLOWED_VALUES = {
    "certificates": {"sexo": ("M", "F")},
    "claims": {"CAUSA": ("ENFERMEDAD", "ACCIDENTE"), "TIPO_PAGO": ("PAGO DIRECTO", "REEMBOLSO")},
}


def parse_iso_columns(df: DataFrame, columns) -> DataFrame:
    return df.withColumns({c: parse_iso_date(c, on_error="null") for c in columns})


def parsed_terms(terms: DataFrame) -> DataFrame:
    return parse_iso_columns(terms, ISO_DATE_COLUMNS["policy_terms"])


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        *[
            table_shape(df).select(F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.col("columns").cast("int"))
            for name, df in tables.items()
        ]
    )


def null_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        *[null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "nulls") for name, df in tables.items()]
    )


def distinct_report(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        *[
            distinct_counts(df).select(F.lit(name).alias("table_name"), "column_name", "distinct_values")
            for name, df in tables.items()
        ]
    )


def approx_distinct_report(tables: dict[str, DataFrame], rsd: float = 0.04) -> DataFrame:
    return union_all(
        *[
            approx_distinct_counts(df, rsd=rsd).select(F.lit(name).alias("table_name"), "column_name", "distinct_estimate")
            for name, df in tables.items()
        ]
    )


def date_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Earliest and latest parsed value and parsed nulls of every date column."""
    parts = []
    for name, cols in ISO_DATE_COLUMNS.items():
        parsed = parse_iso_columns(tables[name].select(*cols), cols)
        parts.append(column_ranges(parsed, cols).select(F.lit(name).alias("table_name"), "*"))
    clean = clean_claims(tables["claims"]).select(*CLAIM_DATES)
    parts.append(column_ranges(clean, CLAIM_DATES).select(F.lit("claims").alias("table_name"), "*"))
    return union_all(*parts).select(
        "table_name", "column_name", "min_value", "max_value", F.col("nulls").alias("parsed_nulls")
    )


def date_rule_report(terms: DataFrame, claims: DataFrame) -> DataFrame:
    t = date_order_violations(parsed_terms(terms), TERM_RULES).select(F.lit("policy_terms").alias("table_name"), "*")
    c = claims_rule_counts(clean_claims(claims)).select(F.lit("claims").alias("table_name"), "*")
    return union_all(t, c)


def terms_end_before_start(terms: DataFrame) -> DataFrame:
    """Terms whose end is strictly before their start, dates parsed."""
    parsed = parsed_terms(terms)
    return parsed.where(TERM_RULES[0].broken()).select(
        "id", "certificate_number", "fecha_inicio_vigencia", "fecha_fin_periodo"
    )


def profile_value_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each coded column whose value is allowed, is not, or is null; texts are compared exactly."""
    return union_all(*[check_values(tables[name], allowed).select(F.lit(name).alias("table_name"), "*") for name, allowed in ALLOWED_VALUES.items()])
