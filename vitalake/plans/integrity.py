"""Referential integrity and data tests across the insurance tables.

Relationships (child column to parent column):

- ``policy_terms.certificate_number`` to ``certificates.id``
- ``consultations.certificate_number`` to ``certificates.id``
- ``consultation_diagnoses.consultation_id`` to ``consultations.id``
- ``consultation_diagnoses.diagnosis`` to ``pathologies.id``
- ``claims.NumCertificado`` (trimmed integer text) to ``certificates.numero_certificado``

Null keys match only null keys. Listings keep repeated rows; counts count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.parse import parse_integer
from vitalake.operators.checks import (
    check_not_null,
    check_unique,
    orphan_rows,
    referential_integrity,
    unreferenced_rows,
)
from vitalake.operators.profile import key_uniqueness
from vitalake.operators.relational import union_all
from vitalake.session import store
from vitalake.sources.tables import CLAIM_COLUMNS, TABLE_KEYS


def claim_number(claims: DataFrame) -> DataFrame:
    """Claims with ``__num``: ``NumCertificado`` trimmed and read as an integer, else null."""
    return claims.withColumn("__num", parse_integer("NumCertificado", "bigint", on_error="null"))


def orphan_terms(terms: DataFrame, certificates: DataFrame) -> DataFrame:
    return orphan_rows(terms, "certificate_number", certificates, "id")


def orphan_consultations(consultations: DataFrame, certificates: DataFrame) -> DataFrame:
    return orphan_rows(consultations, "certificate_number", certificates, "id")


def orphan_claims(claims: DataFrame, certificates: DataFrame) -> DataFrame:
    numbered = claim_number(claims)
    return orphan_rows(numbered, "__num", certificates, "numero_certificado").select(*CLAIM_COLUMNS)


def orphan_diagnoses(bridge: DataFrame, pathologies: DataFrame) -> DataFrame:
    return orphan_rows(bridge, "diagnosis", pathologies, "id").select("consultation_id", "diagnosis")


def certificates_without_terms(certificates: DataFrame, terms: DataFrame) -> DataFrame:
    return unreferenced_rows(certificates, "id", terms, "certificate_number")


def certificates_without_consultations(certificates: DataFrame, consultations: DataFrame) -> DataFrame:
    return unreferenced_rows(certificates, "id", consultations, "certificate_number")


def certificates_without_claims(certificates: DataFrame, claims: DataFrame) -> DataFrame:
    return unreferenced_rows(certificates, "numero_certificado", claim_number(claims), "__num")


def claims_certificate_integrity(claims: DataFrame, certificates: DataFrame) -> DataFrame:
    """One row: claims pointing at no certificate, certificates no claim points at."""
    r = referential_integrity(claim_number(claims), "__num", certificates, "numero_certificado")
    return r.select(
        F.col("orphans").alias("claims_without_certificate"),
        F.col("unreferenced").alias("certificates_without_claim"),
    )


def integrity_report(
    terms: DataFrame,
    consultations: DataFrame,
    bridge: DataFrame,
    claims: DataFrame,
    certificates: DataFrame,
    pathologies: DataFrame,
) -> DataFrame:
    """Orphans and unreferenced parents for every relationship, one row each.

    The bridge serves two relationships, so it is stored once rather
    than exploded from the JSON notes twice.
    """
    bridge = store(bridge, "bridge")
    relations = [
        ("policy_terms", "certificate_number", terms, "certificate_number", "certificates", "id", certificates, "id"),
        ("consultations", "certificate_number", consultations, "certificate_number", "certificates", "id", certificates, "id"),
        ("consultation_diagnoses", "consultation_id", bridge, "consultation_id", "consultations", "id", consultations, "id"),
        ("consultation_diagnoses", "diagnosis", bridge, "diagnosis", "pathologies", "id", pathologies, "id"),
        ("claims", "NumCertificado", claim_number(claims), "__num", "certificates", "numero_certificado", certificates, "numero_certificado"),
    ]
    parts = [
        referential_integrity(child, fk, parent, pk).select(
            F.lit(ct).alias("child_table"),
            F.lit(cc).alias("child_column"),
            F.lit(pt).alias("parent_table"),
            F.lit(pc).alias("parent_column"),
            "orphans",
            "unreferenced",
        )
        for ct, cc, child, fk, pt, pc, parent, pk in relations
    ]
    return union_all(*parts)


def null_reference_rows(terms: DataFrame, consultations: DataFrame, claims: DataFrame) -> DataFrame:
    """Rows whose reference to an insured person is null (raw text for claims)."""
    parts = [
        check_not_null(terms, "certificate_number").select(
            F.lit("policy_terms").alias("table_name"),
            F.lit("certificate_number").alias("column_name"),
            F.col("id").cast("string").alias("row_key"),
        ),
        check_not_null(consultations, "certificate_number").select(
            F.lit("consultations").alias("table_name"),
            F.lit("certificate_number").alias("column_name"),
            F.col("id").cast("string").alias("row_key"),
        ),
        check_not_null(claims, "NumCertificado").select(
            F.lit("claims").alias("table_name"),
            F.lit("NumCertificado").alias("column_name"),
            F.col("SINIESTRO").cast("string").alias("row_key"),
        ),
    ]
    return union_all(*parts)


def duplicate_keys_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every key value occurring more than once, per table, with its count."""
    parts = []
    for name, df in tables.items():
        key = TABLE_KEYS[name]
        parts.append(
            check_unique(df.select(key), key).select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col(key).cast("string").alias("key_value"),
                F.col("occurrences").cast("long"),
            )
        )
    return union_all(*parts)


def key_uniqueness_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        key_uniqueness(df, TABLE_KEYS[name]).select(
            F.lit(name).alias("table_name"), F.lit(TABLE_KEYS[name]).alias("column_name"), "rows", "distinct_keys", "is_unique"
        )
        for name, df in tables.items()
    ]
    return union_all(*parts)


def certificate_number_repeats(certificates: DataFrame) -> DataFrame:
    """Certificate numbers carried by two or more rows, with rows and distinct persons."""
    return (
        certificates.where(F.col("numero_certificado").isNotNull())
        .groupBy("numero_certificado")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("persons"))
        .where(F.col("rows") >= 2)
        .select("numero_certificado", F.col("rows").cast("long"), F.col("persons").cast("long"))
    )


def pathology_code_repeats(pathologies: DataFrame) -> DataFrame:
    """Pathology codes issued to two or more entries, with their id range."""
    return (
        pathologies.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("entries"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("entries") >= 2)
        .select("code", F.col("entries").cast("long"), "min_id", "max_id")
    )


def icd_code_conflicts(icd_catalog: DataFrame) -> DataFrame:
    """ICD codes with two or more distinct names (a null name counted once) and their raw rows."""
    return (
        icd_catalog.groupBy(F.col("CATALOG_KEY").alias("cie_code"))
        .agg(
            (F.count_distinct("NOMBRE") + F.max(F.when(F.col("NOMBRE").isNull(), 1).otherwise(0))).alias("names"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("names") >= 2)
        .select("cie_code", F.col("names").cast("long"), F.col("rows").cast("long"))
    )
