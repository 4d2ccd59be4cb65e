"""The raw insurance tables as they land in the lake, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "certificates",
    "policy_terms",
    "consultations",
    "claims",
    "pathologies",
    "icd_catalog",
)

# Key column of each raw table.
TABLE_KEYS = {
    "certificates": "id",
    "policy_terms": "id",
    "consultations": "id",
    "claims": "SINIESTRO",
    "pathologies": "id",
    "icd_catalog": "CATALOG_KEY",
}

CLAIM_COLUMNS = (
    "SINIESTRO", "STATE", "CIE10", "DIAGNOSIS", "FECHA_OCURRIDO", "FECHA_PAGO",
    "FECHA_PRIMERGASTO", "OCURRIDO", "PAGOS", "COASEGURO", "IVAREC", "DEDUCIBLE",
    "CAUSA", "CVE_MES", "MES_CONT", "TIPO_PAGO", "CLASF_PROV", "NumCertificado",
)


# Columns of each raw table, in stored order.
RAW_COLUMNS = {
    "certificates": ("id", "nombre", "email", "edad", "ciudad", "fecha_nacimiento", "numero_certificado", "sexo"),
    "policy_terms": ("id", "certificate_number", "fecha_inicio_vigencia", "fecha_fin_periodo"),
    "consultations": ("id", "certificate_number", "fecha_consulta", "specialty", "closure"),
    "claims": CLAIM_COLUMNS,
    "pathologies": ("id", "code", "name"),
    "icd_catalog": ("CATALOG_KEY", "NOMBRE", "CAPITULO", "LSEX", "LINF", "LSUP"),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
