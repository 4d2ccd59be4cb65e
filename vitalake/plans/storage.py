"""Jobs that write: lake zones, CSV exports, catalog tables, seeds and the warehouse.

Zone datasets are Parquet folders written in overwrite mode, so rerunning a
job (also after it stopped midway) replaces its output instead of adding to
it. Each job returns what it wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators.checks import check_not_null, check_unique
from vitalake.operators.relational import filter_equals, union_all
from vitalake.plans.claims import as_text, claim_parse_failures, clean_claims
from vitalake.plans.consultations import (
    CONSULTATION_SCHEMA,
    diagnosis_rows,
    failure_rows,
    flat_rows,
    flatten_consultations,
    raw_consultations,
    read_closures,
)
from vitalake.plans.crosswalk import catalog_size_report, icd_catalog, icd_pathology_crosswalk
from vitalake.session import discard, store
from vitalake.sources.catalog import Seed, ensure_database, load_seeds, materialize, read_named
from vitalake.sources.csv import read_csv, text_schema, write_csv
from vitalake.sources.jdbc import read_jdbc, write_jdbc
from vitalake.sources.tables import CLAIM_COLUMNS


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a Parquet folder, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_consultations(consultations: DataFrame, zone_dir: str, bridge: bool = True) -> dict[str, DataFrame]:
    """Flat consultations, then the quarantine of bad closures, then the diagnosis ``bridge``, each to its folder.

    Closure notes are parsed once; all datasets are written from what that gave.
    """
    read = store(read_closures(consultations), "closures")
    parts = {"consultations_flat": flat_rows(read), "consultations_quarantine": failure_rows(read)}
    if bridge:
        parts["consultation_diagnoses"] = diagnosis_rows(read)
    written = {name: write_dataset(part, f"{zone_dir}/{name}") for name, part in parts.items()}
    discard(read)
    return written


def preprocess_consultations(consultations: DataFrame, zone_dir: str) -> DataFrame:
    """Write the consultation datasets and report the rows of the flat table and of the bridge."""
    written = write_consultations(consultations, zone_dir)
    counts = [written[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows") for name in ("consultations_flat", "consultation_diagnoses")]
    return union_all(*counts)


def write_clean_claims(claims: DataFrame, zone_dir: str) -> DataFrame:
    """Cleaned claims to ``<zone>/claims_clean`` and failing values to ``<zone>/claims_quarantine``."""
    text = as_text(claims)
    write_dataset(claim_parse_failures(text), f"{zone_dir}/claims_quarantine")
    return write_dataset(clean_claims(text), f"{zone_dir}/claims_clean")


def write_icd_catalog(raw_icd: DataFrame, pathologies: DataFrame, zone_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ICD catalog to ``<zone>/cat_cie_10`` and its size report beside it; returns both."""
    catalog = write_dataset(icd_catalog(raw_icd.select("CATALOG_KEY", "NOMBRE")), f"{zone_dir}/cat_cie_10")
    return catalog, write_dataset(catalog_size_report(catalog, pathologies), f"{zone_dir}/cat_cie_10_report")


def write_crosswalk(claims: DataFrame, pathologies: DataFrame, zone_dir: str, method: str = "indel") -> DataFrame:
    name = "cie10_to_pathology_mapping" if method == "indel" else f"cie10_to_pathology_mapping_{method}"
    return write_dataset(icd_pathology_crosswalk(claims, pathologies, method=method), f"{zone_dir}/{name}")


def claims_csv_roundtrip(claims: DataFrame, path: str) -> DataFrame:
    """Export the raw claims as comma CSV with CRLF lines and read them back as text by header."""
    write_csv(as_text(claims), path, sep=",", line_sep="\r\n")
    return read_csv(claims.sparkSession, path, schema=text_schema(CLAIM_COLUMNS), sep=",", multiline=True)


def consultations_csv_roundtrip(consultations: DataFrame, path: str) -> DataFrame:
    """Export raw consultations as semicolon CSV with JSON cells and read them back intact."""
    write_csv(raw_consultations(consultations), path, sep=";", line_sep="\n")
    return read_csv(consultations.sparkSession, path, schema=CONSULTATION_SCHEMA, sep=";", multiline=True)


def read_catalog_columns(spark: SparkSession, path: str) -> DataFrame:
    """Only ``CATALOG_KEY`` and ``NOMBRE`` of a delivered ICD catalog CSV, chosen by header name."""
    return read_csv(spark, path, columns=["CATALOG_KEY", "NOMBRE"], sep=",", multiline=True)


def flat_consultations_table(
    consultations: DataFrame, name: str = "preprocessed.consultations_flat", location: str | None = None
) -> DataFrame:
    """Store the flat consultations as a catalog table, replacing it, and read it back by name."""
    spark = consultations.sparkSession
    database, _, table = name.rpartition(".")
    if database:
        ensure_database(spark, database, f"{location}/{database}.db" if location else None)
    path = f"{location}/{database or 'default'}.db/{table}" if location else None
    materialize(flatten_consultations(consultations), name, path=path)
    return read_named(spark, name)


# Seeds of the bronze database: table, tags (in order) and whether the seed loads.
BRONZE_SEEDS = (
    ("certificates", ("bronze", "certificates"), True),
    ("claims", ("bronze", "claims"), True),
    ("pathologies", ("raw", "pathologies"), True),
    ("policy_terms", ("bronze", "certificates"), True),
    ("consultations", ("bronze", "consultations"), False),
)


def seed_bronze_tables(tables: Mapping[str, DataFrame], location: str | None = None, database: str = "bronze") -> DataFrame:
    """Load the enabled raw seeds into ``bronze`` with their tags; report rows and tags per table."""
    spark = next(iter(tables.values())).sparkSession
    seeds = [Seed(name, tables[name], tags, enabled) for name, tags, enabled in BRONZE_SEEDS if name in tables]
    return load_seeds(spark, seeds, database=database, location=location)


def claims_model_tests(claims: DataFrame, location: str | None = None, database: str = "models") -> DataFrame:
    """Store the cleaned claims and, built from them, the accident claims; test the keys of both.

    Returns a row for each model and test: the model's ``rows``, the ``failures`` (repeated
    values, or rows with null) and whether it ``passed``.
    """
    spark = claims.sparkSession
    ensure_database(spark, database, f"{location}/{database}.db" if location else None)

    def save(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{database}.{name}", path=f"{location}/{database}.db/{name}" if location else None)

    clean = save(clean_claims(claims), "clean_claims")
    models = {"clean_claims": clean, "accident_claims": save(filter_equals(clean, "CAUSA", "ACCIDENTE"), "accident_claims")}
    results = []
    for model, df in models.items():
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        tests = (("SINIESTRO", "unique", check_unique), ("SINIESTRO", "not_null", check_not_null), ("NumCertificado", "not_null", check_not_null))
        for column, test, check in tests:
            failures = check(df, column).agg(F.count(F.lit(1)).alias("failures"))
            results.append(rows.join(failures).select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                                                      "rows", "failures", (F.col("failures") == 0).alias("passed")))
    return union_all(*results)


def refresh_lake(tables: Mapping[str, DataFrame], lake: str) -> DataFrame:
    """Rebuild everything that is stored from the raw ``tables`` and report the rows of each dataset.

    Bronze tables go to the warehouse folder of ``lake``, the others to its preprocessed
    zone, each with its quarantine. All replace earlier output, so a run after one that
    stopped midway leaves the same lake.
    """
    zone = f"{lake}/preprocessed"
    seeds = seed_bronze_tables(tables, location=f"{lake}/warehouse/bronze.db").select(F.col("table_name").alias("dataset"), "rows")
    consultations = write_consultations(tables["consultations"], zone)
    written = {
        "consultations_flat": consultations["consultations_flat"],
        "consultation_diagnoses": consultations["consultation_diagnoses"],
        "clean_claims": write_clean_claims(tables["claims"], zone),
        "icd_catalog": write_icd_catalog(tables["icd_catalog"], tables["pathologies"], zone)[0],
        "icd_pathology_crosswalk": write_crosswalk(tables["claims"], tables["pathologies"], zone),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows") for name, df in written.items()]
    return union_all(seeds, *counts)


def warehouse_roundtrip(
    clean: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Write cleaned claims to a warehouse table, replacing its content, and read it back in parallel.

    The read is split on a synthetic row number column written with the
    rows; it is dropped again after the read.
    """
    numbered = clean.withColumn("__row", F.monotonically_increasing_id())
    bounds = numbered.agg(F.min("__row").alias("lo"), F.max("__row").alias("hi")).first()
    write_jdbc(numbered, url, table, properties=properties)
    back = read_jdbc(
        clean.sparkSession,
        url,
        table,
        properties=properties,
        partition_column="__row",
        lower_bound=int(bounds["lo"] or 0),
        upper_bound=int(bounds["hi"] or 0) + 1,
        num_partitions=num_partitions,
    )
    return back.drop("__row").select(*[F.col(f.name).cast(f.dataType) for f in clean.schema.fields])
