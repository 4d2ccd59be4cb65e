import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import rows_of
from vitalake.plans import queries as q
from vitalake.plans.storage import claims_csv_roundtrip, consultations_csv_roundtrip, seed_bronze_tables
from vitalake.sources.tables import read_table


def test_claims_csv_roundtrip_is_exact(spark, sf01):
    claims = read_table(spark, sf01, "claims")
    path = tempfile.mkdtemp(prefix="claims-csv-")
    assert rows_of(claims_csv_roundtrip(claims, path)) == rows_of(claims)
    assert rows_of(claims_csv_roundtrip(claims, path)) == rows_of(claims)


def test_csv_keeps_blanks_empty_and_null(spark):
    # Made-up cells: blanks, separators, quotes, line breaks and the empty string.
    rows = [("A-1", "  padded  ", "", None, 'he said "x", ok', "line\r\nbreak")]
    cols = ["SINIESTRO", "STATE", "CIE10", "DIAGNOSIS", "FECHA_OCURRIDO", "FECHA_PAGO"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    from vitalake.sources.csv import read_csv, text_schema, write_csv

    path = tempfile.mkdtemp(prefix="csv-")
    write_csv(df, path)
    back = read_csv(spark, path, schema=text_schema(cols), multiline=True)
    assert rows_of(back) == rows_of(df)


def test_consultations_csv_roundtrip_is_exact(spark, sf01):
    cons = read_table(spark, sf01, "consultations")
    path = tempfile.mkdtemp(prefix="cons-csv-")
    assert rows_of(consultations_csv_roundtrip(cons, path)) == rows_of(cons)


def test_large_export_is_read_by_several_tasks(spark, tmp_path):
    # Made-up notes that span lines, all written by one task.
    note = F.format_string('{"patientGoal": "walk; %d"\n}', "id")
    cons = spark.range(0, 120_000, 1, 1).select("id", F.col("id").alias("certificate_number"), F.lit("2024-01-01").alias("fecha_consulta"),
                                                F.lit(None).cast("string").alias("specialty"), note.alias("closure"))
    back = consultations_csv_roundtrip(cons, str(tmp_path / "export"))
    assert max(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) <= 50_000
    assert rows_of(back) == rows_of(cons)


def test_seeds_replace_on_rerun(spark, sf01):
    tables = {n: read_table(spark, sf01, n) for n in ("certificates", "claims", "pathologies", "policy_terms", "consultations")}
    loc = tempfile.mkdtemp(prefix="bronze-")
    first = {r["table_name"]: (r["rows"], r["tags"]) for r in seed_bronze_tables(tables, location=os.path.join(loc, "bronze.db")).collect()}
    second = {r["table_name"]: (r["rows"], r["tags"]) for r in seed_bronze_tables(tables, location=os.path.join(loc, "bronze.db")).collect()}
    assert first == second
    assert set(first) == {"bronze.certificates", "bronze.claims", "bronze.pathologies", "bronze.policy_terms"}
    assert first["bronze.pathologies"][1] == "raw,pathologies"
    assert first["bronze.claims"][0] == tables["claims"].count()
    assert rows_of(spark.table("bronze.certificates")) == rows_of(tables["certificates"])


def test_flat_table_twice_keeps_one_copy(spark, sf01):
    a = q.flat_consultations_table(spark, sf01).count()
    b = q.flat_consultations_table(spark, sf01).count()
    assert a == b == read_table(spark, sf01, "consultations").count()


def test_refresh_stores_what_single_jobs_return(spark, data_root):
    lake = os.path.join(data_root, "odd")
    first = {r["dataset"]: r["rows"] for r in q.refresh_lake(spark, lake).collect()}
    assert first == {r["dataset"]: r["rows"] for r in q.refresh_lake(spark, lake).collect()}
    single = {f"bronze.{n}": read_table(spark, lake, n) for n in ("certificates", "claims", "pathologies", "policy_terms")}
    for job in (q.consultation_diagnoses, q.clean_claims, q.icd_catalog, q.icd_pathology_crosswalk):
        single[job.__name__] = job(spark, lake)
    single["consultations_flat"] = q.flatten_consultations(spark, lake)
    assert first == {name: df.count() for name, df in single.items()}


def test_preprocess_rerun_is_stable(spark, sf01):
    a = {r["dataset"]: r["rows"] for r in q.preprocess_consultations(spark, sf01).collect()}
    b = {r["dataset"]: r["rows"] for r in q.preprocess_consultations(spark, sf01).collect()}
    assert a == b
