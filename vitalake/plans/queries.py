"""Every job bound to the raw tables of one lake folder: ``fn(spark, lake_dir) -> DataFrame``.

``lake_dir`` holds one Parquet dataset per raw table. Jobs that write put
their output under the session's lake root (see ``vitalake.session``).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from vitalake import session
from vitalake.plans import claims as cl
from vitalake.plans import consultations as co
from vitalake.plans import integrity as ig
from vitalake.plans import persons as pe
from vitalake.plans import reports as rp
from vitalake.plans import sharing as sh
from vitalake.plans import storage as st
from vitalake.sources.tables import RAW_TABLES, read_table
from vitalake.streaming import balances as sb

#: Setting that holds the secret of the pseudonyms in shared copies. Spark hides the values of settings named so.
SECRET_CONF = "spark.vitalake.pseudonym.secret"


def _t(spark: SparkSession, lake: str, name: str) -> DataFrame:
    return read_table(spark, lake, name)


def _raw(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    return {name: _t(spark, lake, name) for name in RAW_TABLES}


def _bridge(spark: SparkSession, lake: str) -> DataFrame:
    return co.consultation_diagnoses(_t(spark, lake, "consultations"))


def _zone(spark: SparkSession, lake: str) -> str:
    return f"{session.lake_dir(spark, lake)}/preprocessed"


# Claims


def clean_claims(spark, lake):
    return st.write_clean_claims(_t(spark, lake, "claims"), _zone(spark, lake))


def claim_parse_failures(spark, lake):
    return cl.claim_parse_failures(_t(spark, lake, "claims"))


def claim_amount_summary(spark, lake):
    return cl.claim_amount_summary(cl.clean_claims(_t(spark, lake, "claims")))


def approx_amount_quartiles(spark, lake):
    return cl.approx_amount_quartiles(cl.clean_claims(_t(spark, lake, "claims")))


def accounting_month_pairs(spark, lake):
    return cl.accounting_month_pairs(cl.clean_claims(_t(spark, lake, "claims")))


def claims_date_violations(spark, lake):
    return cl.claims_date_violations(cl.clean_claims(_t(spark, lake, "claims")))


def claim_code_name_pairs(spark, lake):
    return cl.claim_code_name_pairs(_t(spark, lake, "claims"))


def claims_development(spark, lake):
    return cl.claims_development(_t(spark, lake, "claims"))


# Insured persons


def claims_coverage(spark, lake):
    return pe.claims_coverage(_t(spark, lake, "claims"), _t(spark, lake, "certificates"), _t(spark, lake, "policy_terms"))


def claims_diagnosed_before(spark, lake):
    return pe.claims_diagnosed_before(
        _t(spark, lake, "claims"), _t(spark, lake, "certificates"), _t(spark, lake, "consultations"), _t(spark, lake, "pathologies")
    )


def insured_person_history(spark, lake):
    return pe.insured_person_history(
        _t(spark, lake, "certificates"), _t(spark, lake, "policy_terms"), _t(spark, lake, "consultations"), _t(spark, lake, "claims")
    )


def claims_experience(spark, lake):
    return pe.claims_experience(_t(spark, lake, "claims"), _t(spark, lake, "policy_terms"))


def coverage_periods(spark, lake):
    return pe.coverage_periods(_t(spark, lake, "policy_terms"))


def consultation_follow_ups(spark, lake):
    return pe.consultation_follow_ups(_t(spark, lake, "consultations"))


def pathology_burden(spark, lake):
    return pe.pathology_burden(_t(spark, lake, "pathologies"), _t(spark, lake, "consultations"), _t(spark, lake, "claims"))


def claims_icd_check(spark, lake):
    return pe.claims_icd_check(_t(spark, lake, "claims"), _t(spark, lake, "icd_catalog"), _t(spark, lake, "certificates"))


# Consultations


def flatten_consultations(spark, lake):
    return st.write_consultations(_t(spark, lake, "consultations"), _zone(spark, lake), bridge=False)["consultations_flat"]


def consultation_diagnoses(spark, lake):
    return st.write_consultations(_t(spark, lake, "consultations"), _zone(spark, lake))["consultation_diagnoses"]


def preprocess_consultations(spark, lake):
    return st.preprocess_consultations(_t(spark, lake, "consultations"), _zone(spark, lake))


def closure_parse_failures(spark, lake):
    return co.closure_parse_failures(_t(spark, lake, "consultations"))


def consultation_diagnosis_names(spark, lake):
    return co.consultation_diagnosis_names(_bridge(spark, lake), _t(spark, lake, "pathologies"))


def pathology_diagnosis_frequency(spark, lake):
    return co.pathology_diagnosis_frequency(_bridge(spark, lake), _t(spark, lake, "pathologies"))


def specialty_counts(spark, lake):
    return co.specialty_counts(_t(spark, lake, "consultations"))


def consultations_without_diagnoses(spark, lake):
    return co.consultations_without_diagnoses(_t(spark, lake, "consultations"), _bridge(spark, lake))


# Integrity and data tests


def orphan_terms(spark, lake):
    return ig.orphan_terms(_t(spark, lake, "policy_terms"), _t(spark, lake, "certificates"))


def orphan_consultations(spark, lake):
    return ig.orphan_consultations(_t(spark, lake, "consultations"), _t(spark, lake, "certificates"))


def orphan_claims(spark, lake):
    return ig.orphan_claims(_t(spark, lake, "claims"), _t(spark, lake, "certificates"))


def orphan_diagnoses(spark, lake):
    return ig.orphan_diagnoses(_bridge(spark, lake), _t(spark, lake, "pathologies"))


def certificates_without_terms(spark, lake):
    return ig.certificates_without_terms(_t(spark, lake, "certificates"), _t(spark, lake, "policy_terms"))


def certificates_without_consultations(spark, lake):
    return ig.certificates_without_consultations(_t(spark, lake, "certificates"), _t(spark, lake, "consultations"))


def certificates_without_claims(spark, lake):
    return ig.certificates_without_claims(_t(spark, lake, "certificates"), _t(spark, lake, "claims"))


def claims_certificate_integrity(spark, lake):
    return ig.claims_certificate_integrity(_t(spark, lake, "claims"), _t(spark, lake, "certificates"))


def integrity_report(spark, lake):
    return ig.integrity_report(
        _t(spark, lake, "policy_terms"),
        _t(spark, lake, "consultations"),
        _bridge(spark, lake),
        _t(spark, lake, "claims"),
        _t(spark, lake, "certificates"),
        _t(spark, lake, "pathologies"),
    )


def null_reference_rows(spark, lake):
    return ig.null_reference_rows(
        _t(spark, lake, "policy_terms"), _t(spark, lake, "consultations"), _t(spark, lake, "claims")
    )


def duplicate_keys_report(spark, lake):
    return ig.duplicate_keys_report(_raw(spark, lake))


def key_uniqueness_report(spark, lake):
    return ig.key_uniqueness_report(_raw(spark, lake))


def certificate_number_repeats(spark, lake):
    return ig.certificate_number_repeats(_t(spark, lake, "certificates"))


def pathology_code_repeats(spark, lake):
    return ig.pathology_code_repeats(_t(spark, lake, "pathologies"))


def icd_code_conflicts(spark, lake):
    return ig.icd_code_conflicts(_t(spark, lake, "icd_catalog"))


def terms_end_before_start(spark, lake):
    return rp.terms_end_before_start(_t(spark, lake, "policy_terms"))


# Reports


def table_shapes(spark, lake):
    return rp.table_shapes(_raw(spark, lake))


def null_report_all_tables(spark, lake):
    return rp.null_report(_raw(spark, lake))


def distinct_counts(spark, lake):
    return rp.distinct_report(_raw(spark, lake))


def approx_distinct_counts(spark, lake):
    return rp.approx_distinct_report(_raw(spark, lake))


def column_ranges(spark, lake):
    return rp.date_ranges(_raw(spark, lake))


def date_rule_report(spark, lake):
    return rp.date_rule_report(_t(spark, lake, "policy_terms"), _t(spark, lake, "claims"))


def profile_value_checks(spark, lake):
    return rp.profile_value_checks(_raw(spark, lake))


# Profiles


# Catalogs and crosswalk


def icd_catalog(spark, lake):
    catalog, _report = st.write_icd_catalog(_t(spark, lake, "icd_catalog"), _t(spark, lake, "pathologies"), _zone(spark, lake))
    return catalog


def icd_catalog_report(spark, lake):
    _catalog, report = st.write_icd_catalog(_t(spark, lake, "icd_catalog"), _t(spark, lake, "pathologies"), _zone(spark, lake))
    return report


def icd_pathology_crosswalk(spark, lake):
    return st.write_crosswalk(_t(spark, lake, "claims"), _t(spark, lake, "pathologies"), _zone(spark, lake))


def icd_pathology_crosswalk_ratcliff(spark, lake):
    return st.write_crosswalk(_t(spark, lake, "claims"), _t(spark, lake, "pathologies"), _zone(spark, lake), method="ratcliff")


# Storage


def claims_csv_roundtrip(spark, lake):
    return st.claims_csv_roundtrip(_t(spark, lake, "claims"), f"{session.lake_dir(spark, lake)}/export/claims_csv")


def consultations_csv_roundtrip(spark, lake):
    return st.consultations_csv_roundtrip(
        _t(spark, lake, "consultations"), f"{session.lake_dir(spark, lake)}/export/consultations_csv"
    )


def flat_consultations_table(spark, lake):
    return st.flat_consultations_table(
        _t(spark, lake, "consultations"), location=f"{session.lake_dir(spark, lake)}/warehouse"
    )


def seed_bronze_tables(spark, lake):
    tables = {name: _t(spark, lake, name) for name in ("certificates", "claims", "pathologies", "policy_terms", "consultations")}
    return st.seed_bronze_tables(tables, location=f"{session.lake_dir(spark, lake)}/warehouse/bronze.db")


def claims_model_tests(spark, lake):
    return st.claims_model_tests(_t(spark, lake, "claims"), location=f"{session.lake_dir(spark, lake)}/warehouse")


def refresh_lake(spark, lake):
    return st.refresh_lake(_raw(spark, lake), session.lake_dir(spark, lake))


def claims_stream_balances(spark, lake):
    """Balances after one run of the stream over all claim files, with progress of its own."""
    base = session.unique_path(spark, "claim-balances")
    landing = f"{lake.rstrip('/')}/claims[.]parquet"  # a pattern may name one file, a plain path only a folder
    sb.start_balance_stream(spark, landing, f"{base}/balances", f"{base}/progress").awaitTermination()
    return spark.read.parquet(f"{base}/balances")


def deidentify_lake(spark, lake):
    """Copies under ``shared`` in the lake's output folder; without a secret in the settings, pseudonyms of this run alone."""
    secret = spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    return sh.deidentify_lake(_raw(spark, lake), secret, f"{session.lake_dir(spark, lake)}/shared")
