"""DuckDB SQL stating what some jobs return, over views named after the raw tables.

Each statement is a self-contained reference for one job and is used by the
tests to compare results. Null-safe key matches use ``IS NOT DISTINCT FROM``.
"""

from vitalake.sources.tables import CLAIM_COLUMNS, RAW_COLUMNS, TABLE_KEYS

AMOUNTS = ("OCURRIDO", "PAGOS", "COASEGURO", "IVAREC", "DEDUCIBLE")
DAYFIRST = ("FECHA_OCURRIDO", "FECHA_PAGO", "FECHA_PRIMERGASTO", "MES_CONT")


def amount_sql(c: str) -> str:
    plain = f"replace(replace(trim({c}, ' '), '.', ''), ',', '.')"
    return f"CASE WHEN regexp_full_match({plain}, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({plain} AS DECIMAL(18,2)) END"


def dayfirst_sql(c: str) -> str:
    parts = [f"CAST(split_part({c}, '/', {i}) AS INTEGER)" for i in (3, 2, 1)]
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {', '.join(parts)}) AS DATE) END"
    )


def iso_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def integer_sql(c: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS {t}) END"


def clean_claim_sql(c: str) -> str:
    if c in AMOUNTS:
        return amount_sql(c)
    if c in DAYFIRST:
        return dayfirst_sql(c)
    if c == "CVE_MES":
        return integer_sql(c, "INTEGER")
    if c == "NumCertificado":
        return integer_sql(c, "BIGINT")
    return c


CLEAN_CLAIMS = "SELECT " + ", ".join(f"{clean_claim_sql(c)} AS {c}" for c in CLAIM_COLUMNS) + " FROM claims"

CLAIM_PARSE_FAILURES = "\nUNION ALL\n".join(
    f"SELECT SINIESTRO, '{c}' AS column_name, {c} AS raw_value FROM claims "
    f"WHERE {c} IS NOT NULL AND {clean_claim_sql(c)} IS NULL" + (" AND FECHA_PAGO <> '45491'" if c == "FECHA_PAGO" else "")
    for c in CLAIM_COLUMNS
    if clean_claim_sql(c) != c
)

ACCOUNTING_MONTH_PAIRS = f"""
WITH c AS ({CLEAN_CLAIMS})
SELECT CVE_MES, MES_CONT, count(*) AS claims,
  CASE WHEN CVE_MES IS NULL OR MES_CONT IS NULL THEN NULL
       ELSE year(MES_CONT) = CVE_MES // 100 AND month(MES_CONT) = CVE_MES % 100 AND last_day(MES_CONT) = MES_CONT END AS agrees
FROM c GROUP BY CVE_MES, MES_CONT
"""

_RULES = (
    ("first_expense_before_occurrence", "FECHA_PRIMERGASTO", "FECHA_OCURRIDO"),
    ("payment_before_occurrence", "FECHA_PAGO", "FECHA_OCURRIDO"),
    ("payment_before_first_expense", "FECHA_PAGO", "FECHA_PRIMERGASTO"),
)

CLAIMS_DATE_VIOLATIONS = f"WITH c AS ({CLEAN_CLAIMS})\n" + "\nUNION ALL\n".join(
    f"SELECT SINIESTRO, '{name}' AS rule, FECHA_OCURRIDO, FECHA_PRIMERGASTO, FECHA_PAGO FROM c WHERE {a} < {b}"
    for name, a, b in _RULES
)

DATE_RULE_REPORT = (
    f"WITH c AS ({CLEAN_CLAIMS}),\n"
    f"t AS (SELECT {iso_sql('fecha_inicio_vigencia')} AS s, {iso_sql('fecha_fin_periodo')} AS e FROM policy_terms)\n"
    "SELECT 'policy_terms' AS table_name, 'end_before_start' AS rule, count(*) FILTER (WHERE e < s) AS violations FROM t\n"
    + "".join(
        f"UNION ALL SELECT 'claims', '{name}', count(*) FILTER (WHERE {a} < {b}) FROM c\n" for name, a, b in _RULES
    )
)

CLAIM_AMOUNT_SUMMARY = f"WITH c AS ({CLEAN_CLAIMS})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_name, count({a}) AS n, avg({a}::DOUBLE) AS mean, stddev_samp({a}::DOUBLE) AS std, "
    f"min({a}) AS min, quantile_cont({a}::DOUBLE, 0.25) AS q25, quantile_cont({a}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({a}::DOUBLE, 0.75) AS q75, max({a}) AS max, sum({a}) AS total FROM c"
    for a in AMOUNTS
)

NULL_REPORT_ALL_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c in cols
)

DISTINCT_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT \"{c}\") AS distinct_values FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for c in cols
)

KEY_UNIQUENESS_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS column_name, count(*) AS rows, count(DISTINCT {k}) AS distinct_keys, "
    f"count(*) = count(DISTINCT {k}) AS is_unique FROM {t}"
    for t, k in TABLE_KEYS.items()
)

DUPLICATE_KEYS_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS column_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in TABLE_KEYS.items()
)

NULL_REFERENCE_ROWS = """
SELECT 'policy_terms' AS table_name, 'certificate_number' AS column_name, CAST(id AS VARCHAR) AS row_key
FROM policy_terms WHERE certificate_number IS NULL
UNION ALL SELECT 'consultations', 'certificate_number', CAST(id AS VARCHAR) FROM consultations WHERE certificate_number IS NULL
UNION ALL SELECT 'claims', 'NumCertificado', SINIESTRO FROM claims WHERE NumCertificado IS NULL
"""

_ISO_DATES = (
    ("certificates", "fecha_nacimiento"),
    ("policy_terms", "fecha_inicio_vigencia"),
    ("policy_terms", "fecha_fin_periodo"),
    ("consultations", "fecha_consulta"),
)

COLUMN_RANGES = f"WITH c AS ({CLEAN_CLAIMS})\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{col}' AS column_name, min({iso_sql(col)}) AS min_value, "
        f"max({iso_sql(col)}) AS max_value, count(*) FILTER (WHERE {iso_sql(col)} IS NULL) AS parsed_nulls FROM {t}"
        for t, col in _ISO_DATES
    ]
    + [
        f"SELECT 'claims', '{col}', min({col}), max({col}), count(*) FILTER (WHERE {col} IS NULL) FROM c"
        for col in DAYFIRST
    ]
)

CLAIM_NUMBER = "CASE WHEN regexp_full_match(trim(NumCertificado, ' '), '-?[0-9]+') THEN TRY_CAST(trim(NumCertificado, ' ') AS BIGINT) END"

ORPHAN_TERMS = """
SELECT t.* FROM policy_terms t
WHERE NOT EXISTS (SELECT 1 FROM certificates c WHERE c.id IS NOT DISTINCT FROM t.certificate_number)
"""

ORPHAN_CONSULTATIONS = """
SELECT t.* FROM consultations t
WHERE NOT EXISTS (SELECT 1 FROM certificates c WHERE c.id IS NOT DISTINCT FROM t.certificate_number)
"""

CERTIFICATES_WITHOUT_TERMS = """
SELECT c.* FROM certificates c
WHERE NOT EXISTS (SELECT 1 FROM policy_terms t WHERE t.certificate_number IS NOT DISTINCT FROM c.id)
"""

CERTIFICATES_WITHOUT_CONSULTATIONS = """
SELECT c.* FROM certificates c
WHERE NOT EXISTS (SELECT 1 FROM consultations t WHERE t.certificate_number IS NOT DISTINCT FROM c.id)
"""

ORPHAN_CLAIMS = f"""
SELECT k.* FROM claims k
WHERE NOT EXISTS (SELECT 1 FROM certificates c WHERE c.numero_certificado IS NOT DISTINCT FROM {CLAIM_NUMBER})
"""

CERTIFICATES_WITHOUT_CLAIMS = f"""
SELECT c.* FROM certificates c
WHERE NOT EXISTS (SELECT 1 FROM claims k WHERE {CLAIM_NUMBER} IS NOT DISTINCT FROM c.numero_certificado)
"""

CLAIMS_CERTIFICATE_INTEGRITY = f"""
SELECT
  (SELECT count(*) FROM claims k WHERE NOT EXISTS (
     SELECT 1 FROM certificates c WHERE c.numero_certificado IS NOT DISTINCT FROM {CLAIM_NUMBER}))
    AS claims_without_certificate,
  (SELECT count(*) FROM certificates c WHERE NOT EXISTS (
     SELECT 1 FROM claims k WHERE {CLAIM_NUMBER} IS NOT DISTINCT FROM c.numero_certificado))
    AS certificates_without_claim
"""

CERTIFICATE_NUMBER_REPEATS = """
SELECT numero_certificado, count(*) AS rows, count(DISTINCT id) AS persons
FROM certificates WHERE numero_certificado IS NOT NULL
GROUP BY numero_certificado HAVING count(*) >= 2
"""

PATHOLOGY_CODE_REPEATS = """
SELECT code, count(*) AS entries, min(id) AS min_id, max(id) AS max_id
FROM pathologies WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2
"""

ICD_CODE_CONFLICTS = """
SELECT CATALOG_KEY AS cie_code,
       count(DISTINCT NOMBRE) + max(CASE WHEN NOMBRE IS NULL THEN 1 ELSE 0 END) AS names,
       count(*) AS rows
FROM icd_catalog GROUP BY CATALOG_KEY
HAVING count(DISTINCT NOMBRE) + max(CASE WHEN NOMBRE IS NULL THEN 1 ELSE 0 END) >= 2
"""

CLAIM_CODE_NAME_PAIRS = """
SELECT CIE10 AS cie_code, DIAGNOSIS AS cie_diagnosis, count(*) AS claims,
       count(*) OVER (PARTITION BY CIE10) AS names_for_code
FROM claims GROUP BY CIE10, DIAGNOSIS
"""

SPECIALTY_COUNTS = """
SELECT specialty, count(*) AS consultations,
       CAST(row_number() OVER (ORDER BY count(*) DESC, specialty) AS INTEGER) AS rank
FROM consultations WHERE specialty IS NOT NULL GROUP BY specialty
"""

TABLE_SHAPES = """
SELECT 'certificates' AS table_name, count(*) AS rows, 8 AS columns FROM certificates
UNION ALL SELECT 'policy_terms', count(*), 4 FROM policy_terms
UNION ALL SELECT 'consultations', count(*), 5 FROM consultations
UNION ALL SELECT 'claims', count(*), 18 FROM claims
UNION ALL SELECT 'pathologies', count(*), 3 FROM pathologies
UNION ALL SELECT 'icd_catalog', count(*), 6 FROM icd_catalog
"""

TERMS_END_BEFORE_START = """
WITH t AS (
  SELECT id, certificate_number,
    CASE WHEN regexp_full_match(fecha_inicio_vigencia, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(fecha_inicio_vigencia AS DATE) END AS fecha_inicio_vigencia,
    CASE WHEN regexp_full_match(fecha_fin_periodo, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(fecha_fin_periodo AS DATE) END AS fecha_fin_periodo
  FROM policy_terms)
SELECT * FROM t WHERE fecha_fin_periodo < fecha_inicio_vigencia
"""

ICD_CATALOG = "SELECT DISTINCT CATALOG_KEY AS cie_code, NOMBRE AS cie_name FROM icd_catalog"

CLAIMS_DEVELOPMENT = f"""
WITH raw AS (SELECT DISTINCT * FROM claims),
moves AS (
  SELECT SINIESTRO, {dayfirst_sql("FECHA_OCURRIDO")} AS day, coalesce({amount_sql("PAGOS")}, 0) AS paid,
    CASE WHEN regexp_full_match(trim(CVE_MES, ' '), '[0-9]{{4}}(0[1-9]|1[0-2])') THEN CAST(trim(CVE_MES, ' ') AS INTEGER) END AS booked
  FROM raw),
cells AS (
  SELECT CAST(year(day) * 100 + month(day) AS INTEGER) AS occurrence_month,
    CAST((booked // 100 - year(day)) * 12 + booked % 100 - month(day) AS INTEGER) AS lag,
    count(DISTINCT SINIESTRO) AS claims, sum(paid) AS paid
  FROM moves WHERE day IS NOT NULL AND booked IS NOT NULL GROUP BY ALL)
SELECT *, sum(paid) OVER (PARTITION BY occurrence_month ORDER BY lag) AS cumulative_paid FROM cells
"""

CLAIMS_COVERAGE = f"""
WITH c AS (SELECT row_number() OVER () AS n, * FROM ({CLEAN_CLAIMS})),
terms AS (
  SELECT id, certificate_number, {iso_sql("fecha_inicio_vigencia")} AS first_day,
    CASE WHEN fecha_fin_periodo IS NULL THEN DATE '9999-12-31' ELSE {iso_sql("fecha_fin_periodo")} END AS last_day
  FROM policy_terms)
SELECT any_value(SINIESTRO) AS SINIESTRO, any_value(NumCertificado) AS NumCertificado, any_value(FECHA_OCURRIDO) AS FECHA_OCURRIDO,
  count(DISTINCT terms.id) AS covering_terms,
  CASE WHEN any_value(FECHA_OCURRIDO) IS NULL THEN 'no_date' WHEN count(p.id) = 0 THEN 'no_person'
       WHEN count(terms.id) > 0 THEN 'covered' ELSE 'not_covered' END AS coverage
FROM c LEFT JOIN certificates p ON p.numero_certificado = c.NumCertificado
LEFT JOIN terms ON terms.certificate_number = p.id AND FECHA_OCURRIDO BETWEEN first_day AND last_day
GROUP BY n
"""

CLAIMS_MODEL_TESTS = f"""
WITH c AS ({CLEAN_CLAIMS}),
m AS (SELECT 'clean_claims' AS model, * FROM c UNION ALL SELECT 'accident_claims', * FROM c WHERE CAUSA = 'ACCIDENTE'),
models AS (SELECT unnest(['clean_claims', 'accident_claims']) AS model),
t AS (
  SELECT model, 'SINIESTRO' AS column_name, 'unique' AS test,
    (SELECT count(*) FROM (SELECT SINIESTRO FROM m WHERE m.model = models.model AND SINIESTRO IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures FROM models
  UNION ALL SELECT model, 'SINIESTRO', 'not_null', (SELECT count(*) FROM m WHERE m.model = models.model AND SINIESTRO IS NULL) FROM models
  UNION ALL SELECT model, 'NumCertificado', 'not_null', (SELECT count(*) FROM m WHERE m.model = models.model AND NumCertificado IS NULL) FROM models)
SELECT model, column_name, test, (SELECT count(*) FROM m WHERE m.model = t.model) AS rows, failures, failures = 0 AS passed FROM t
"""


def value_check_sql(table: str, column: str, allowed: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER ({column} IN ({allowed})) AS allowed, "
        f"count(*) FILTER ({column} NOT IN ({allowed})) AS violations, count(*) FILTER ({column} IS NULL) AS nulls, "
        f"count(DISTINCT {column}) FILTER ({column} NOT IN ({allowed})) AS violating_values FROM {table}"
    )


PROFILE_VALUE_CHECKS = "\nUNION ALL\n".join((
    value_check_sql("certificates", "sexo", "'M', 'F'"),
    value_check_sql("claims", "CAUSA", "'ENFERMEDAD', 'ACCIDENTE'"),
    value_check_sql("claims", "TIPO_PAGO", "'PAGO DIRECTO', 'REEMBOLSO'"),
))

ORACLE_SQL = {
    "claims_development": CLAIMS_DEVELOPMENT,
    "claims_coverage": CLAIMS_COVERAGE,
    "claims_model_tests": CLAIMS_MODEL_TESTS,
    "profile_value_checks": PROFILE_VALUE_CHECKS,
    "clean_claims": CLEAN_CLAIMS,
    "claim_parse_failures": CLAIM_PARSE_FAILURES,
    "accounting_month_pairs": ACCOUNTING_MONTH_PAIRS,
    "claims_date_violations": CLAIMS_DATE_VIOLATIONS,
    "date_rule_report": DATE_RULE_REPORT,
    "claim_amount_summary": CLAIM_AMOUNT_SUMMARY,
    "null_report_all_tables": NULL_REPORT_ALL_TABLES,
    "distinct_counts": DISTINCT_COUNTS,
    "key_uniqueness_report": KEY_UNIQUENESS_REPORT,
    "duplicate_keys_report": DUPLICATE_KEYS_REPORT,
    "null_reference_rows": NULL_REFERENCE_ROWS,
    "column_ranges": COLUMN_RANGES,
    "orphan_terms": ORPHAN_TERMS,
    "orphan_consultations": ORPHAN_CONSULTATIONS,
    "orphan_claims": ORPHAN_CLAIMS,
    "certificates_without_terms": CERTIFICATES_WITHOUT_TERMS,
    "certificates_without_consultations": CERTIFICATES_WITHOUT_CONSULTATIONS,
    "certificates_without_claims": CERTIFICATES_WITHOUT_CLAIMS,
    "claims_certificate_integrity": CLAIMS_CERTIFICATE_INTEGRITY,
    "certificate_number_repeats": CERTIFICATE_NUMBER_REPEATS,
    "pathology_code_repeats": PATHOLOGY_CODE_REPEATS,
    "icd_code_conflicts": ICD_CODE_CONFLICTS,
    "claim_code_name_pairs": CLAIM_CODE_NAME_PAIRS,
    "specialty_counts": SPECIALTY_COUNTS,
    "table_shapes": TABLE_SHAPES,
    "terms_end_before_start": TERMS_END_BEFORE_START,
    "icd_catalog": ICD_CATALOG,
}
