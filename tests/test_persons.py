"""Jobs about insured persons compared with plain Python, and with made-up rows for rare cases."""

import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.test_against_python import bridge_rows, multiset, table
from vitalake.operators.timeline import number_rows, total_before
from vitalake.plans import persons
from vitalake.plans import queries as q
from vitalake.plans.claims import clean_claims
from vitalake.sources.tables import read_table


def iso(text):
    try:
        return datetime.strptime(text or "", "%Y-%m-%d").date() if len(text or "") == 10 else None
    except ValueError:
        return None


def test_repeated_pathologies_do_not_repeat_claims(spark, sf001):
    claims, certificates, visits, paths = (read_table(spark, sf001, n) for n in ("claims", "certificates", "consultations", "pathologies"))
    once = persons.claims_diagnosed_before(claims, certificates, visits, paths)
    twice = persons.claims_diagnosed_before(claims, certificates, visits, paths.union(paths))
    assert multiset(map(tuple, twice.collect())) == multiset(map(tuple, once.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_insured_person_history(spark, data_root, folder):
    lake = os.path.join(data_root, folder)
    visits, terms, certificates = (table(lake, n) for n in ("consultations", "policy_terms", "certificates"))
    movements = [tuple(r) for r in read_table(spark, lake, "claims").distinct().collect()]
    schema = read_table(spark, lake, "claims").schema
    claims = clean_claims(spark.createDataFrame(movements, schema)).collect()
    want = []
    for person in {c["id"] for c in certificates}:
        numbers = {c["numero_certificado"] for c in certificates if c["id"] == person} - {None}
        own = [v for v in visits if v["certificate_number"] == person]
        days = [d for d in (iso(v["fecha_consulta"]) for v in own) if d]
        moves = [c for c in claims if c["NumCertificado"] in numbers]
        want.append((person, len({t["id"] for t in terms if t["certificate_number"] == person}), len({v["id"] for v in own}),
                     len({d for _, d in bridge_rows(own)} - {None}), min(days, default=None), max(days, default=None),
                     len({c["SINIESTRO"] for c in moves}), sum((c["PAGOS"] or 0 for c in moves), Decimal("0.00"))))
    got = [tuple(r) for r in q.insured_person_history(spark, lake).collect()]
    assert multiset(got) == multiset(want)


def test_overlapping_rows_of_a_term_count_once(spark):
    # Made-up persons and terms: term 7 comes in overlapping and separate spells, term 8 is open.
    people = spark.createDataFrame([(1, 100), (2, 100)], "person long, number long")
    terms = spark.createDataFrame([
        (7, 1, "2024-01-01", "2024-01-31"), (7, 2, "2024-01-10", "2024-02-10"), (7, 1, "2024-03-01", "2024-03-02"),
        (8, 1, "2024-02-10", None), (9, 1, "2024-02-30", None), (9, 1, "2024-05-01", "2024-04-01")],
        "id long, certificate_number long, fecha_inicio_vigencia string, fecha_fin_periodo string")
    days = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 15), date(2024, 2, 10), date(2024, 2, 11), date(2024, 3, 2), date(2024, 3, 3)]
    asked = spark.createDataFrame([(100, d) for d in days], "number long, day date")
    got = {r["day"]: r["total"] for r in total_before(asked, persons._term_days(terms, people), ["number"]).collect()}
    assert [got[d] for d in days] == [0, 1, 1, 2, 1, 2, 1]


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(1000).selectExpr("pmod(id * 37, 1000) as v", "'x' as rank_of").repartition(7)
    from pyspark.sql import functions as F

    assert all(r["rank"] == 1000 - r["v"] for r in number_rows(rows, [F.desc("v")]).collect())
    assert number_rows(rows.where("v < 0"), [F.desc("v")]).collect() == []
