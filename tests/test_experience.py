"""Insured persons by month, claim balances and shareable copies, compared with plain Python."""

import hmac
import os
import tempfile
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.test_against_python import multiset, table
from tests.test_persons import iso
from vitalake.plans import persons, sharing
from vitalake.plans import queries as q
from vitalake.plans.claims import clean_claims
from vitalake.sources.tables import CLAIM_COLUMNS, read_table
from vitalake.streaming.balances import claim_balances, start_balance_stream


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, data_root):
    return os.path.join(data_root, request.param)


def month(day):
    return day.year * 100 + day.month


def experience(terms, claims):
    """The months by walking through every insured day."""
    days = sorted(c["FECHA_OCURRIDO"] for c in claims if c["FECHA_OCURRIDO"])
    if not days:
        return []
    first, last = days[0].replace(day=1), days[-1]
    covered = set()
    while month(last + timedelta(1)) == month(last):
        last += timedelta(1)
    for t in terms:
        start, end = iso(t["fecha_inicio_vigencia"]), iso(t["fecha_fin_periodo"]) if t["fecha_fin_periodo"] is not None else last
        if t["certificate_number"] is not None and start and end:
            day = max(start, first)
            while day <= min(end, last):
                covered.add((t["certificate_number"], day))
                day += timedelta(1)
    insured, n_days, out = {}, {}, []
    for person, day in covered:
        insured.setdefault(month(day), set()).add(person)
        n_days[month(day)] = n_days.get(month(day), 0) + 1
    day = first
    while day <= last:
        m = month(day)
        mine = [c for c in claims if c["FECHA_OCURRIDO"] and month(c["FECHA_OCURRIDO"]) == m]
        paid, n = sum((c["PAGOS"] or 0 for c in mine), Decimal("0.00")), len(insured.get(m, ()))
        out.append((m, n, n_days.get(m, 0), len({c["SINIESTRO"] for c in mine}), paid, pytest.approx(float(paid) / n) if n else None))
        day = (day + timedelta(31)).replace(day=1)
    return out


def test_claims_experience(spark, lake):
    claims = clean_claims(read_table(spark, lake, "claims").distinct()).collect()
    assert sorted(map(tuple, q.claims_experience(spark, lake).collect())) == experience(table(lake, "policy_terms"), claims)


def test_experience_of_short_periods(spark, sf001):
    spans = [("2024-01-30", "2024-02-02"), ("2024-02-10", "2024-02-11"), ("2024-02-20", "2024-04-30"), ("2023-05-01", None), ("2024-02-30", None), (None, None)]
    terms = spark.createDataFrame([(i, 1 if i < 3 else i, *s) for i, s in enumerate(spans)], "id long, certificate_number long, fecha_inicio_vigencia string, fecha_fin_periodo string")
    rows = [dict.fromkeys(CLAIM_COLUMNS) | {"SINIESTRO": s, "FECHA_OCURRIDO": d} for s, d in (("a", "15/1/2024"), ("b", "1/5/2024"), ("c", None))]
    claims = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CLAIM_COLUMNS))
    got = sorted(map(tuple, persons.claims_experience(claims, terms).collect()))
    assert got == experience([r.asDict() for r in terms.collect()], clean_claims(claims).collect())
    assert persons.claims_experience(claims.limit(0), terms).count() == 0
    assert [r[1] for r in persons.claims_experience(claims, terms.limit(0)).collect()] == [0] * 5


def balances(rows):
    out = {}
    for r in rows:
        n = out.setdefault(r["SINIESTRO"], [0, Decimal("0.00"), [], []])
        n[0] += 1
        n[1] += r["PAGOS"] or 0
        n[2] += [r["CVE_MES"]] if r["CVE_MES"] is not None else []
        n[3] += [r["FECHA_PAGO"]] if r["FECHA_PAGO"] else []
    return [(k, n, paid, min(m, default=None), max(m, default=None), max(d, default=None)) for k, (n, paid, m, d) in out.items()]


def test_balances(spark, lake):
    want = balances(clean_claims(read_table(spark, lake, "claims").distinct()).collect())
    assert multiset(map(tuple, q.claims_stream_balances(spark, lake).collect())) == multiset(want)


def test_balances_survive_stops_and_repeated_deliveries(spark, sf001):
    base = tempfile.mkdtemp(prefix="balances-")
    claims = read_table(spark, sf001, "claims")
    early, late = claims.where("hash(SINIESTRO, PAGOS) % 2 = 0"), claims.where("hash(SINIESTRO, PAGOS) % 3 = 0")
    run = lambda: start_balance_stream(spark, f"{base}/landing", f"{base}/balances", f"{base}/progress", max_files_per_trigger=1).awaitTermination()
    stored = lambda: multiset(map(tuple, spark.read.parquet(f"{base}/balances").collect()))
    early.repartition(2).write.parquet(f"{base}/landing")
    run()
    assert stored() == multiset(map(tuple, claim_balances(early).collect()))
    late.repartition(2).write.mode("append").parquet(f"{base}/landing")
    early.coalesce(1).write.mode("append").parquet(f"{base}/landing")
    run()
    want = multiset(map(tuple, claim_balances(early.union(late)).collect()))
    assert stored() == want
    run()
    assert stored() == want


def test_shared_copies(spark, lake):
    raw = {n: read_table(spark, lake, n) for n in ("certificates", "policy_terms", "consultations", "claims")}
    folder = tempfile.mkdtemp(prefix="shared-")
    report = {(r[0], r[1]): tuple(r[2:]) for r in sharing.deidentify_lake(raw, "made up for this test", folder).collect()}
    typed = {n: df.collect() for n, df in raw.items()} | {"claims": clean_claims(raw["claims"]).collect()}
    for name, column, kind, target in sharing.PERSON_KEYS:
        values = [r[column] for r in typed[name]]
        known = {r[target] for r in typed["certificates"]}
        assert report.pop((name, column)) == (len(values), values.count(None), len(set(values) - {None}), sum(v is not None and v not in known for v in values))
        want = [None if v is None else hmac.digest(b"made up for this test", f"{kind}:{v}".encode(), "sha256").hex() for v in values]
        assert multiset(r[0] for r in spark.read.parquet(f"{folder}/{name}").select(column).collect()) == multiset(want)
    assert not report
    people = spark.read.parquet(f"{folder}/certificates")
    assert people.columns == ["id", "edad", "ciudad", "fecha_nacimiento", "numero_certificado", "sexo"]
    born = [iso(r["fecha_nacimiento"]) for r in typed["certificates"]]
    assert multiset(r[0] for r in people.select("fecha_nacimiento").collect()) == multiset(d and d.year for d in born)
    assert "closure" not in spark.read.parquet(f"{folder}/consultations").columns
    others = [c for c in CLAIM_COLUMNS if c != "NumCertificado"]
    assert multiset(map(tuple, spark.read.parquet(f"{folder}/claims").select(others).collect())) == multiset(map(tuple, raw["claims"].select(others).collect()))


def test_secret_stays_out_of_plans(spark, sf001):
    copy = sharing.deidentified({n: read_table(spark, sf001, n) for n in ("certificates", "policy_terms", "consultations", "claims")}, "made up for this test")
    assert "made up for this test" not in copy["claims"]._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        sharing.deidentified({"certificates": read_table(spark, sf001, "certificates")}, "")
