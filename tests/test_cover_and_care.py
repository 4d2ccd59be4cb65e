"""Periods of cover, follow-ups, the burden of pathologies and the ICD check, compared with plain Python."""

import os
import re
from datetime import date, timedelta

import pytest

from tests.test_against_python import  flat_row, multiset, table
from tests.test_persons import iso
from vitalake.plans import queries as q
from vitalake.plans.claims import clean_claims
from vitalake.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, data_root):
    return os.path.join(data_root, request.param)


def test_coverage_periods(spark, lake):
    people = {}
    for t in table(lake, "policy_terms"):
        start, end = iso(t["fecha_inicio_vigencia"]), iso(t["fecha_fin_periodo"]) if t["fecha_fin_periodo"] is not None else date.max
        if t["certificate_number"] is not None and start and end and start <= end:
            people.setdefault(t["certificate_number"], set()).add((start, end, t["id"]))
    want = []
    for person, terms in people.items():
        periods = []
        for start, end, term in sorted(terms):
            if periods and (periods[-1][1] == date.max or start <= periods[-1][1] + timedelta(1)):
                periods[-1] = (periods[-1][0], max(periods[-1][1], end), periods[-1][2] | {term})
            else:
                periods.append((start, end, {term}))
        for i, (start, end, ids) in enumerate(periods):
            want.append((person, start, None if end == date.max else end, len(ids), (start - periods[i - 1][1]).days - 1 if i else None))
    assert multiset(map(tuple, q.coverage_periods(spark, lake).collect())) == multiset(want)


def test_consultation_follow_ups(spark, lake):
    rows = [dict(r) for r in {tuple(r.items()) for r in table(lake, "consultations")}]
    days, want = {}, []
    for r in rows:
        days.setdefault(r["certificate_number"], set()).add(iso(r["fecha_consulta"]))
    for r in rows:
        flat, day = flat_row(r), iso(r["fecha_consulta"])
        if flat[5]:
            later = [d for d in days[r["certificate_number"]] if d and day and d > day] if r["certificate_number"] is not None else []
            want.append((r["id"], r["certificate_number"], day, flat[5], flat[9], min(later, default=None), (min(later) - day).days if later else None))
    assert multiset(map(tuple, q.consultation_follow_ups(spark, lake).collect())) == multiset(want)


def keeps(limit, lowest, born, day):
    found = re.fullmatch("([0-9]{3})([AD])", limit or "")
    if not found or not born or not day:
        return True
    age = (day - born).days if found[2] == "D" else day.year - born.year - ((day.month, day.day) < (born.month, born.day))
    return age >= int(found[1]) if lowest else age <= int(found[1])


def test_claims_icd_check(spark, lake):
    catalog, people, want = {}, {}, []
    for e in table(lake, "icd_catalog"):
        catalog.setdefault(e["CATALOG_KEY"], []).append(e)
    for c in table(lake, "certificates"):
        people.setdefault(c["numero_certificado"], []).append(c)
    for r in clean_claims(read_table(spark, lake, "claims")).collect():
        code = None if r["CIE10"] is None else re.sub(r"[\s.]", "", r["CIE10"]).upper()
        entries = catalog.get(code + "X" if code and len(code) == 3 else code, [])
        patients = people.get(r["NumCertificado"], []) if r["NumCertificado"] is not None else []
        wrong = {("HOMBRE", "F"), ("MUJER", "M")}
        allowed = any((e["LSEX"], (p["sexo"] or "").strip().upper()) not in wrong and keeps(e["LINF"], True, iso(p["fecha_nacimiento"]), r["FECHA_OCURRIDO"])
                      and keeps(e["LSUP"], False, iso(p["fecha_nacimiento"]), r["FECHA_OCURRIDO"]) for e in entries for p in patients)
        agrees = r["DIAGNOSIS"] is not None and r["DIAGNOSIS"].strip() in {e["NOMBRE"].strip() for e in entries if e["NOMBRE"] is not None}
        want.append((r["SINIESTRO"], r["CIE10"], r["DIAGNOSIS"], entries[0]["CATALOG_KEY"] if entries else None, agrees if entries else None, allowed if entries and patients else None))
    assert multiset(map(tuple, q.claims_icd_check(spark, lake).collect())) == multiset(want)
