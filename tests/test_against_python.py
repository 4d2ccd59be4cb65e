"""Jobs compared with straightforward Python implementations of their rules on the sample tables."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tests.plain_scores import indel_score
from vitalake.plans import queries as q


def table(lake, name):
    return pq.read_table(os.path.join(lake, name + ".parquet")).to_pylist()


def loads_object(text):
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_bool(v):
    return v if isinstance(v, bool) else None


def flat_row(r):
    doc = loads_object(r["closure"]) or {}
    note = doc.get("dayNote")
    note = note if isinstance(note, dict) else {}
    return (
        r["id"], r["certificate_number"], r["fecha_consulta"], r["specialty"],
        as_text(note.get("consultationObservation")), as_text(note.get("nextConsultationPending")),
        as_bool(note.get("needsPrescriptionOrMedicalOrder")), as_text(doc.get("patientGoal")),
        as_text(doc.get("specialistGoal")), as_bool(doc.get("pauseConsultations")),
    )


def bridge_rows(rows):
    out = []
    for r in rows:
        doc = loads_object(r["closure"]) or {}
        arr = doc.get("patientDiagnoses")
        if not isinstance(arr, list):
            continue
        for e in arr:
            if isinstance(e, dict):
                d = e.get("patientDiagnose")
                out.append((r["id"], d if isinstance(d, int) and not isinstance(d, bool) else None))
    return out


def multiset(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_and_bridge(spark, data_root, folder):
    lake = os.path.join(data_root, folder)
    raw = table(lake, "consultations")
    got = [tuple(r) for r in q.flatten_consultations(spark, lake).collect()]
    assert multiset(got) == multiset([flat_row(r) for r in raw])
    got = [tuple(r) for r in q.consultation_diagnoses(spark, lake).collect()]
    assert multiset(got) == multiset(bridge_rows(raw))
    got = [(r["id"], r["reason"]) for r in q.closure_parse_failures(spark, lake).collect()]
    want = [(r["id"], "null" if r["closure"] is None else "invalid") for r in raw if loads_object(r["closure"]) is None]
    assert multiset(got) == multiset(want)


def best(text, paths, score=indel_score):
    top, top_id = 0, None
    for p in sorted(paths, key=lambda p: p["id"]):
        s = score(text, p["name"]) if text is not None and p["name"] is not None else 0
        if s > top:
            top, top_id = s, p["id"]
    return top_id, top


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bridge_consumers(spark, data_root, folder):
    lake = os.path.join(data_root, folder)
    raw, paths = table(lake, "consultations"), table(lake, "pathologies")
    bridge = bridge_rows(raw)
    by_id = {p["id"]: p for p in paths}
    got = [tuple(r) for r in q.consultation_diagnosis_names(spark, lake).collect()]
    want = [(c, d, by_id[d]["code"], by_id[d]["name"]) for c, d in bridge if d in by_id]
    assert multiset(got) == multiset(want)
    got = [tuple(r) for r in q.orphan_diagnoses(spark, lake).collect()]
    assert multiset(got) == multiset([(c, d) for c, d in bridge if d not in by_id])
    with_rows = {c for c, _ in bridge}
    got = [tuple(r) for r in q.consultations_without_diagnoses(spark, lake).collect()]
    want = [(r["id"], r["certificate_number"], r["fecha_consulta"], r["specialty"]) for r in raw if r["id"] not in with_rows]
    assert multiset(got) == multiset(want)
    counts, cons = {}, {}
    for c, d in bridge:
        if d is not None:
            counts[d] = counts.get(d, 0) + 1
            cons.setdefault(d, set()).add(c)
    top = sorted(counts, key=lambda d: (-counts[d], d))[:10]
    want = [(d, counts[d], len(cons[d]), by_id[d]["name"] if d in by_id else None, i + 1) for i, d in enumerate(top)]
    got = [tuple(r) for r in q.pathology_diagnosis_frequency(spark, lake).orderBy("rank").collect()]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, data_root, folder):
    lake = os.path.join(data_root, folder)
    exact = {(r["table_name"], r["column_name"]): r["distinct_values"] for r in q.distinct_counts(spark, lake).collect()}
    approx = {(r["table_name"], r["column_name"]): r["distinct_estimate"] for r in q.approx_distinct_counts(spark, lake).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.15 * n, (key, n, approx[key])
    from vitalake.plans.claims import AMOUNT_COLUMNS, clean_claims
    from vitalake.sources.tables import read_table

    clean = clean_claims(read_table(spark, lake, "claims"))
    rows = q.approx_amount_quartiles(spark, lake).collect()
    assert {r["column_name"] for r in rows} == set(AMOUNT_COLUMNS)
    for r in rows:
        values = sorted(x[0] for x in clean.select(r["column_name"]).collect() if x[0] is not None)
        assert r["n"] == len(values)
        for p, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert v in values
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            target = p * len(values)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else len(values)) <= 0.01 * len(values)
