from pyspark.sql import functions as F

from vitalake.plans.consultations import closure_parse_failures, consultation_diagnoses, flatten_consultations

# Closure notes below are made up for the test.
FULL = """{
  "dayNote": {"consultationObservation": "stable; \\"ok\\"\\nline 2 \\ud83d\\ude42",
              "nextConsultationPending": "review labs",
              "needsPrescriptionOrMedicalOrder": true},
  "patientGoal": "walk daily", "specialistGoal": {"a": 1},
  "pauseConsultations": false,
  "patientDiagnoses": [{"patientDiagnose": 7}, [], {"patientDiagnose": 9}]
}"""

ROWS = [
    (1, 10, "2024-01-01", "Cardio", FULL),
    (2, 10, "2024-01-02", "Cardio", "{}"),
    (3, None, None, None, '{"dayNote": [], "pauseConsultations": "true", "patientDiagnoses": []}'),
    (4, 11, "2024-01-03", "x", '{"dayNote": "text", "patientDiagnoses": [[]]}'),
    (5, 11, "2024-01-03", "x", '{"dayNote": null, "patientDiagnoses": null}'),
    (6, 11, "2024-01-03", "x", '{"patientDiagnoses": [{"patientDiagnose": null}, {}, {"patientDiagnose": "7"}]}'),
    (7, 11, "2024-01-03", "x", '{"patientDiagnoses": [{"patientDiagnose": 3}, {"patientDiagnose": 3}]}'),
    (8, 11, "2024-01-03", "x", '{bad'),
    (9, 11, "2024-01-03", "x", None),
    (10, 11, "2024-01-03", "x", "[1, 2]"),
    (11, 11, "2024-01-03", "x", '{"patientDiagnoses": "7", "dayNote": {"needsPrescriptionOrMedicalOrder": 1}}'),
]


def frame(spark):
    return spark.createDataFrame(ROWS, "id bigint, certificate_number bigint, fecha_consulta string, specialty string, closure string")


def test_flatten_fields(spark):
    out = {r["id"]: r for r in flatten_consultations(frame(spark)).collect()}
    assert len(out) == len(ROWS)
    full = out[1]
    assert full["day_note_consultation_observation"] == 'stable; "ok"\nline 2 \U0001f642'
    assert full["day_note_next_consultation_pending"] == "review labs"
    assert full["day_note_needs_prescription_or_medical_order"] is True
    assert full["patiend_goal"] == "walk daily"
    assert full["specialist_goal"] == '{"a":1}'
    assert full["pause_consultations"] is False
    for i in (2, 3, 4, 5, 8, 9, 10):
        assert out[i]["day_note_consultation_observation"] is None
    assert out[3]["pause_consultations"] is None
    assert out[11]["day_note_needs_prescription_or_medical_order"] is None
    assert "closure" not in flatten_consultations(frame(spark)).columns


def test_bridge_shapes(spark):
    got = sorted(
        ((r["consultation_id"], r["diagnosis"]) for r in consultation_diagnoses(frame(spark)).collect()),
        key=repr,
    )
    assert got == sorted([(1, 7), (1, 9), (6, None), (6, None), (6, None), (7, 3), (7, 3)], key=repr)


def test_bridge_takes_objects_only(spark):
    # Made-up elements: text that looks like an object, and numbers that are not integers.
    note = '{"patientDiagnoses": ["{", "{}", null, 4, [{"patientDiagnose": 1}], {"x": 1}, {"patientDiagnose": 2.5}, {"patientDiagnose": -3}, {"patientDiagnose": 99999999999999999999}]}'
    rows = spark.createDataFrame([(1, 1, "2024-01-01", "x", note)], frame(spark).schema)
    assert [r["diagnosis"] for r in consultation_diagnoses(rows).collect()] == [None, None, -3, None]


def test_quarantine(spark):
    got = {(r["id"], r["reason"]) for r in closure_parse_failures(frame(spark)).collect()}
    assert got == {(8, "invalid"), (9, "null"), (10, "invalid")}


def test_flatten_has_no_shuffle(spark):
    plan = flatten_consultations(frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    plan = consultation_diagnoses(frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_flatten_ignores_partitioning(spark):
    a = sorted(map(tuple, flatten_consultations(frame(spark)).collect()), key=repr)
    b = sorted(map(tuple, flatten_consultations(frame(spark).repartition(5, F.col("id"))).collect()), key=repr)
    assert a == b


# Made-up values that are not strings, and how the flat table shows them.
WRITTEN = {
    "1.50": "1.50", "1e3": "1e3", "-0.0": "-0.0", "12345678901234567890123.10": "12345678901234567890123.10", "true": "true", "null": None, '"1.50"': "1.50",
    "1e999": "1e999", "-1e999": "-1e999", '"Infinity"': "Infinity", '"{ 1.0"': "{ 1.0", '"[ 2.0 ]"': "[ 2.0 ]", '""': "",
    '{ "d": 1.50, "c" : [ 2E+2, "x 1.0 \\" 7" ] }': '{"d":1.50,"c":[2E+2,"x 1.0 \\" 7"]}', "[]": "[]",
}


def written_notes(spark):
    texts = [f'{{"n": -3.0, "patientGoal": {a}, "dayNote": {{"x": "7", "consultationObservation": {a}}}}}' for a in WRITTEN]
    texts += [f'{{"patientGoal": 1, "dayNote": {{"consultationObservation": 2.0, "consultationObservation": {a}}}, "patientGoal": {a}}}' for a in WRITTEN]
    return spark.createDataFrame([(i, 1, "2024-01-01", "x", t) for i, t in enumerate(texts)], "id bigint, certificate_number bigint, fecha_consulta string, specialty string, closure string")


def test_values_are_shown_as_written(spark):
    rows = flatten_consultations(written_notes(spark)).orderBy("id").collect()
    assert [(r["patiend_goal"], r["day_note_consultation_observation"]) for r in rows] == [(w, w) for w in WRITTEN.values()] * 2


def test_a_note_is_parsed_once(spark):
    for job in (flatten_consultations, consultation_diagnoses):
        plan = job(frame(spark))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parse_json") + plan.count("parseJson") == 1, plan


def test_only_one_object_is_valid_and_text_keeps_its_order(spark):
    # Made-up closure notes with what may follow or repeat in a document.
    texts = ['{"patientGoal":"g"} trailing', '{"patientGoal":"g"}{"patientGoal":"h"}', '{"patientGoal":"g"}]', '{"patientGoal":"g"},1', '{"patientGoal":"g"}],[',
             '{"patientGoal":"first","patientGoal":"last"}', ' {"patientGoal":{"b":1,"a":2}} ', '{"patientGoal":[3,{"z":1,"y":null}]}', '{"patientGoal":{"b":1},"patientGoal":{"c":2}}', '{"patientGoal":7,"patientGoal":"8"}']
    df = spark.createDataFrame([(i, 1, "2024-01-01", "x", t) for i, t in enumerate(texts)], "id bigint, certificate_number bigint, fecha_consulta string, specialty string, closure string")
    assert sorted(r["id"] for r in closure_parse_failures(df).collect()) == [0, 1, 2, 3, 4]
    goals = {r["id"]: r["patiend_goal"] for r in flatten_consultations(df).collect()}
    assert goals == {0: None, 1: None, 2: None, 3: None, 4: None, 5: "last", 6: '{"b":1,"a":2}', 7: '[3,{"z":1,"y":null}]', 8: '{"c":2}', 9: "8"}
