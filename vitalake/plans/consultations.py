"""Consultations: flattening the JSON closure note and exploding its diagnoses.

``read_closures`` parses each closure note once and reads from it all that the
jobs need. Flattening, the bridge of diagnoses and the quarantine each take their
columns from its result; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.functions.json import JsonField, json_objects, object_variant
from vitalake.operators.checks import orphan_rows
from vitalake.operators.timeline import number_rows

CONSULTATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("certificate_number", T.LongType()),
        T.StructField("fecha_consulta", T.StringType()),
        T.StructField("specialty", T.StringType()),
        T.StructField("closure", T.StringType()),
    ]
)

# Flat columns read from the closure note, in output order. ``patiend_goal``
# keeps the spelling of the established flat table.
CLOSURE_FIELDS = (
    JsonField("day_note_consultation_observation", "$.dayNote.consultationObservation", "string"),
    JsonField("day_note_next_consultation_pending", "$.dayNote.nextConsultationPending", "string"),
    JsonField("day_note_needs_prescription_or_medical_order", "$.dayNote.needsPrescriptionOrMedicalOrder", "boolean"),
    JsonField("patiend_goal", "$.patientGoal", "string"),
    JsonField("specialist_goal", "$.specialistGoal", "string"),
    JsonField("pause_consultations", "$.pauseConsultations", "boolean"),
)

DIAGNOSES_PATH = "$.patientDiagnoses"
DIAGNOSIS_FIELD = JsonField("diagnosis", "$.patientDiagnose", "bigint")

FLAT_COLUMNS = ("id", "certificate_number", "fecha_consulta", "specialty") + tuple(f.name for f in CLOSURE_FIELDS)


def raw_consultations(df: DataFrame) -> DataFrame:
    """The raw consultation columns in their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CONSULTATION_SCHEMA.fields])


def read_closures(consultations: DataFrame) -> DataFrame:
    """One row per consultation: ``closure`` replaced by the six fields of the note and all else that it says.

    ``diagnoses`` holds the diagnosis of each object in ``patientDiagnoses``. Where the
    closure is null or not one JSON object, ``reason`` says which and ``closure`` keeps the text.
    """
    raw = raw_consultations(consultations)
    parsed = raw.withColumn("note", object_variant("closure"))
    closure, note = F.col("closure"), F.col("note")
    reason = F.when(closure.isNull(), F.lit("null")).when(note.isNull(), F.lit("invalid"))
    return parsed.select(
        "id", "certificate_number", "fecha_consulta", "specialty",
        *[field.read(note, closure) for field in CLOSURE_FIELDS],
        json_objects(note, DIAGNOSES_PATH, DIAGNOSIS_FIELD).alias("diagnoses"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), closure).alias("closure"),
    )


def flat_rows(read: DataFrame) -> DataFrame:
    """The flat consultations in a result of ``read_closures``."""
    return read.select(*FLAT_COLUMNS)


def diagnosis_rows(read: DataFrame, keep: tuple[str, ...] = ("id as consultation_id",)) -> DataFrame:
    """The bridge in a result of ``read_closures``: the expressions ``keep`` and ``diagnosis``."""
    # An outer generator gets no inferred filter on the array, which would parse the notes again.
    each = F.explode_outer(F.transform("diagnoses", lambda d: F.struct(d.alias("diagnosis")))).alias("each")
    return read.select(*map(F.expr, keep), each).where(F.col("each").isNotNull()).select("*", "each.diagnosis").drop("each")


def failure_rows(read: DataFrame) -> DataFrame:
    """The quarantine in a result of ``read_closures``."""
    return read.where(F.col("reason").isNotNull()).select("id", "closure", "reason")


def flatten_consultations(consultations: DataFrame) -> DataFrame:
    """One row per consultation with ``closure`` replaced by the six fields of the note."""
    return flat_rows(read_closures(consultations))


def consultation_diagnoses(consultations: DataFrame) -> DataFrame:
    """The bridge: one ``(consultation_id, diagnosis)`` row per object in ``patientDiagnoses``."""
    return diagnosis_rows(read_closures(consultations))


def closure_parse_failures(consultations: DataFrame) -> DataFrame:
    """Consultations whose closure is null (``reason='null'``) or not one JSON object (``'invalid'``)."""
    return failure_rows(read_closures(consultations))


def consultation_diagnosis_names(bridge: DataFrame, pathologies: DataFrame) -> DataFrame:
    """Bridge rows with the pathology code and name of their diagnosis; unknown ids drop out."""
    p = pathologies.select(
        F.col("id").alias("__pid"), F.col("code").alias("pathology_code"), F.col("name").alias("pathology_name")
    )
    return bridge.join(p, bridge["diagnosis"] == p["__pid"], "inner").select(
        "consultation_id", "diagnosis", "pathology_code", "pathology_name"
    )


def pathology_diagnosis_frequency(bridge: DataFrame, pathologies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` diagnoses with the most bridge rows (ties to the lower id), with names and rank."""
    counts = (
        bridge.where(F.col("diagnosis").isNotNull())
        .groupBy("diagnosis")
        .agg(
            F.count(F.lit(1)).alias("diagnoses"),
            F.count_distinct("consultation_id").alias("consultations"),
        )
    )
    top = counts.orderBy(F.desc("diagnoses"), F.asc("diagnosis")).limit(k)
    names = pathologies.select(F.col("id").alias("__pid"), F.col("name").alias("pathology_name"))
    ranked = top.join(names, top["diagnosis"] == names["__pid"], "left")
    w = Window.orderBy(F.desc("diagnoses"), F.asc("diagnosis"))
    return ranked.select(
        "diagnosis",
        F.col("diagnoses").cast("long"),
        F.col("consultations").cast("long"),
        "pathology_name",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def specialty_counts(consultations: DataFrame) -> DataFrame:
    """Rows per non-null specialty text, with its rank by count (ties by text)."""
    counts = consultations.where(F.col("specialty").isNotNull()).groupBy("specialty").agg(F.count(F.lit(1)).alias("consultations"))
    ranked = number_rows(counts, [F.desc("consultations"), F.asc("specialty")])
    return ranked.select("specialty", F.col("consultations").cast("long"), F.col("rank").cast("int"))


def consultations_without_diagnoses(consultations: DataFrame, bridge: DataFrame) -> DataFrame:
    """Consultations with no bridge row at all (an object with a null diagnosis counts as a row)."""
    raw = raw_consultations(consultations).select("id", "certificate_number", "fecha_consulta", "specialty")
    ids = bridge.select("consultation_id").distinct()
    return orphan_rows(raw, "id", ids, "consultation_id")
