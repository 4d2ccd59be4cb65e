"""Consultation preprocessing as a stream: flat table, diagnosis bridge and quarantine.

Raw consultation files landing in a folder are read with Structured
Streaming. The closure notes of each micro-batch are parsed once, exactly as
the batch jobs do, and the result is written to three sinks. Progress lives in the
checkpoint; a batch writes to its own ``batch_id=<n>`` folder in overwrite
mode, so a batch that is replayed after a stop replaces its earlier partial
output. Nothing is lost or doubled across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitalake.plans.consultations import (
    CONSULTATION_SCHEMA,
    diagnosis_rows,
    failure_rows,
    flat_rows,
    read_closures,
)

SINKS = ("consultations_flat", "consultation_diagnoses", "consultations_quarantine")


def _batch_writer(sink_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        read = read_closures(batch).persist()
        try:
            outputs = {
                "consultations_flat": flat_rows(read),
                "consultation_diagnoses": diagnosis_rows(read),
                "consultations_quarantine": failure_rows(read),
            }
            for name in SINKS:
                outputs[name].write.mode("overwrite").parquet(f"{sink_dir}/{name}/batch_id={batch_id}")
        finally:
            read.unpersist()

    return write_batch


def start_consultation_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files in ``landing_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it runs every ``processing_time``. A backlog is taken in batches of
    ``max_files_per_trigger`` files. Late rows with old visit
    dates are processed like any other: there is no watermark, because no
    state is kept and every row is final when it lands.
    """
    stream = spark.readStream.schema(CONSULTATION_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(_batch_writer(sink_dir)).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_sink(spark: SparkSession, sink_dir: str, name: str = "consultations_flat") -> DataFrame:
    """Everything a sink holds, without the batch folder column."""
    return spark.read.parquet(f"{sink_dir}/{name}").drop("batch_id")
