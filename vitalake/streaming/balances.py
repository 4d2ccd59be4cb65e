"""A current balance for each claim, kept while claim movements land in files.

Movements are delivered again now and then, so Spark keeps a digest of every movement
seen and counts each once, however late it returns. Digests and balances live in the
checkpoint: a new batch costs its own movements and the writing of the balances, not
another reading of old files. State is held on disk (RocksDB), since it grows with the
movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.plans.claims import parsed_claim_column
from vitalake.sources.tables import CLAIM_COLUMNS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def claim_balances(movements: DataFrame) -> DataFrame:
    """Number of movements, amount paid, first and last accounting month and last payment of each claim.

    ``movements`` is the claims export, as a table or a stream. Movements equal in every
    column, nulls included, count once. Text that is no valid value is skipped.
    """
    whole = F.sha2(F.to_json(F.struct(*CLAIM_COLUMNS), {"ignoreNullFields": "false"}), 256)
    typed = [parsed_claim_column(c).alias(c) for c in ("SINIESTRO", "PAGOS", "CVE_MES", "FECHA_PAGO")]
    once = movements.select(*typed, whole.alias("movement")).dropDuplicates(["SINIESTRO", "movement"])
    return once.groupBy("SINIESTRO").agg(
        F.count("*").alias("movements"), F.coalesce(F.sum("PAGOS"), F.lit(0)).cast("decimal(28,2)").alias("paid"),
        F.min("CVE_MES").alias("first_month"), F.max("CVE_MES").alias("last_month"), F.max("FECHA_PAGO").alias("last_payment"))


def start_balance_stream(spark: SparkSession, landing: str, balances: str, checkpoint_location: str,
                         max_files_per_trigger: int = 1000, processing_time: str | None = None) -> StreamingQuery:
    """Keep the Parquet table ``balances`` up to date with the claim files in ``landing``, a folder or a pattern.

    Takes what has landed and stops, or goes on every ``processing_time``. Each batch
    replaces the table, one row for each claim. A batch that was stopped midway is done
    again from the state before it, so nothing is lost or counted twice; until then the
    table may be missing. Without new files the table stays as it is.
    """
    schema = ", ".join(f"{c} string" for c in CLAIM_COLUMNS)
    movements = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(balances)

    writer = claim_balances(movements).writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # a stream keeps the settings it was started with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
