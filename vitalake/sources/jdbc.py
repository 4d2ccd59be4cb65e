"""Relational warehouse tables over JDBC.

Writes replace the table's content; reads are split into parallel range
queries on a numeric column, so no single connection carries the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    truncate: bool = True,
    batch_size: int = 10000,
) -> None:
    """Write ``df`` to ``table``; in overwrite mode the table is truncated, keeping its DDL."""
    (
        df.write.mode(mode)
        .option("truncate", "true" if truncate else "false")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table``, split into ``num_partitions`` range reads on ``partition_column``."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
