"""Catalog tables: seeds loaded into a database, materialized query results, reads by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAGS_PROPERTY = "vitalake.tags"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if the catalog lacks it, optionally at ``location``."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{clause}")


def materialize(
    df: DataFrame,
    name: str,
    path: str | None = None,
    properties: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing an earlier table of that name.

    With ``path`` the table's files live there (an external table); the
    overwrite replaces that folder's content. Table properties are set
    after the write. Returns the table read back by name.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    if properties:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({pairs})")
    return spark.table(name)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table or model by name."""
    return spark.table(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


@dataclass(frozen=True)
class Seed:
    """A raw table to load into the seed database, with its tags."""

    name: str
    df: DataFrame
    tags: Sequence[str] = field(default_factory=tuple)
    enabled: bool = True


def load_seeds(
    spark: SparkSession,
    seeds: Sequence[Seed],
    database: str = "bronze",
    location: str | None = None,
) -> DataFrame:
    """Store every enabled seed as ``<database>.<name>`` with its tags as a table property.

    Disabled seeds are skipped. Each table's content is replaced on a rerun.
    Returns one row per loaded table: ``table_name``, ``rows`` (counted on the
    stored table) and ``tags`` joined by ``,`` in the order given.
    """
    ensure_database(spark, database, location)
    reports = []
    for seed in seeds:
        if not seed.enabled:
            continue
        name = f"{database}.{seed.name}"
        path = f"{location.rstrip('/')}/{seed.name}" if location else None
        stored = materialize(seed.df, name, path=path, properties={TAGS_PROPERTY: ",".join(seed.tags)})
        tags = table_properties(spark, name).get(TAGS_PROPERTY, "")
        reports.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.col("rows"), F.lit(tags).alias("tags")
            )
        )
    if not reports:
        schema = T.StructType(
            [
                T.StructField("table_name", T.StringType()),
                T.StructField("rows", T.LongType()),
                T.StructField("tags", T.StringType()),
            ]
        )
        return spark.createDataFrame([], schema)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
