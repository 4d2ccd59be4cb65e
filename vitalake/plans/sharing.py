"""Copies of the person tables that can leave the company: no names, e-mails or notes, and pseudonyms for keys.

A pseudonym is a keyed digest (HMAC-SHA256). The same secret gives the same pseudonyms in
every table and run, so the copies still join; without it no value can be tried out
against a pseudonym. The digests are made in Python functions, because the arguments of
built-in functions, the secret among them, would stand in query plans and event logs.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.parse import parse_iso_date
from vitalake.plans.claims import parsed_claim_column

#: Pseudonym columns: table, column, kind of key, and the column of certificates it points at.
PERSON_KEYS = (
    ("certificates", "id", "person", "id"),
    ("certificates", "numero_certificado", "number", "numero_certificado"),
    ("policy_terms", "certificate_number", "person", "id"),
    ("consultations", "certificate_number", "person", "id"),
    ("claims", "NumCertificado", "number", "numero_certificado"),
)
#: Columns that name a person or may do so, left out of the copies.
PERSONAL_COLUMNS = {"certificates": ("nombre", "email"), "consultations": ("closure",)}


def pseudonym(value: Column, secret: str, kind: str) -> Column:
    """A pseudonym of 64 hex digits for each value; null stays null. Each ``kind`` of key has its own."""
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")

    @F.pandas_udf("string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        start = hmac.new(secret.encode(), f"{kind}:".encode(), "sha256")

        def one(text):
            if text is None:
                return None
            own = start.copy()
            own.update(text.encode())
            return own.hexdigest()

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype=object)

    return digest(value.cast("string"))


def deidentified(tables: Mapping[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """A copy of each of certificates, policy terms, consultations and claims, row for row.

    Keys of persons become pseudonyms, and of a day of birth only the year stays, null if it
    is no valid date. Claims carry the certificate number as text; it is read as a number
    first, and text that is none becomes null. Other columns stay as they are.
    """
    copies = {}
    for name in dict.fromkeys(table for table, *_ in PERSON_KEYS):
        keys = {column: pseudonym(parsed_claim_column(column) if name == "claims" else F.col(column), secret, kind)
                for table, column, kind, _ in PERSON_KEYS if table == name}
        if name == "certificates":
            keys["fecha_nacimiento"] = F.year(parse_iso_date("fecha_nacimiento", "null"))
        copies[name] = tables[name].drop(*PERSONAL_COLUMNS.get(name, ())).withColumns(keys)
    return copies


def _links(copies: Mapping[str, DataFrame], table: str, column: str, target: str) -> DataFrame:
    """Rows, nulls, different persons and orphans of one pseudonym column; rows are summed for each person first."""
    known = copies["certificates"].select(F.col(target).alias("person")).distinct().withColumn("known", F.lit(True))
    each = copies[table].groupBy(F.col(column).alias("person")).agg(F.count("*").alias("n")).join(known, "person", "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return each.agg(total(F.lit(True))("rows"), total(F.col("person").isNull())("nulls"), F.count("person").alias("persons"),
                    total(F.col("person").isNotNull() & F.col("known").isNull())("orphans")).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def deidentify_lake(tables: Mapping[str, DataFrame], secret: str, folder: str) -> DataFrame:
    """Store the shareable copies under ``folder``, replacing earlier ones, and report how their keys link.

    Returns a row for each pseudonym column, counted on the stored copies: ``rows``,
    ``nulls``, ``persons`` (different pseudonyms) and ``orphans``, rows whose person is not
    among the certificates.
    """
    stored = {}
    for name, copy in deidentified(tables, secret).items():
        copy.write.mode("overwrite").parquet(f"{folder}/{name}")
        stored[name] = copy.sparkSession.read.parquet(f"{folder}/{name}")
    out = None
    for table, column, _, target in PERSON_KEYS:
        part = _links(stored, table, column, target)
        out = part if out is None else out.union(part)
    return out
