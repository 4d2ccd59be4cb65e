"""Jobs compared with their DuckDB reference SQL on the sample tables."""

import os
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from vitalake.plans import queries as q
from vitalake.plans.oracles import ORACLE_SQL
from vitalake.sources.tables import RAW_TABLES


def canon(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, date):
        return v.isoformat()
    return v


def duck(sf_dir, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_oracle(spark, data_root, folder, name):
    lake = os.path.join(data_root, folder)
    cols, want = duck(lake, ORACLE_SQL[name])
    df = getattr(q, name)(spark, lake)
    assert list(df.columns) == list(cols)
    got = sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(canon(v) for v in r) for r in want), key=repr)
    assert got == want
