"""Jobs whose result SQL can state, checked against DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import sample
from tests.rows import diff, python_rows, spark_rows
from tickstream.plans import batch
from tickstream.plans.sql import oracle_statements

TABLES = ("feed_frames", "trade_records", "minute_bar_store", "hour_bar_store", "price_cache")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_statements()))
def test_job_matches_sql(spark, folder, name):
    path = sample(folder)
    got = spark_rows(getattr(batch, name)(spark, path))
    want = python_rows(duckdb_rows(path, oracle_statements()[name]))
    assert got == want, diff(got, want)
