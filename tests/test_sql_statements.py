"""Each query with a SQL statement of its result gives the same rows on Spark and on DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from harvestpanel.operators.sql import result_statements
from harvestpanel.plans import jobs
from tests.compare import diff

TABLES = ("crop_panel", "season_files", "predict_requests", "forecast_requests", "yield_checks")
STATEMENTS = result_statements()


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    result = getattr(jobs, name)(spark, folder)
    spark_rows = [tuple(r) for r in result.collect()]
    names, duck_rows = duck(folder, STATEMENTS[name])
    assert result.columns == names
    missing, extra = diff(spark_rows, duck_rows)
    assert not missing and not extra, (missing, extra)
    assert len(spark_rows) == len(duck_rows)
