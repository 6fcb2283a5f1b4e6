"""Each Spark query equals its DuckDB statement over the same raw Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from gridledger.plans import queries
from gridledger.plans.reference_sql import QUERIES

from helpers import row_multiset

TABLES = ("report_cells", "station_register", "indicator_files", "geocode_responses", "web_pages")


def _duck(path: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}/**/*.parquet')"
                    if os.path.isdir(os.path.join(path, t + ".parquet"))
                    else f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, table_set, name):
    path = os.path.join(data_dir, table_set)
    df = getattr(queries, name)(spark, path)
    con = _duck(path)
    expected = con.execute(QUERIES[name]).fetchall()
    assert [d[0] for d in con.description] == df.columns
    assert row_multiset(df.collect()) == row_multiset(expected)
