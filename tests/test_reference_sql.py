"""Jobs against their independent DuckDB statements, on small and odd tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tests.conftest import tables
from tests.helpers import normalized, rows_of
from wavelake.plans import table_jobs
from wavelake.plans.reference_sql import REFERENCE_SQL

SETS = ["sf0.001", "odd"]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-len('.parquet')]} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return rel.columns, normalized(rel.fetchall())


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("table_set", SETS)
def test_matches_reference_sql(spark, name, table_set):
    folder = tables(table_set)
    df = getattr(table_jobs, name)(spark, folder)
    columns, expected = _duck(folder, REFERENCE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert rows_of(df) == expected
