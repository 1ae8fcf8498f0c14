"""Each query that has reference SQL beside it returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

import shoplens.plans as plans_pkg
from shoplens.plans import analyses, cleaning_jobs, features, forecasting, layers, marts
from shoplens.sources import RAW_TABLES

from .conftest import assert_same_rows

SQL_DIR = Path(plans_pkg.__file__).parent / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
MODULES = (layers, cleaning_jobs, marts, analyses, features, forecasting)


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_mid}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_matches_reference_sql(spark, sf_mid, duck, sql_file):
    name = sql_file.stem
    df = job(name)(spark, sf_mid)
    rel = duck.execute(sql_file.read_text())
    expected_cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == expected_cols, f"{name}: columns {df.columns} vs {expected_cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, label=name)
