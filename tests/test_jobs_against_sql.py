"""Every job with a SQL statement of its result: same rows in Spark and in DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from arcspark.plans import archive_jobs, archive_sql
from conftest import assert_same_rows, duck, rows_of, sql_rows

NAMES = sorted(archive_sql.STATEMENTS)


@pytest.fixture(scope="module")
def duck_sf(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


def _check(spark, folder, con, name):
    df = getattr(archive_jobs, name)(spark, folder)
    columns = df.columns
    assert_same_rows(rows_of(df, columns), sql_rows(con, archive_sql.STATEMENTS[name], columns), columns)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, duck_sf, name):
    _check(spark, sf_dir, duck_sf, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    _check(spark, odd_dir, duck_odd, name)
