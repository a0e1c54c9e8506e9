"""Every job that has a SQL statement returns the same rows as that SQL run by DuckDB.

Jobs run with their default parameters on the small and the mid-sized tables
and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

from collections import Counter

import pytest

from lessonbook import catalog
from lessonbook.plans import sql_names, sql_text
from tests.rows import diff, duckdb_connection, duckdb_rows, spark_rows

NAMES = sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    location = request.getfixturevalue(folder)
    job = catalog.JOBS[name]
    result = job(spark, location)
    con = duckdb_connection(location)
    columns, expected = duckdb_rows(con, sql_text(name))
    assert columns == result.columns
    actual = spark_rows(result)
    assert Counter(actual) == Counter(expected), diff(expected, actual)


def test_every_sql_has_a_job():
    assert set(NAMES) <= set(catalog.JOBS)
