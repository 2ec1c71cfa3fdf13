"""Each query that has a reference SQL statement (a ``.sql`` file beside the
plan modules) must return exactly the same multiset of rows, with the same
columns, as DuckDB running that statement over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from labelaudit.plans import appends, collection, grading, jobs, mentions, products, registry, scoring, vocabulary
from labelaudit.plans.reference import reference_sql

from table_checks import data_root, row_multiset

MODULES = (appends, collection, grading, jobs, mentions, products, registry, scoring, vocabulary)
SQL = reference_sql()


def plan_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


def test_every_statement_names_a_query():
    for name in SQL:
        assert plan_function(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = plan_function(name)(spark, path)
    expected = con.execute(SQL[name]).df()
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert row_multiset(got) == row_multiset(expected)
