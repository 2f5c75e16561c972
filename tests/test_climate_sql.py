"""Every climate query against its DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from diurnal.plans import climate, climate_sql

TABLES = ("reading_lines", "readings", "stations")


def _same(a, b):
    """Equal, numbers up to a last place lost to rounding at the fourth decimal."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1.01e-4)
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(climate_sql.ALL))
def test_query_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = con.execute(climate_sql.ALL[name])
    columns = [d[0] for d in found.description]
    got = getattr(climate, name)(spark, folder)
    assert got.columns == columns
    exact = [i for i, kind in enumerate(got.dtypes) if kind[1] != "double"]

    def ordered(rows):
        return sorted((tuple(r) for r in rows), key=lambda r: repr([r[i] for i in exact]))

    rows, want = ordered(got.collect()), ordered(found.fetchall())
    assert len(rows) == len(want)
    wrong = [(a, b) for a, b in zip(rows, want) if not all(map(_same, a, b))]
    assert not wrong, wrong[:3]
