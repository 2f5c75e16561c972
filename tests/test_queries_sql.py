"""Every table query against its DuckDB statement, at sf0.01 and on the
table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from diurnal.plans import duckdb_sql, neighbours, queries

TABLES = ("reading_lines", "readings", "section_lines")

QUERIES = {
    **{name: getattr(queries, name) for name in duckdb_sql.ALL if hasattr(queries, name)},
    "nearest_station_profiles": neighbours.nearest_station_profiles,
}
SQL = {**duckdb_sql.ALL}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _oracle(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _check(spark, folder, fn, sql):
    got = fn(spark, folder)
    cols, want = _oracle(folder, sql)
    assert got.columns[: len(cols)] == cols or set(cols) <= set(got.columns)
    rows = [tuple(r[c] for c in cols) for r in got.collect()]
    assert _rows(rows) == _rows(want)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, folder, name):
    _check(spark, folder, QUERIES[name], SQL[name])


def test_validate_reading_lines_classes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = queries.validate_reading_lines(spark, folder).select("file_name", "line_no", "status", "value")
    cols, want = _oracle(folder, duckdb_sql.VALIDATE_READING_LINES_KEYS)
    assert _rows(got.collect()) == _rows(want)


def test_feed_stage_one_text_written_and_read_back(spark, data_dir, scratch):
    from diurnal.sources.stage_text import read_section_means

    folder = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "stage1")
    means = queries.section_means_from_readings(spark, folder, output=out)
    assert _rows(read_section_means(spark, out).collect()) == _rows(means.collect())
