"""Approximate answers within their bounds; exact nearest neighbours."""

from __future__ import annotations

import math
import os
import random

import duckdb
from pyspark.sql import functions as F

from diurnal.plans import queries
from diurnal.plans.duckdb_sql import APPROX_STATION_COUNT_EXACT
from diurnal.plans.neighbours import nearest_profiles
from diurnal.spec import PROFILE_COLUMNS, PROFILE_SCHEMA


def test_station_count_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r.year, r.month): r.stations for r in queries.approx_station_count(spark, folder).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reading_lines AS SELECT * FROM read_parquet('{folder}/reading_lines.parquet')")
    exact = {(y, m): n for y, m, n in con.execute(APPROX_STATION_COUNT_EXACT).fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= 0.05 * n


def test_quantiles_rank_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    from diurnal.plans.jobs import archive_observations
    from diurnal.sources.tables import reading_lines

    obs = archive_observations(reading_lines(spark, folder)).filter(F.col("temperature").isNotNull())
    values = {}
    for r in obs.select("station", "year", "month", "section", "temperature").collect():
        values.setdefault((r.station, r.year, r.month, r.section), []).append(r.temperature)
    got = queries.approx_section_quantiles(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.station, r.year, r.month, r.section)])
        n = len(xs)
        assert r.n == n
        for p, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def brute_force(rows, k=3):
    out = []
    by_month = {}
    for r in rows:
        by_month.setdefault((r[1], r[2]), []).append(r)
    for (y, m), group in by_month.items():
        for a in group:
            cands = []
            for b in group:
                if b[0] == a[0]:
                    continue
                d = math.sqrt(sum((x - z) * (x - z) for x, z in zip(a[3:], b[3:])))
                cands.append((d, b[0].encode("utf-8"), b[0]))
            cands.sort()
            for rank, (d, _, nb) in enumerate(cands[:k], start=1):
                out.append((a[0], y, m, rank, nb, d))
    return sorted(out)


def test_nearest_matches_brute_force_with_ties_and_small_months(spark):
    rnd = random.Random(7)
    rows = []
    for month in ("01", "02", "03"):
        n = {"01": 400, "02": 3, "03": 1}[month]
        for i in range(n):
            vec = [float(rnd.choice([0, 1, 2, 5])) for _ in PROFILE_COLUMNS]
            rows.append((f"S{i:03d}", "2021", month, *vec))
    rows.append(("S999", "2021", "01", *rows[0][3:]))  # an exact twin of another station
    df = spark.createDataFrame(rows, PROFILE_SCHEMA)
    got = sorted(tuple(r) for r in nearest_profiles(df).collect())
    want = brute_force(rows)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all(abs(g[5] - w[5]) < 1e-9 for g, w in zip(got, want))


def test_nearest_with_a_profile_far_off_from_all_others(spark):
    rows = [(f"S{i:03d}", "2021", "01", *[float(i)] * len(PROFILE_COLUMNS)) for i in range(200)]
    rows.append(("FAR", "2021", "01", *[1e10] * len(PROFILE_COLUMNS)))
    found = {}
    for r in nearest_profiles(spark.createDataFrame(rows, PROFILE_SCHEMA)).collect():
        found.setdefault(r.station, {})[r["rank"]] = r.neighbor
    assert len(found) == 201 and all(sorted(ranks) == [1, 2, 3] for ranks in found.values())
    assert list(found["FAR"][i] for i in (1, 2, 3)) == ["S199", "S198", "S197"]
    assert {found["S100"][1], found["S100"][2]} == {"S099", "S101"}
