"""Station reports and means of unusual values on a few made-up lines."""

from __future__ import annotations

import random
from datetime import datetime
from math import asin, cos, radians, sin, sqrt

from pyspark.sql import functions as F

from diurnal.operators.lines import classify_lines
from diurnal.operators.profile import monthly_profile, rounded_section_means
from diurnal.operators.readings import mask_missing
from diurnal.operators.station_reports import monthly_climate, reconcile, reporting_gaps
from diurnal.operators.surroundings import departures, nearest_stations
from diurnal.plans.jobs import archive_observations
from tests.conftest import lines_df


def _line(stamp: str, temperature: str = "1", wind: str = "5", station: str = "1") -> str:
    return f"{station} x {stamp} {temperature} 9999.9 x x x x x x x {wind}"


def _readings(spark, rows):
    return mask_missing(classify_lines(lines_df(spark, rows), header=F.col("line_no") == 1).filter("status = 'accepted'"))


def test_means_of_huge_and_fine_values(spark):
    rows = [_line("20230101_6", "1e40"), _line("20230101_7", "1e40"), _line("20230201_6", "0.0049999999"), _line("20230301_6", "1e308"), _line("20230301_6", "1.7e308")]
    obs = archive_observations(lines_df(spark, rows))
    want = {"01": 1e40, "02": 0.0, "03": float("inf")}
    assert {r.month: r.s1_at for r in monthly_profile(obs).collect()} == want
    assert {r.month: r.avg_temperature for r in rounded_section_means(obs).collect()} == want


def test_monthly_climate(spark):
    rows = [_line("20230101_1", "10"), _line("20230101_2", "20", "7"), _line("20230101_24", "-5"), _line("20230102_1", "20", "7")]
    rows += [rows[1], _line("20230103_1", "9999.9", "999.9"), _line("20230201_1", "9999.9", "999.9")]
    one, two = monthly_climate(_readings(spark, rows)).orderBy("month").collect()
    assert tuple(one)[3:] == (2, 20.0, 7.5, 20.0, "20230101", -5.0, "20230101", 7.0, "20230101")
    assert tuple(two)[3:] == (0, *[None] * 8)


def test_gaps_are_longer_than_a_day(spark):
    stamps = ["20230101_5", "20230102_5", "20230103_6", "20230103_24", "20230105_0", "20230105_01", "20230107_2", "20230230_1", "20230106_25", "2023010_3"]
    got = reporting_gaps(_readings(spark, [_line(s) for s in stamps * 2])).orderBy("gap_start").collect()
    assert [tuple(r)[1:] for r in got] == [
        (datetime(2023, 1, 2, 5), datetime(2023, 1, 3, 6), 25), (datetime(2023, 1, 5, 1), datetime(2023, 1, 7, 2), 49)
    ]


def test_archive_and_feed_are_compared_by_hour(spark):
    archive = _readings(spark, [_line("20230105_5"), _line("20230105_05", "2"), _line("20230105_6"), _line("20230105_7"), _line("20230105_7")])
    feed = _readings(spark, [_line("20230105_05", "2"), _line("20230105_6", "3"), _line("20230105_8")])
    assert [tuple(r)[3:] for r in reconcile(archive, feed).collect()] == [(1, 1, 2, 1)]


def test_reconcile_keeps_months_of_short_stamps_apart(spark):
    """Year and month are the stamp's first six characters, even past its first '_'."""
    archive = _readings(spark, [_line(s) for s in ("2023_01", "2023_02", "20230_1", "202301_1", "2023011_1", "2023_01")])
    feed = _readings(spark, [_line(s) for s in ("2023_01", "2023_1_", "20230_1_9", "202301_01")])
    assert {tuple(r)[1:] for r in reconcile(archive, feed).collect()} == {
        ("2023", "_0", 1, 0, 1, 0), ("2023", "_1", 0, 1, 0, 0), ("2023", "0_", 0, 0, 1, 0), ("2023", "01", 1, 0, 1, 0)
    }
    assert reconcile(archive.limit(0), feed.limit(0)).count() == 0


def _km(a, b):
    lat, other, turn = radians(a[1]), radians(b[1]), radians(b[2] - a[2])
    half = sin((other - lat) / 2) ** 2 + cos(lat) * cos(other) * sin(turn / 2) ** 2
    return round(2 * 6371 * asin(sqrt(min(1, half))), 3)


def test_nearest_stations_equal_all_pairs(spark):
    rnd = random.Random(5)
    rows = [(f"s{i}", rnd.uniform(60, 62), rnd.choice([179.5, -179.5]) + rnd.uniform(-0.4, 0.4), float(i)) for i in range(40)]
    rows += [(f"p{i}", 10.0, 10.0, None) for i in range(9)] + [("far", -90.0, 0.0, 1.0)]
    odd = [("x", None, 1.0, 1.0), ("y", 91.0, 1.0, 1.0), (None, 1.0, 1.0, 1.0), rows[0]]
    stations = spark.createDataFrame(rows + odd, "station string, latitude double, longitude double, elevation double")
    got = {(r.station, r.rank): (r.distance_km, r.neighbor) for r in nearest_stations(stations).collect()}
    want = {}
    for a in rows:
        for rank, near in enumerate(sorted((_km(a, b), b[0]) for b in rows if a[0] != b[0])[:5], 1):
            want[a[0], rank] = near
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert all(abs(got[k][0] - want[k][0]) < 0.0015 for k in want)
    assert nearest_stations(stations.limit(0)).count() == 0


def test_departures_from_the_neighbours_mean(spark):
    values = [("a", 5.0), ("b", 1.0), ("c", 2.0), ("lone", 7.0)]
    df = spark.createDataFrame([(s, "2023", "01", 1, "at", v) for s, v in values], "station string, year string, month string, section int, measure string, value double")
    near = spark.createDataFrame([("a", "b"), ("a", "c"), ("a", "silent"), ("b", "a"), ("lone", "silent")], "station string, neighbor string")
    got = {r.station: (r.neighbors, r.difference) for r in departures(df, near).collect()}
    assert got == {"a": (2, 3.5), "b": (1, -4.0)}
