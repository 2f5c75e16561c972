"""Climate operators on a few made-up readings."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from diurnal.operators.daily_temperatures import daily_temperatures, forecast_highs, temperature_waves
from diurnal.operators.history import profile_versions
from diurnal.operators.lines import classify_lines
from diurnal.operators.normals import fill_gaps, station_breaks
from diurnal.operators.parameters import feed_parameters, hourly_values, parameter_columns, parameter_statistics
from diurnal.operators.plausibility import judge_values, profile_of_kept
from diurnal.operators.readings import assign_day_section, derive_time_parts
from diurnal.plans.jobs import archive_observations
from tests.conftest import lines_df

START = datetime.date(2023, 1, 1)


def _days(spark, highs, station="a"):
    rows = [(station, START + datetime.timedelta(i), float(h), float(h) - 10) for i, h in enumerate(highs) if h is not None]
    return spark.createDataFrame(rows, "station string, day date, high double, low double")


def test_statistics_of_all_parameters(spark):
    rows = ["1 x 20230101_1 10 9999.9 1000.1 M 5 999.9 0 x x 3", "1 x 20230101_2 20 9999.9 1000.1 9999.90 7 999.9 1 x x 3", "1 x 20230101_2 60 9999.9 1000.1 x 7 12 1 x x 3"]
    lines = classify_lines(lines_df(spark, rows), header=F.col("line_no") == 1).filter("status = 'accepted'").withColumns(parameter_columns())
    got = {r.parameter: tuple(r)[4:] for r in parameter_statistics(lines).collect()}
    assert len(got) == 9
    assert got["temperature"] == (3, 30.0, math.sqrt(700), 10.0, 20.0, 60.0)
    assert got["sea_level_pressure"] == (3, 1000.1, 0.0, 1000.1, 1000.1, 1000.1)
    assert got["gust"] == (1, 12.0, None, 12.0, 12.0, 12.0)
    assert got["dew_point"] == got["station_pressure"] == got["snow_depth"] == (0, *[None] * 5)


def test_latest_valid_value_of_an_hour(spark):
    at = [datetime.datetime(2023, 1, 3, h) for h in range(3)]
    rows = [("a", "20230101_24", 24, at[0], 1.0, 5.0), ("a", "20230102_0", 0, at[1], 2.0, float("nan")), ("a", "20230102_00", 0, at[1], 3.0, None),
            ("a", "20230102_0", 0, at[2], 9999.9, 9999.9), ("a", "20230230_1", 1, at[2], 4.0, 4.0), ("a", None, None, at[2], 4.0, 4.0)]
    feed = spark.createDataFrame(rows, "station string, stamp string, hour int, arrived timestamp_ntz, temperature double, dew_point double").withColumn("wind_speed", F.lit(float("inf")))
    (one,) = hourly_values(feed_parameters(feed)).collect()
    assert (one.time, one.temperature, one.dew_point, one.wind_speed, one.gust) == (datetime.datetime(2023, 1, 2), 3.0, 5.0, None, None)


def test_versions_start_only_when_a_value_changes(spark):
    lines = None
    for day, temperature in [(1, "10"), (2, "10"), (5, "20"), (7, "40")]:
        part = lines_df(spark, [f"1 x 20230101_6 {temperature} 1 x x x x x x x 1"], f"{day}.dat").withColumn("landed", F.lit(datetime.date(2023, 2, day)))
        lines = part if lines is None else lines.union(part)
    got = profile_versions(archive_observations(lines, keep=["landed"])).orderBy("valid_from").collect()
    dates = [datetime.date(2023, 2, d) for d in (1, 5, 7)]
    assert [(r.valid_from, r.valid_to, r.s1_at) for r in got] == [(dates[0], dates[1], 10.0), (dates[1], dates[2], 13.33), (dates[2], None, 20.0)]


def test_implausible_values_are_named(spark):
    rows = [(i, "a", f"20230101_{i}", 50.0, 40.0 + i, 3.0) for i in range(12)]  # temperature and wind stand still
    rows += [(100 + i, "a", f"202301{i + 2:02d}_1", 50.0 + i % 3, 45.0, 4.0 + i % 2) for i in range(28)]
    rows += [(999, "a", "20230131_1", 500.0, 45.0, None)]
    feed = spark.createDataFrame(rows, "obs_id bigint, station string, stamp string, temperature double, dew_point double, wind_speed double")
    judged = judge_values(assign_day_section(derive_time_parts(feed))).cache()
    got = {(r.obs_id, r.measure): r.reasons for r in judged.filter("size(reasons) > 0").collect()}
    want = {(i, m): ["frozen"] for i in range(12) for m in ("at", "aw")}
    want |= {(11, "at"): ["inverted", "frozen"], (11, "ad"): ["inverted"], (999, "at"): ["outlier"]}
    assert got == want
    means = {(r.section, r.measure): (r.kept, r.removed, r.mean) for r in profile_of_kept(judged).collect()}
    assert means[1, "at"] == (0, 7, None) and means[1, "ad"] == (6, 1, 47.5)


def test_gaps_are_filled_from_neighbours_then_normals(spark):
    schema = "station string, year string, month string, section int, measure string, value double, normal double, departure double"
    rows = [("a", "2023", "01", 1, "at", None, 10.0, None), ("b", "2023", "01", 1, "at", 7.0, 5.0, 2.0), ("c", "2023", "01", 1, "at", 5.0, 4.0, 1.0),
            ("a", "2023", "01", 1, "aw", None, 1.0, None), ("b", "2023", "01", 1, "aw", 0.0, 5.0, -5.0),
            ("a", "2023", "01", 2, "aw", None, 3.0, None), ("a", "2023", "01", 3, "aw", None, None, None)]
    near = spark.createDataFrame([("a", "b"), ("a", "c")], "station string, neighbor string")
    got = {(r.station, r.section, r.measure): (r.value, r.source) for r in fill_gaps(spark.createDataFrame(rows, schema), near).collect()}
    assert got["a", 1, "at"] == (11.5, "estimated") and got["a", 1, "aw"] == (0.0, "estimated")
    assert got["a", 2, "aw"] == (3.0, "normal") and got["a", 3, "aw"] == (None, "none")
    assert got["b", 1, "aw"] == (0.0, "measured")


def test_a_moved_station_breaks_in_its_month(spark):
    schema = "station string, year string, month string, section int, measure string, value double, normal double, departure double"
    rnd, rows = random.Random(3), []
    for i in range(36):
        weather = rnd.uniform(-5, 5)
        for station in "abc":
            moved = 4.0 if station == "a" and i >= 20 else 0.0
            rows.append((station, str(2020 + i // 12), f"{i % 12 + 1:02d}", 1, "at", 0.0, 0.0, weather + moved + rnd.uniform(-0.3, 0.3)))
    near = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "station string, neighbor string")
    got = {r.station: r for r in station_breaks(spark.createDataFrame(rows, schema), near).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"].break_month == "202109" and abs(got["a"].shift - 4) < 0.3 and got["a"].statistic > 25 > got["b"].statistic


def test_waves_are_three_unusual_days_in_a_row(spark):
    highs = [50.0] * 31 + [50.0] * 28 + [50.0] * 31
    highs[29:33] = [70, 71, 72, 70]  # over the end of a month
    highs[60:62] = [80, 80]  # too short
    highs[70:73] = [20, 19, 20]
    days = _days(spark, highs)
    got = [tuple(r)[1:] for r in temperature_waves(days).orderBy("first_day").collect()]
    day = [START + datetime.timedelta(i) for i in range(len(highs))]
    assert got == [("heat", day[29], day[32], 4, 72.0), ("cold", day[70], day[72], 3, 9.0)]
    assert temperature_waves(days.limit(0)).count() == 0


def test_forecasts_use_nothing_of_their_day_or_later(spark):
    rnd = random.Random(1)
    highs = [60 - 25 * math.cos(i / 58) + rnd.gauss(0, 6) for i in range(700)]
    first = START + datetime.timedelta(400)
    rows = forecast_highs(_days(spark, highs), first).orderBy("day").collect()
    assert len(rows) == 300
    error = sum(abs(r.forecast - r.actual) for r in rows) / sum(abs(r.previous - r.actual) for r in rows)
    assert error < 0.9
    changed = highs[:500] + [None, 1e300] + [0.0] * 100
    again = forecast_highs(_days(spark, changed), first).orderBy("day").collect()
    assert [r.forecast for r in again[:100]] == [r.forecast for r in rows[:100]]
    new = forecast_highs(_days(spark, highs[:3], "new"), START).collect()  # nothing to learn from
    assert [r.forecast for r in new] == [round(r.previous, 2) for r in new] and len(new) == 2


def test_days_need_a_calendar_date(spark):
    rows = [("a", "20230230_1", 1.0), ("a", "20230101_99", 5.0), ("a", "20230101_1", 2.0), ("a", "20230102_1", None)]
    got = daily_temperatures(spark.createDataFrame(rows, "station string, stamp string, temperature double")).collect()
    assert [tuple(r) for r in got] == [("a", START, 5.0, 2.0)]
