"""Laws of the profile: order, partitioning, masking, round trips."""

from __future__ import annotations

import os
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from diurnal.operators.profile import monthly_profile, profile_totals, rounded_section_means
from diurnal.operators.readings import mask_missing, section_readings
from diurnal.sources.stage_text import read_section_means, write_section_means
from diurnal.spec import MEASURES

SCHEMA = "obs_id BIGINT, station STRING, stamp STRING, temperature DOUBLE, dew_point DOUBLE, wind_speed DOUBLE"

value = st.one_of(
    st.none(),
    st.sampled_from([9999.9, 999.9, 0.0, -0.004, 0.125, 2.675]),
    st.integers(-400, 1200).map(lambda x: x / 10),
)
reading = st.tuples(
    st.sampled_from(["100", "1000", "A_B", "007"]),
    st.sampled_from(["20210101", "20210215", "20221231", "20211301"]),
    st.integers(-2, 25),
    value, value, value,
)


def to_rows(items):
    return [(i, s, f"{d}_{h}", t, dp, w) for i, (s, d, h, t, dp, w) in enumerate(items)]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=40), st.randoms())
def test_order_and_partitioning_change_nothing(spark, items, rnd):
    rows = to_rows(items)
    base = monthly_profile(section_readings(spark.createDataFrame(rows, SCHEMA))).collect()
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, SCHEMA).repartition(5)
    again = monthly_profile(section_readings(df)).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))


def test_masking_one_measure_leaves_the_others(spark):
    rows = [(1, "s", "20210101_5", 9999.9, 999.9, 9999.9), (2, "s", "20210101_5", 999.9, 9999.9, 999.9)]
    got = mask_missing(spark.createDataFrame(rows, SCHEMA)).orderBy("obs_id").collect()
    assert (got[0].temperature, got[0].dew_point, got[0].wind_speed) == (None, 999.9, 9999.9)
    assert (got[1].temperature, got[1].dew_point, got[1].wind_speed) == (999.9, None, None)


def test_totals_over_a_split_add_up(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice("ab"), f"2021010{rnd.randint(1, 3)}_{rnd.randint(0, 23)}", rnd.randint(-100, 100) / 10,
             rnd.choice([9999.9, 1.5]), rnd.randint(0, 50) / 10) for i in range(300)]
    whole = rounded_section_means(section_readings(spark.createDataFrame(rows, SCHEMA)))
    halves = spark.createDataFrame(rows[:150], SCHEMA).union(spark.createDataFrame(rows[150:], SCHEMA))
    split = rounded_section_means(section_readings(halves))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_stage_one_text_round_trip(spark, scratch):
    rows = [(1, "100", "20210101_5", 0.125, -0.004, 2.675), (2, "1000", "20210101_13", 101.25, 9999.9, 999.9),
            (3, "A_B", "20210101_23", -5.5, 0.0, 1e6)]
    means = rounded_section_means(section_readings(spark.createDataFrame(rows, SCHEMA)))
    path = os.path.join(scratch, "stage1")
    write_section_means(means, path)
    back = read_section_means(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, means.collect()))
    assert back.filter(F.col("station") == "A_B").count() == 1


def test_stage_one_reader_fails_on_unreadable_line(spark):
    import pytest

    from diurnal.sources.stage_text import parse_section_means

    lines = spark.createDataFrame([("100 2006 01 1\t.50 1.00 2.00",), ("100 2006 01 2\t.50 x 2.00",)], "value STRING")
    with pytest.raises(Exception, match="unreadable stage-one line"):
        parse_section_means(lines).collect()


def test_report_reader_skips_headers_anywhere(spark):
    from diurnal.sources.stage_text import parse_profile_report
    from diurnal.spec import REPORT_HEADER_KEY, REPORT_HEADER_VALUES

    header = f"{REPORT_HEADER_KEY}\t{REPORT_HEADER_VALUES}"
    row = "100 2006 01\t15.00 01.00 03.00 30.00 -06.00 00.00 00.50 -00.50 00.12 100.67 03.33 01.00 "
    lines = spark.createDataFrame([(header,), (row,), (header,), (row.replace("100 ", "1000 ", 1),)], "value STRING")
    got = sorted(tuple(r) for r in parse_profile_report(lines).collect())
    assert [g[:3] for g in got] == [("100", "2006", "01"), ("1000", "2006", "01")]
    assert got[0][3:] == (15.0, 1.0, 3.0, 30.0, -6.0, 0.0, 0.5, -0.5, 0.12, 100.67, 3.33, 1.0)


def test_profile_totals_of_odd_readings(spark):
    """Null keys group together; a reading without a section counts nowhere; a
    value too large or fine for the exact sum is in the other one."""
    rows = [
        (None, 1, 0.1, None, 1e300), (None, 1, 0.2, None, 2.0), (None, 1, 0.2, None, 2.0),
        (None, None, 5.0, 5.0, 5.0), ("", 4, None, 1e-20, -0.0),
    ]
    obs = spark.createDataFrame(rows, "station STRING, section INT, temperature DOUBLE, dew_point DOUBLE, wind_speed DOUBLE")
    totals = {r["station"]: r for r in profile_totals(obs, ["station"]).collect()}

    def found(station, section):
        r = totals[station]
        sums = [(r[f"s{section}_{m}_sum"], r[f"s{section}_{m}_rest"], r[f"s{section}_{m}_count"]) for m in MEASURES]
        return r[f"s{section}_n"], *sums

    assert found(None, 1) == (3, (Decimal("0.5"), None, 3), (None, None, 0), (Decimal(4), 1e300, 3))
    assert found("", 4) == (1, (None, None, 0), (None, 1e-20, 1), (Decimal(0), None, 1))
    assert found(None, 4) == found("", 1) == (0, *[(None, None, 0)] * 3)
