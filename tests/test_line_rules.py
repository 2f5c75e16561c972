"""Line rules: which archive lines are accepted, dropped or unreadable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from diurnal.operators.lines import classify_lines, extract_observations, filter_malformed, rejected_lines

from .conftest import lines_df

VALID = "100 x 20060101_5 10.0 1.0 x x x x x x x 2.0"


def status_of(spark, value):
    df = spark.createDataFrame([(value,)], "value STRING")
    return classify_lines(df).select("status", "hour", "temperature").first()


@pytest.mark.parametrize(
    "value, status",
    [
        (VALID, "accepted"),
        ("\t100\tx\t20060101_5\t10.0\t1.0 x x x x x x x 2.0", "accepted"),
        ("  100   x  20060101_5   10.0  1.0 x x x x x x x 2.0\r", "accepted"),
        ("", "dropped"),
        ("   ", "dropped"),
        ("100 x", "dropped"),
        ("100 x 1_5 1 1 x x x x x x x 1", "dropped"),
        ("100 x 20060101 1 1 x x x x x x x 1", "dropped"),
        ("100 x 20060101_ 1 1 x x x x x x x 1", "dropped"),
        ("100 x 20060101__ 1 1 x x x x x x x 1", "dropped"),
        ("100 x 20060101__5 1 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_HR 1 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5.0 1 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_99999999999 1 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5 1 1 x x x x x x x", "unreadable"),
        ("100 x 20060101_5 12.5* 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5 NaN 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5 Infinity 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5 1e999 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5 12.5F 0x1.8p3 x x x x x x x 1d", "accepted"),
        ("100 x 20060101_5 12.5FF 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5 0x18 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5 1O.2 1 x x x x x x x 1", "unreadable"),
        ("100 x 20060101_5 -- 1 x x x x x x x 1", "unreadable"),
        ("EOF", "dropped"),
        ("*** LINK DOWN ***", "dropped"),
    ],
)
def test_line_classes(spark, value, status):
    assert status_of(spark, value)["status"] == status


@pytest.mark.parametrize(
    "stamp, hour",
    [("20060101_5_9", 5), ("20060101_+5", 5), ("20060101_05", 5), ("20061301_-1", -1), ("20060101_24", 24)],
)
def test_hour_piece(spark, stamp, hour):
    row = status_of(spark, f"100 x {stamp} 1 1 x x x x x x x 1")
    assert row["status"] == "accepted" and row["hour"] == hour


@pytest.mark.parametrize("text, value", [("1e2", 100.0), ("9999.90", 9999.9), (".5", 0.5), ("5.", 5.0), ("-0.4", -0.4)])
def test_numbers(spark, text, value):
    row = status_of(spark, f"100 x 20060101_5 {text} 1 x x x x x x x 1")
    assert row["status"] == "accepted" and row["temperature"] == value


def test_station_ids_kept_exactly(spark):
    df = lines_df(spark, ["007 x 20060101_5 1 1 x x x x x x x 1", "AWS_0012 x 20060101_5 1 1 x x x x x x x 1"])
    got = sorted(r.station for r in extract_observations(df).collect())
    assert got == ["007", "AWS_0012"]


def test_first_line_is_header_whatever_it_holds(spark):
    df = spark.createDataFrame(
        [("f", 1, VALID), ("f", 2, VALID)], "file_name STRING, line_no BIGINT, value STRING"
    )
    assert extract_observations(df).count() == 1
    rej = rejected_lines(df).collect()
    assert [(r.line_no, r.status) for r in rej] == [(1, "header")]


def test_strict_mode_fails_on_unreadable(spark):
    df = lines_df(spark, [VALID, "100 x 20060101_HR 1 1 x x x x x x x 1"])
    with pytest.raises(Exception, match="unreadable archive line at wx/a.dat:3"):
        filter_malformed(df).collect()
    assert filter_malformed(df, on_error="drop").count() == 1


def test_filter_malformed_is_idempotent_and_unchanged(spark):
    df = lines_df(spark, [VALID + "\r", "junk", "  " + VALID + "  RMK déc. 霧"])
    once = filter_malformed(df, on_error="drop")
    twice = filter_malformed(once, on_error="drop")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.filter(F.col("value").endswith("\r")).count() == 1
    assert once.count() == 2


def test_reasons_name_the_defect(spark):
    df = lines_df(spark, ["100 x 20060101_5 M 1 x x x x x x x 1", "short line"])
    reasons = {r.status: r.reason for r in rejected_lines(df).filter("line_no > 1").collect()}
    assert "temperature" in reasons["unreadable"]
    assert reasons["dropped"] == "fewer than 3 tokens"


def test_validation_counts_classes_and_strict_mode_fails(spark, scratch):
    import os

    from diurnal.plans.jobs import validate_archive

    df = lines_df(spark, [VALID, "EOF", "100 x 20060101_HR 1 1 x x x x x x x 1", VALID])
    rejected, counts = validate_archive(spark, df, os.path.join(scratch, "quarantine"))
    assert counts == {"header": 1, "dropped": 1, "unreadable": 1}
    assert rejected.count() == 3
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
    assert [(r.line_no, r.status) for r in bad] == [(4, "unreadable")]
    with pytest.raises(ValueError, match="1 unreadable"):
        validate_archive(spark, df, strict=True)


@pytest.mark.parametrize(
    "value, found",
    [
        (None, ("dropped", "fewer than 3 tokens", None)),
        ("100 x 1_5", ("dropped", "stamp shorter than 6 characters", 5)),
        ("100 x 20060101_HR NaN 1", ("unreadable", "hour is not a 32-bit integer", None)),
        ("100 x 20060101_5 NaN 1", ("unreadable", "fewer than 13 tokens", 5)),
        ("100 x 20060101_5 NaN -- x x x x x x x 1", ("unreadable", "temperature is not a finite number", 5)),
        ("100 x 20060101_5 1 -- x x x x x x x 1e999", ("unreadable", "dew point is not a finite number", 5)),
        ("100 x 20060101_5 1 1 x x x x x x x 1e999", ("unreadable", "wind speed is not a finite number", 5)),
        (VALID, ("accepted", None, 5)),
    ],
)
def test_first_fault_of_a_line_is_its_reason(spark, value, found):
    """Lines made up for the test, with a missing text and several faults in one line."""
    df = spark.createDataFrame([(value,)], "value STRING")
    assert tuple(classify_lines(df).select("status", "reason", "hour").first()) == found
