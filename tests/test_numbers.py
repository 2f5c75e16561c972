"""Rounding and number formats of the two text outputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from diurnal.functions.numbers import report_text, round2, stage_one_text


@pytest.mark.parametrize(
    "x, stage_one, report, rounded",
    [
        (0.0, ".00", "00.00", 0.0),
        (0.125, ".12", "00.12", 0.12),
        (0.025, ".03", "00.03", 0.03),
        (2.675, "2.67", "02.67", 2.67),
        (-0.004, "-.00", "-00.00", 0.0),
        (-5.5, "-5.50", "-05.50", -5.5),
        (101.25, "101.25", "101.25", 101.25),
        (9999.9, "9999.90", "9999.90", 9999.9),
        (1234567.891, "1234567.89", "1234567.89", 1234567.89),
    ],
)
def test_formats(spark, x, stage_one, report, rounded):
    row = spark.createDataFrame([(x,)], "x DOUBLE").select(
        stage_one_text(F.col("x")).alias("a"), report_text(F.col("x")).alias("b"), round2(F.col("x")).alias("r")
    ).first()
    assert (row.a, row.b, row.r) == (stage_one, report, rounded)


def test_negative_zero_keeps_its_sign(spark):
    r = spark.createDataFrame([(-0.004,)], "x DOUBLE").select(round2(F.col("x")).alias("r")).first().r
    assert r == 0 and math.copysign(1.0, r) == -1.0


def test_half_even_on_binary_value_not_half_up(spark):
    xs = [0.125, 0.375, 0.625, 0.875, 1.005, 2.345]
    got = [r.r for r in spark.createDataFrame([(x,) for x in xs], "x DOUBLE").select(round2(F.col("x")).alias("r")).collect()]
    expected = [float(f"{x:.2f}") for x in xs]
    assert got == expected
