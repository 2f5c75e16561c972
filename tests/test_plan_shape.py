"""Plan shape: built-in expressions only, pruned scans, few shuffles."""

from __future__ import annotations

import os

from diurnal.operators.lines import extract_observations
from diurnal.plans import queries
from diurnal.plans.jobs import totals_with_quarantine
from diurnal.sources import tables

from .conftest import lines_df


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def keyed_exchanges(plan):
    """Shuffles on result keys (spreading a small input by its line key is
    not one of them)."""
    return [
        line for line in plan.split("\n")
        if ("Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line)
        and "hashpartitioning(file_name" not in line
    ]


def test_profile_is_one_shuffle_and_no_python(spark, data_dir):
    df = queries.monthly_profile_rows(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert len(keyed_exchanges(df._jdf.queryExecution().optimizedPlan().toString())) == 0
    assert len(keyed_exchanges(plan)) == 1
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "value" in read and "file_modified" not in read


def test_feed_profile_prunes_columns_and_pushes_filters(spark, data_dir):
    df = queries.monthly_profile_from_readings(spark, os.path.join(data_dir, "sf0.01"))
    plan = physical(df)
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(stamp)" in plan


def test_tokens_are_split_once_per_line(spark, data_dir):
    plan = physical(extract_observations(tables.reading_lines(spark, os.path.join(data_dir, "sf0.01")), on_error="drop"))
    assert plan.count("split(trim(") == 1


def largest_generated_method(spark, query):
    """Bytes of the largest method in the code that Spark generates for ``query()``."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = query()._jdf.queryExecution().executedPlan()
        debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$").__getattr__("MODULE$")
        stages = debug.codegenStringSeq(plan)
        return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_archive_pass_is_small_enough_to_be_compiled(spark):
    """The JVM only interprets methods over 8000 bytes, many times slower."""
    lines = lines_df(spark, ["100 x 20060101_5 10.0 1.0 x x x x x x x 2.0"])
    assert 0 < largest_generated_method(spark, lambda: totals_with_quarantine(lines)) < 8000


def test_a_reading_updates_the_totals_of_its_own_section_only(spark):
    lines = lines_df(spark, ["100 x 20060101_5 10.0 1.0 x x x x x x x 2.0"])
    plan = physical(totals_with_quarantine(lines))
    assert "FILTER (WHERE (section" in plan
    assert "CASE WHEN (section" not in plan


def test_reconciliation_shuffles_readings_without_year_and_month(spark, data_dir):
    """Only the last of its shuffles, over counted hours, is by month."""
    df = queries.archive_feed_reconciliation(spark, os.path.join(data_dir, "sf0.01"))
    by_month = [line for line in keyed_exchanges(physical(df)) if "year#" in line]
    assert len(by_month) == 1
