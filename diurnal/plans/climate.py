"""Ready-made climate queries over a folder of archive tables.

Each function takes a SparkSession and the folder holding the parquet tables
(see ``queries``) and returns a DataFrame. Tables that a query writes go under a
fresh folder in the session's shared work folder unless a path is given.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import daily_temperatures, history, normals, parameters, plausibility
from ..operators.lines import classify_lines
from ..operators.profile import profile_totals
from ..operators.readings import assign_day_section, derive_time_parts, latest_versions
from ..operators.station_reports import clock_hour
from ..operators.surroundings import nearest_stations
from ..functions.stamps import hour_of
from ..session import fresh_path
from ..sources import tables
from ..spec import KEY, LineStatus
from . import jobs

FIRST_FORECAST_DAY = datetime.date(2024, 1, 1)


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted archive lines with every parameter, missing ones null."""
    lines = classify_lines(tables.reading_lines(spark, folder), header=F.col("line_no") == 1)
    return lines.filter(F.col("status") == LineStatus.ACCEPTED).withColumns(parameters.parameter_columns())


def parameter_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics of every parameter in the archive, pressures and snow included."""
    return parameters.parameter_statistics(_accepted(spark, folder).select(*KEY, *parameters.PARAMETERS))


def hourly_station_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Archive and feed as one stored table of hourly values, for later jobs to read.

    Written at ``output``, by year and in order of station and time. Unreadable
    lines go to ``<output>_quarantine``, records of either source whose stamp gives
    no time to ``<output>_untimed``. The archive is read once.
    """
    output = output or fresh_path(spark, "hourly")
    quarantine, untimed = f"{output}_quarantine", f"{output}_untimed"
    jobs.require_absent(spark, output, quarantine, untimed)
    place = ["source", "file_name", "line_no", "obs_id", "station", "stamp"]
    columns = [*place, "hour", "arrived", *parameters.PARAMETERS]

    lines = jobs.accepted_and_quarantine(
        tables.reading_lines(spark, folder), quarantine, ["file_name", "line_no", "station", "stamp", "hour", "file_modified"],
        {f"p_{name}": value for name, value in parameters.parameter_columns().items()},
    )
    archive = lines.withColumnsRenamed({"file_modified": "arrived", **{f"p_{name}": name for name in parameters.PARAMETERS}})
    archive = archive.withColumns({"source": F.lit("archive"), "obs_id": F.lit(None).cast("bigint")})
    feed = parameters.feed_parameters(tables.readings(spark, folder)).withColumnRenamed("received_at", "arrived").withColumns({
        "source": F.lit("feed"), "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint"), "hour": hour_of(F.col("stamp")),
    })
    records = archive.select(*columns).union(feed.select(*columns))

    records.filter(clock_hour(F.col("stamp"), F.col("hour")).isNull()).select(*place).write.parquet(untimed)
    hours = parameters.hourly_values(records)
    by_year = hours.withColumn("year", F.year("time")).repartitionByRange("year", "station", "time").sortWithinPartitions("year", "station", "time")
    by_year.write.partitionBy("year").parquet(output)
    return spark.read.schema(by_year.schema).parquet(output).select(*hours.columns)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each monthly profile, with the dates between which it held."""
    lines = tables.reading_lines(spark, folder).withColumn("landed", F.to_date("file_modified"))
    return history.profile_versions(jobs.archive_observations(lines, keep=["landed"]))


def quality_controlled_profile(spark: SparkSession, folder: str, removed: str | None = None) -> DataFrame:
    """Monthly means of the feed without implausible values; each removed value
    is written to ``removed`` with its message, measure and reasons."""
    removed = removed or fresh_path(spark, "removed-values")
    jobs.require_absent(spark, removed)
    feed = parameters.feed_parameters(latest_versions(tables.readings(spark, folder)))
    judged = plausibility.judge_values(assign_day_section(derive_time_parts(feed))).checkpoint()
    judged.filter(F.size("reasons") > 0).write.parquet(removed)
    return plausibility.profile_of_kept(judged)


def _monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profile_totals(jobs.archive_observations(tables.reading_lines(spark, folder))).checkpoint()


def _neighbours(spark: SparkSession, folder: str, totals: DataFrame) -> DataFrame:
    reporting = totals.select("station").distinct()
    return nearest_stations(tables.stations(spark, folder).join(reporting, "station", "left_semi"))


def gap_filled_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve values of each monthly profile, those without readings estimated."""
    totals = _monthly_totals(spark, folder)
    return normals.fill_gaps(normals.values_with_normals(totals).checkpoint(), _neighbours(spark, folder, totals))


def area_temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's temperature departs from normal over the whole area."""
    return normals.area_temperature(normals.values_with_normals(_monthly_totals(spark, folder)), tables.stations(spark, folder))


def station_break_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The month in which each station most likely jumped against its neighbours."""
    totals = _monthly_totals(spark, folder)
    return normals.station_breaks(normals.values_with_normals(totals).checkpoint(), _neighbours(spark, folder, totals))


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return daily_temperatures.daily_temperatures(_accepted(spark, folder).select("station", "stamp", "temperature"))


def temperature_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Heat and cold waves: runs of days extreme for the station and time of year."""
    return daily_temperatures.temperature_waves(_days(spark, folder))


def next_day_high_forecast(spark: SparkSession, folder: str, first_day: datetime.date = FIRST_FORECAST_DAY) -> DataFrame:
    """Forecasts of each station's high one day ahead, beside what was measured."""
    return daily_temperatures.forecast_highs(_days(spark, folder), first_day)
