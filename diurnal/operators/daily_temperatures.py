"""Daily highs and lows of a station: heat and cold waves, and a forecast."""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .station_reports import calendar_day

#: A wave lasts at least this many days.
WAVE_DAYS = 3
#: Of ten days of a calendar month, this many lie within its limit.
USUAL_TENTHS = 9
#: Highs beyond these (degrees F) have never been measured; the model isn't taught by them.
POSSIBLE_HIGHS = (-150.0, 150.0)


def daily_temperatures(obs: DataFrame) -> DataFrame:
    """High and low per station and calendar day of ``obs`` (``station``,
    ``stamp`` and the masked temperature), where there is a valid one."""
    days = obs.select("station", calendar_day(F.col("stamp")).alias("day"), "temperature").filter("day is not null and temperature is not null")
    return days.groupBy("station", "day").agg(F.max("temperature").alias("high"), F.min("temperature").alias("low"))


def temperature_waves(days: DataFrame, least_days: int = WAVE_DAYS, tenths: int = USUAL_TENTHS) -> DataFrame:
    """Runs of successive days that are hotter or colder than usual.

    A day is hot if its high lies above the station's limit for the calendar
    month: the least high that ``tenths`` of ten such days don't exceed. Cold days
    mirror this with lows. The days of one station and calendar month, over all
    years, are one list.
    """
    # Cold is heat with the sign turned.
    kinds = F.array(F.struct(F.lit("heat").alias("kind"), F.col("high").alias("value")), F.struct(F.lit("cold").alias("kind"), (-F.col("low")).alias("value")))
    values = days.select("station", "day", F.inline(kinds))
    lists = values.groupBy("station", "kind", F.month("day").alias("month")).agg(
        F.sort_array(F.collect_list(F.struct("value", "day"))).alias("days")
    )
    usual = F.expr(f"({tenths} * size(days) + 9) div 10").cast("int")
    limit = F.element_at("days", usual)["value"]
    extreme = lists.withColumn("limit", limit).select("station", "kind", "limit", F.inline("days")).filter("value > limit")

    order = Window.partitionBy("station", "kind").orderBy("day")
    runs = extreme.withColumn("run", F.unix_date("day") - F.row_number().over(order))
    waves = runs.groupBy("station", "kind", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"), F.max("value").alias("value")
    )
    signed = F.when(F.col("kind") == "cold", -F.col("value")).otherwise(F.col("value"))
    return waves.filter(F.col("days") >= least_days).select("station", "kind", "first_day", "last_day", "days", signed.alias("extreme"))


def forecast_highs(days: DataFrame, first_day: datetime.date) -> DataFrame:
    """Each station's high one day ahead, from ``first_day`` on.

    A linear model of the high before, the means of the last days and weeks, and
    the season. It is fitted on the days before ``first_day`` only, and a forecast
    uses no reading of its own day or later. Stations without earlier readings
    have the same inputs, so they get forecasts too; without any day to learn from
    the forecast is the high before.
    """
    number = F.unix_date("day")
    order = Window.partitionBy("station").orderBy(number)

    def recent(length: int) -> Column:
        return F.avg("high").over(order.rangeBetween(-length, -1))

    year = 2 * F.pi() * F.dayofyear("day") / 365.25
    inputs = {"previous": F.max("high").over(order.rangeBetween(-1, -1)), "days3": recent(3), "days10": recent(10), "days40": recent(40)}
    inputs |= {"season_sin": F.sin(year), "season_cos": F.cos(year)}
    rows = days.select("station", "day", F.col("high").alias("actual"), *[value.alias(name) for name, value in inputs.items()])
    rows = rows.filter("previous is not null").checkpoint()

    possible = F.lit(True)
    for name in ("actual", "previous", "days3", "days10", "days40"):
        possible &= F.col(name).between(*POSSIBLE_HIGHS)
    earlier = rows.filter((F.col("day") < F.lit(first_day)) & possible)
    forecast = F.col("previous")
    if not earlier.isEmpty():
        taught = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(earlier)
        model = LinearRegression(featuresCol="inputs", labelCol="actual", solver="normal", regParam=1e-4).fit(taught)
        forecast = F.lit(round(float(model.intercept), 6))
        for name, weight in zip(inputs, model.coefficients):
            forecast += F.col(name) * round(float(weight), 6)
    return rows.filter(F.col("day") >= F.lit(first_day)).select("station", "day", F.round(forecast, 2).alias("forecast"), "actual", "previous")
