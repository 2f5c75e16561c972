"""Departures of the monthly profile from a station's normals, and their uses:
filling gaps, the temperature of an area, breaks in a station's series.

A value is one section and measure of a station-month's profile, as from
``surroundings.profile_values``; only values with a valid reading exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import KEY
from .analysis import rollup_totals
from .surroundings import located, profile_values

SLOT = ["year", "month", "section", "measure"]
#: Degrees of latitude and longitude that a cell of the area mean spans.
CELL_DEGREES = 5
#: A series needs this many months before a break is sought in it.
LEAST_MONTHS = 12


def values_with_normals(monthly_totals: DataFrame) -> DataFrame:
    """All twelve values of each station-month beside the ``normal`` of the
    station's calendar month, with ``departure`` as their difference; null where
    no valid reading stands behind them."""
    monthly = profile_values(monthly_totals, absent=True)
    long_term = profile_values(rollup_totals(monthly_totals, ["station", "month"]), ["station", "month"])
    normals = long_term.withColumnRenamed("value", "normal")
    both = monthly.join(normals, ["station", "month", "section", "measure"], "left")
    return both.select("station", *SLOT, "value", "normal", (F.col("value") - F.col("normal")).alias("departure"))


def around(departures: DataFrame, neighbours: DataFrame) -> DataFrame:
    """The plain mean of the neighbours' departures, where any has one."""
    theirs = departures.filter("departure is not null").withColumnRenamed("station", "neighbor")
    pairs = theirs.join(neighbours.select("station", "neighbor"), "neighbor")
    return pairs.groupBy("station", *SLOT).agg(F.avg("departure").alias("around"))


def fill_gaps(values: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Values without readings, estimated; measured ones stay as they are.

    ``values`` as from :func:`values_with_normals`. A missing value is the normal
    plus the mean departure of the neighbours that month ('estimated'), else the
    normal itself ('normal'), else null ('none'). Wind speeds stay at 0 or above.
    """
    both = values.join(around(values, neighbours), ["station", *SLOT], "left")
    estimate = F.round(F.col("normal") + F.col("around"), 4)
    estimate = F.when((F.col("measure") == "aw") & (estimate < 0), 0.0).otherwise(estimate)
    source = F.when(F.col("value").isNotNull(), "measured").when(estimate.isNotNull(), "estimated").when(F.col("normal").isNotNull(), "normal")
    return both.select(*KEY, "section", "measure", F.coalesce("value", estimate, "normal").alias("value"), F.coalesce(source, F.lit("none")).alias("source"))


def area_temperature(values: DataFrame, stations: DataFrame, degrees: int = CELL_DEGREES) -> DataFrame:
    """The area's mean temperature departure per month.

    A station counts once in its cell however many sections it has, and a cell
    once by its size however many stations it has, so clusters of stations weigh
    no more than lone ones; departures keep stations that open or close from
    shifting the mean. Stations without a location take no part.
    """
    # The pole belongs to the cells below it; 180 degrees east is 180 west.
    row = F.least(F.floor(F.col("latitude") / degrees), F.lit(90 // degrees - 1))
    column = F.floor(F.when(F.col("longitude") == 180, -180).otherwise(F.col("longitude")) / degrees)
    places = located(stations).select("station", row.alias("row"), column.alias("column"))
    temperature = values.filter("measure = 'at' and departure is not null")
    by_station = temperature.groupBy(*KEY).agg(F.avg("departure").alias("departure"))
    cells = by_station.join(places, "station").groupBy("year", "month", "row", "column").agg(
        F.count("*").alias("stations"), F.avg("departure").alias("departure")
    )
    size = F.cos(F.radians((F.col("row") + 0.5) * degrees))
    return cells.groupBy("year", "month").agg(
        F.sum("stations").alias("stations"), F.count("*").alias("cells"),
        F.round(F.sum(F.col("departure") * size) / F.sum(size), 8).alias("departure"),
    )


def station_breaks(values: DataFrame, neighbours: DataFrame, least_months: int = LEAST_MONTHS) -> DataFrame:
    """The month in which each station's series most likely jumped.

    The series is the station's monthly departure minus its neighbours', which
    takes the weather out of it. The standard normal homogeneity test compares the
    standardised means before and after every month; ``statistic`` is its greatest
    value, ``shift`` the difference of the two means in the measure's own unit. A
    task holds one series: a row per month.
    """
    relative = values.join(around(values, neighbours), ["station", *SLOT]).withColumn("relative", F.col("departure") - F.col("around"))
    months = relative.filter("relative is not null").groupBy("station", "measure", "year", "month").agg(F.round(F.avg("relative"), 6).alias("x"))

    series = Window.partitionBy("station", "measure")
    ordered = series.orderBy("year", "month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, k = F.col("months"), F.col("k")
    rows = months.select(
        "*", F.count("*").over(series).alias("months"), F.avg("x").over(series).alias("mean"), F.stddev_samp("x").over(series).alias("deviation"),
        (F.min("x").over(series) < F.max("x").over(series)).alias("varies"), F.row_number().over(ordered).alias("k"),
        F.lead(F.concat("year", "month")).over(ordered).alias("next_month"),
    ).filter((n >= least_months) & F.col("varies"))
    before = F.sum(F.col("x") - F.col("mean")).over(so_far)
    splits = rows.withColumn("above", before).filter(k < n)
    a, b = F.col("above") / k, -F.col("above") / (n - k)
    statistic = (k * a * a + (n - k) * b * b) / (F.col("deviation") * F.col("deviation"))
    best = F.max(F.struct(F.round(statistic, 6).alias("t"), (-k).alias("earliest"), "next_month", (b - a).alias("shift")))
    found = splits.groupBy("station", "measure", "months").agg(best.alias("best"), F.max(statistic).alias("statistic"))
    return found.select("station", "measure", "months", F.col("best.next_month").alias("break_month"), F.col("best.shift").alias("shift"), "statistic")
