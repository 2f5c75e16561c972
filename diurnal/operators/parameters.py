"""Every measured field of an archive line, beyond the three of the profile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal, round2
from ..functions.text import token
from ..spec import KEY, MEASURES, MISSING_MARKERS
from .columns import TOKENS
from .profile import mean_of
from .station_reports import clock_hour, clock_time

# Position of each parameter in a line and the value that marks it as missing.
PARAMETERS = {
    "temperature": (3, 9999.9),
    "dew_point": (4, 9999.9),
    "sea_level_pressure": (5, 9999.9),
    "station_pressure": (6, 9999.9),
    "visibility": (7, 999.9),
    "gust": (8, 999.9),
    "precipitation": (9, 999.9),
    "snow_depth": (10, 999.9),
    "wind_speed": (12, 999.9),
}


def parameter_columns(tokens: str = TOKENS) -> dict[str, Column]:
    """A line's parameters as DOUBLE, null where missing or no finite number."""
    return {name: F.nullif(parse_decimal(token(F.col(tokens), at)), F.lit(marker)) for name, (at, marker) in PARAMETERS.items()}


def parameter_statistics(values: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Count, mean, deviation, extremes and exact median of each parameter per key.

    ``values`` holds the keys and the parameters. All nine have a row for every
    key; without a valid value all but ``valid`` is null. One shuffle of partial
    aggregates: the medians' buffers hold each different value once, with its count.
    """
    found = []
    for name in PARAMETERS:
        value = F.col(name)
        low, high = F.min(value), F.max(value)
        spread = F.when(F.count(value) > 1, F.when(low == high, F.lit(0.0)).otherwise(F.stddev_samp(value)))
        found.append(F.struct(
            F.lit(name).alias("parameter"), F.count(value).alias("valid"), round2(mean_of(value)).alias("mean"),
            spread.alias("std_dev"), low.alias("minimum"), F.median(value).alias("median"), high.alias("maximum"),
        ).alias(f"_{name}"))
    totals = values.groupBy(*keys).agg(*found)
    return totals.select(*keys, F.inline(F.array(*[f"_{name}" for name in PARAMETERS])))


def feed_parameters(feed: DataFrame, markers: Mapping[str, float] = MISSING_MARKERS) -> DataFrame:
    """The reading feed with all parameters: those it doesn't carry are null, as
    are markers, NaN and infinity."""
    def finite(m: str) -> Column:
        value = F.col(m)
        return F.when(~F.isnan(value) & (F.abs(value) < float("inf")) & (value != markers[m]), value)

    return feed.withColumns({name: finite(name) if name in MEASURES else F.lit(None).cast("double") for name in PARAMETERS})


def hourly_values(records: DataFrame) -> DataFrame:
    """One row per station and time: each parameter's latest arrived valid value.

    ``records`` holds ``station``, ``stamp``, ``hour``, ``arrived`` and the
    parameters. Of values that arrived together the greatest counts, so repeated
    records change nothing. Stamps that give no time are left out.
    """
    timed = records.withColumn("at", clock_hour(F.col("stamp"), F.col("hour"))).filter("at is not null")
    latest = [
        F.max(F.when(F.col(name).isNotNull(), F.struct("arrived", name)))[name].alias(name) for name in PARAMETERS
    ]
    return timed.groupBy("station", "at").agg(*latest).select("station", clock_time(F.col("at")).alias("time"), *PARAMETERS)
