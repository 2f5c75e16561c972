"""Reports per station: climate by month, silences, archive against feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import round2
from ..functions.stamps import month_text, year_text
from ..spec import KEY, MEASURES
from .profile import mean_of


def day_text(stamp: Column) -> Column:
    """What stands before the first '_' of a stamp, with no calendar check."""
    return F.substring_index(stamp, "_", 1)


def dated_day(stamp: Column) -> Column:
    """The day text of a stamp, or its first six characters where the day text
    is shorter: one text that tells the day text, the year and the month."""
    day = day_text(stamp)
    return F.when(F.length(day) < 6, F.substring(stamp, 1, 6)).otherwise(day)


def calendar_day(stamp: Column) -> Column:
    """The stamp's day as a DATE; null unless eight digits name a calendar date."""
    day = day_text(stamp)
    date = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2)).try_cast("date")
    return F.when(day.rlike("^[0-9]{8}$"), date)


def clock_hour(stamp: Column, hour: Column) -> Column:
    """Whole hours since 1970 of a stamp; null without a calendar date or an
    hour from 0 to 24. Hour 24 is the next midnight."""
    return F.when(hour.between(0, 24), F.unix_date(calendar_day(stamp)).cast("bigint") * 24 + hour)


def clock_time(hours: Column) -> Column:
    """Hours since 1970 as a time without time zone."""
    midnight = F.date_from_unix_date(F.floor(hours / 24).cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.pmod(hours, F.lit(24)).cast("int"))


def monthly_climate(obs: DataFrame) -> DataFrame:
    """Mean daily high and low and the month's extremes with their days.

    ``obs`` holds the key columns, ``stamp`` and the masked measures. Readings
    are reduced to one row per day first, so repeats change nothing and each
    day weighs the same. Of several days with an extreme the first in byte
    order is named; columns without a valid value are null.
    """
    days = obs.groupBy(*KEY, day_text(F.col("stamp")).alias("day")).agg(
        F.max("temperature").alias("high"), F.min("temperature").alias("low"), F.max("wind_speed").alias("wind")
    )

    def first_least(value: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct(value.alias("value"), "day")))

    found = days.groupBy(*KEY).agg(
        F.count("high").alias("days"),
        round2(mean_of(F.col("high"))).alias("avg_high"), round2(mean_of(F.col("low"))).alias("avg_low"),
        first_least(-F.col("high")).alias("_high"), first_least(F.col("low")).alias("_low"), first_least(-F.col("wind")).alias("_wind"),
    )
    return found.select(
        *KEY, "days", "avg_high", "avg_low",
        (-F.col("_high.value")).alias("highest"), F.col("_high.day").alias("highest_day"),
        F.col("_low.value").alias("lowest"), F.col("_low.day").alias("lowest_day"),
        (-F.col("_wind.value")).alias("max_wind"), F.col("_wind.day").alias("max_wind_day"),
    )


def reporting_gaps(obs: DataFrame, longer_than: int = 24) -> DataFrame:
    """Silences of a station of more than ``longer_than`` (at least 24) hours.

    ``obs`` holds ``station``, ``stamp`` and ``hour``. Stamps without a calendar
    date or an hour from 0 to 24 are passed over; hour 24 is the next midnight.
    No such silence lies within a day, so each day's first and last report are
    enough, and a station's sorted rows are as few as its days.
    """
    at = clock_hour(F.col("stamp"), F.col("hour"))
    hours = obs.select("station", at.alias("at")).filter("at is not null")
    days = hours.groupBy("station", F.floor(F.col("at") / 24).alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy("station").orderBy("day"))
    gaps = days.withColumn("before", before).withColumn("hours", F.col("first") - F.col("before")).filter(F.col("hours") > longer_than)

    return gaps.select("station", clock_time(F.col("before")).alias("gap_start"), clock_time(F.col("first")).alias("gap_end"), "hours")


def reconcile(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Hours that only one of two sources has, and hours where they disagree.

    Both hold ``station``, ``stamp``, ``hour`` and the masked measures. An
    hour of a station counts once; it differs if no row of one source equals
    any of the other in all measures. Rows are reduced to distinct values and
    then to hours by partial aggregation, without a join. Both shuffles carry
    nearly every reading, so year and month are cut from the day afterwards.
    """
    slot = ["station", "day", "hour"]

    def rows(source: DataFrame, is_archive: bool) -> DataFrame:
        sides = F.lit(is_archive).alias("archive"), F.lit(not is_archive).alias("feed")
        return source.select("station", dated_day(F.col("stamp")).alias("day"), "hour", *MEASURES, *sides)

    sides = F.max("archive").alias("archive"), F.max("feed").alias("feed")
    values = rows(archive, True).union(rows(feed, False)).groupBy(*slot, *MEASURES).agg(*sides)
    slots = values.groupBy(*slot).agg(*sides, F.max(F.col("archive") & F.col("feed")).alias("equal"))
    months = slots.withColumns({"year": year_text(F.col("day")), "month": month_text(F.col("day"))})
    kinds = {"archive_only": "not feed", "feed_only": "not archive", "in_both": "archive and feed", "differing": "archive and feed and not equal"}
    return months.groupBy(*KEY).agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in kinds.items()])
