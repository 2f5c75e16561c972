"""Versions of the monthly profile as late files change it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import KEY, PROFILE_COLUMNS
from .profile import profile_from_totals, profile_totals, total_columns


def profile_versions(obs: DataFrame, landed: str = "landed") -> DataFrame:
    """Each monthly profile with the dates from and to which it held.

    ``obs`` are readings for the profile with the date they landed. They are added
    up per station-month and date first; the totals up to a date then give that
    date's profile, and a date on which no value changes starts no version.
    ``valid_to`` is the next version's first date, null for the latest. A
    station-month has at most one row per landing date in a task.
    """
    by_date = profile_totals(obs, [*KEY, landed])
    dates = Window.partitionBy(*KEY).orderBy(landed)
    up_to = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = by_date.select(*KEY, landed, *[F.sum(c).over(up_to).alias(c) for c in total_columns()])
    profiles = profile_from_totals(summed, [*KEY, landed])
    values = F.struct(*[(F.col(c) + 0.0).alias(c) for c in PROFILE_COLUMNS])  # -0 is 0
    before = F.lag("_values").over(dates)
    changed = profiles.withColumn("_values", values).withColumn("_new", ~F.col("_values").eqNullSafe(before)).filter("_new")
    return changed.select(
        *KEY, F.col(landed).alias("valid_from"), F.lead(landed).over(dates).alias("valid_to"), *PROFILE_COLUMNS
    )
