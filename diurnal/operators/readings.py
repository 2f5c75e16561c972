"""Operators over typed readings: time parts, sections, masking, versions.

A reading row carries ``station``, ``stamp`` (``yyyyMMdd_H``) and the three
measures. Readings come either from archive lines (see ``lines``) or from the
typed reading feed, where measures can also be null and messages can be
redelivered or corrected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stamps import day_section, has_hour_piece, hour_of, hour_text, month_text, year_text
from ..spec import MEASURES, MISSING_MARKERS

STAMP_STATUS_NO_STAMP = "no_stamp"
STAMP_STATUS_DROPPED = "dropped"
STAMP_STATUS_UNREADABLE = "unreadable"


def stamp_status(stamp: Column) -> Column:
    """Why a stamp cannot place a reading, or null when it can."""
    return (
        F.when(stamp.isNull(), F.lit(STAMP_STATUS_NO_STAMP))
        .when(~has_hour_piece(stamp), F.lit(STAMP_STATUS_DROPPED))
        .when(hour_of(stamp).isNull(), F.lit(STAMP_STATUS_UNREADABLE))
    )


def usable_stamp(stamp: Column) -> Column:
    """True when the stamp gives a year, month and 32-bit hour. The
    explicit null test reaches the parquet scan as a pushed filter."""
    return stamp.isNotNull() & has_hour_piece(stamp) & hour_of(stamp).isNotNull()


def derive_time_parts(readings: DataFrame, stamp: str = "stamp", keep: Sequence[str] | None = None) -> DataFrame:
    """Rows with a usable stamp, plus ``year``, ``month`` (text) and ``hour`` (INT).

    ``keep`` lists the input columns to keep (all of them by default).
    Rows whose stamp is null, short, without an hour piece or with a
    non-integer hour give no row.
    """
    s = F.col(stamp)
    cols = list(readings.columns if keep is None else keep)
    return readings.filter(usable_stamp(s)).select(
        *cols,
        year_text(s).alias("year"),
        month_text(s).alias("month"),
        hour_of(s).alias("hour"),
    )


def assign_day_section(df: DataFrame, hour: str = "hour") -> DataFrame:
    """Add ``section``: 1 for hours 5-11, 2 for 12-17, 3 for 18-23, else 4."""
    return df.withColumn("section", day_section(F.col(hour)))


def mask_missing(df: DataFrame, markers: Mapping[str, float] = MISSING_MARKERS) -> DataFrame:
    """Replace each measure's missing marker with null, keeping the row.

    Markers compare as doubles, so '9999.90' is missing too; a marker of
    one measure is a valid value of another.
    """
    out = df
    for measure, marker in markers.items():
        out = out.withColumn(measure, F.nullif(F.col(measure), F.lit(float(marker))))
    return out


def validate_readings(readings: DataFrame) -> DataFrame:
    """Feed rows whose stamp cannot place them, with ``status``: 'no_stamp',
    'dropped' or 'unreadable'. Columns: obs_id, station, stamp, status."""
    status = stamp_status(F.col("stamp"))
    return readings.select("obs_id", "station", "stamp", status.alias("status")).filter(
        F.col("status").isNotNull()
    )


def distinct_readings(readings: DataFrame, key: str = "obs_id") -> DataFrame:
    """One row per message id. Copies of an id are identical rows, so this
    is a distinct over all columns: a hash aggregation whose map side
    already collapses copies, with no string aggregate buffers."""
    return readings.distinct()


def latest_versions(
    readings: DataFrame,
    key: Sequence[str] = ("station", "stamp"),
    order: Sequence[str] = ("received_at", "obs_id"),
) -> DataFrame:
    """The current version per key: greatest ``order`` tuple wins.

    An aggregation of ``max(struct(order..., row...))`` per key, so the
    latest row is picked with partial aggregation and no sort or window;
    exact copies collapse to one row. Rows with a null key are left out.
    """
    key = list(key)
    rest = [c for c in readings.columns if c not in key]
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    filt = F.lit(True)
    for k in key:
        filt = filt & F.col(k).isNotNull()
    agg = readings.filter(filt).groupBy(*key).agg(F.max(ordered).alias("_v"))
    return agg.select(*[F.col(k) for k in key], *[F.col("_v")[c].alias(c) for c in rest]).select(*readings.columns)


def section_readings(readings: DataFrame, keep: Sequence[str] = ("station",)) -> DataFrame:
    """Feed rows ready for the profile: usable stamps, time parts, section,
    measures masked (null or marker means missing)."""
    parts = derive_time_parts(readings, keep=[*keep, *MEASURES])
    return mask_missing(assign_day_section(parts))


__all__ = [
    "assign_day_section",
    "derive_time_parts",
    "distinct_readings",
    "hour_text",
    "latest_versions",
    "mask_missing",
    "section_readings",
    "stamp_status",
    "usable_stamp",
    "validate_readings",
]
