"""Defaults and schemas shared by every job.

The archive format is positional: whitespace-separated tokens with one header
line per file. The constants below describe that format and the profile that
is computed from it; operators take them as parameters with these defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Token positions (0-based) in an archive line.
STATION_TOKEN = 0
STAMP_TOKEN = 2
TEMPERATURE_TOKEN = 3
DEW_POINT_TOKEN = 4
WIND_SPEED_TOKEN = 12
MIN_TOKENS = 13  # a line must reach the wind speed token

# The three measures, their missing-value markers and their short codes in
# profile column names (average temperature, dew point, wind speed).
MEASURES = ("temperature", "dew_point", "wind_speed")
MISSING_MARKERS = {"temperature": 9999.9, "dew_point": 9999.9, "wind_speed": 999.9}
MEASURE_CODES = {"temperature": "at", "dew_point": "ad", "wind_speed": "aw"}

# Sections of the day, inclusive hour ranges; any other hour is section 4.
SECTION_HOURS = ((1, 5, 11), (2, 12, 17), (3, 18, 23))
OTHER_SECTION = 4
SECTIONS = (1, 2, 3, 4)

# Fill value for a measure with no valid reading and for an absent section.
FILL = 0.0

# Number patterns of the two text outputs: stage one has no integer digit for
# values below one (".50"), the report at least two ("05.00").
SECTION_MEANS_PATTERN = "#.00"
REPORT_PATTERN = "#00.00"

# Header line written atop every report file: key half, a tab, value half.
REPORT_HEADER_KEY = "STN--- YEAR MN"
REPORT_HEADER_VALUES = "S1_AT S1_AD S1_AW S2_AT S2_AD S2_AW S3_AT S3_AD S3_AW S4_AT S4_AD S4_AW"

KEY = ("station", "year", "month")


def profile_columns() -> list[str]:
    """The 12 profile columns in report order: s1_at, s1_ad, s1_aw, ... s4_aw."""
    return [f"s{s}_{MEASURE_CODES[m]}" for s in SECTIONS for m in MEASURES]


PROFILE_COLUMNS = tuple(profile_columns())
AVG_COLUMNS = tuple(f"avg_{m}" for m in MEASURES)


@dataclass(frozen=True)
class LineStatus:
    """Classes an archive line can fall in."""

    HEADER = "header"
    DROPPED = "dropped"
    UNREADABLE = "unreadable"
    ACCEPTED = "accepted"


SECTION_MEANS_SCHEMA = (
    "station STRING, year STRING, month STRING, section INT, "
    "avg_temperature DOUBLE, avg_dew_point DOUBLE, avg_wind_speed DOUBLE"
)
PROFILE_SCHEMA = "station STRING, year STRING, month STRING, " + ", ".join(
    f"{c} DOUBLE" for c in PROFILE_COLUMNS
)
