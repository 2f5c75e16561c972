"""Column expressions over the reading stamp ``yyyyMMdd_H``.

Time parts are sliced from the text with no calendar check: month '13' or
hour 24 pass as they are, and no time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import OTHER_SECTION, SECTION_HOURS
from .numbers import parse_int32

# A stamp carries an hour piece when some '_' is followed by a non-'_'.
HOUR_PIECE = "_[^_]"
MIN_STAMP_LENGTH = 6


def has_hour_piece(stamp: Column) -> Column:
    """True when the stamp is long enough and has a piece after an '_'.

    Null stamps give false, so callers can negate the result safely.
    """
    ok = (F.length(stamp) >= MIN_STAMP_LENGTH) & stamp.rlike(HOUR_PIECE)
    return F.coalesce(ok, F.lit(False))


def year_text(stamp: Column) -> Column:
    """Characters 1-4, leading zeros kept."""
    return F.substring(stamp, 1, 4)


def month_text(stamp: Column) -> Column:
    """Characters 5-6, leading zeros kept."""
    return F.substring(stamp, 5, 2)


def year_month_text(stamp: Column) -> Column:
    """Characters 1-6, ``yyyyMM``."""
    return F.substring(stamp, 1, 6)


def hour_text(stamp: Column) -> Column:
    """Text between the first and the second '_' (or the end)."""
    return F.get(F.split(stamp, "_", 3), 1)


def hour_of(stamp: Column) -> Column:
    """The hour as INT; null when the hour piece is not a 32-bit integer."""
    return parse_int32(hour_text(stamp))


def day_section(hour: Column) -> Column:
    """Section 1 for hours 5-11, 2 for 12-17, 3 for 18-23, 4 for any other."""
    expr = None
    for section, low, high in SECTION_HOURS:
        cond = hour.between(low, high)
        expr = F.when(cond, F.lit(section)) if expr is None else expr.when(cond, F.lit(section))
    return expr.otherwise(F.lit(OTHER_SECTION))
