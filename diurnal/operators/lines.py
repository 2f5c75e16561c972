"""Archive lines to typed readings.

One set of line rules serves every text job. A line is trimmed of control
characters, split on whitespace runs, and falls in one class:

* ``header``: the first line of its file, whatever it holds;
* ``dropped``: fewer than 3 tokens, or a stamp under 6 characters or with no
  piece after an '_' (dropped silently);
* ``unreadable``: the hour piece is not a 32-bit integer, the line has fewer
  than 13 tokens, or a measure is not a finite decimal number (quarantined,
  or fatal in strict mode);
* ``accepted``: everything else; it gives one reading, missing markers kept.

The tokens are computed once per line behind a generator, so the filters
that select a class cannot be pushed below the split and repeat it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.stamps import has_hour_piece, hour_of, month_text, year_text
from ..functions.text import token
from .columns import TOKENS, computed_once, with_tokens
from ..spec import (
    DEW_POINT_TOKEN,
    MIN_TOKENS,
    STAMP_TOKEN,
    STATION_TOKEN,
    TEMPERATURE_TOKEN,
    WIND_SPEED_TOKEN,
    LineStatus,
)

ON_ERROR_MODES = ("fail", "drop")


def classify_lines(
    lines: DataFrame,
    value: str = "value",
    header: Column | None = None,
) -> DataFrame:
    """Parse and classify archive lines.

    Adds ``tokens`` (the leading tokens; the last one holds the rest of the
    line), ``station``, ``stamp``, ``year``, ``month``, ``hour``, the three
    measures (DOUBLE, markers kept), ``status`` and ``reason``. ``header``
    marks the lines to class as file headers (e.g. ``col("line_no") == 1``);
    leave it out for text whose headers were already removed on read.
    """
    df = with_tokens(lines, value, limit=MIN_TOKENS + 1)
    t = F.col(TOKENS)
    stamp = token(t, STAMP_TOKEN)
    # The fields are columns of their own step, so that the class and the
    # reason look at parsed values. Parsing the tokens again for each check
    # makes the generated method too large for the JVM to compile.
    fields = df.select(
        "*",
        token(t, STATION_TOKEN).alias("station"),
        stamp.alias("stamp"),
        year_text(stamp).alias("year"),
        month_text(stamp).alias("month"),
        hour_of(stamp).alias("hour"),
        parse_decimal(token(t, TEMPERATURE_TOKEN)).alias("temperature"),
        parse_decimal(token(t, DEW_POINT_TOKEN)).alias("dew_point"),
        parse_decimal(token(t, WIND_SPEED_TOKEN)).alias("wind_speed"),
    )

    n = F.coalesce(F.size(t), F.lit(0))
    no_hour = F.col("hour").isNull()
    is_header = F.coalesce(header, F.lit(False)) if header is not None else F.lit(False)
    no_stamp = (n < 3) | ~has_hour_piece(F.col("stamp"))
    status = (
        F.when(is_header, F.lit(LineStatus.HEADER))
        .when(no_stamp, F.lit(LineStatus.DROPPED))
        .when(no_hour | (n < MIN_TOKENS), F.lit(LineStatus.UNREADABLE))
        .when(
            F.col("temperature").isNull() | F.col("dew_point").isNull() | F.col("wind_speed").isNull(),
            F.lit(LineStatus.UNREADABLE),
        )
        .otherwise(F.lit(LineStatus.ACCEPTED))
    )
    reason = (
        F.when(is_header, F.lit("first line of the file"))
        .when(n < 3, F.lit("fewer than 3 tokens"))
        .when(F.length("stamp") < 6, F.lit("stamp shorter than 6 characters"))
        .when(no_stamp, F.lit("stamp has no hour piece"))
        .when(no_hour, F.lit("hour is not a 32-bit integer"))
        .when(n < MIN_TOKENS, F.lit(f"fewer than {MIN_TOKENS} tokens"))
        .when(F.col("temperature").isNull(), F.lit("temperature is not a finite number"))
        .when(F.col("dew_point").isNull(), F.lit("dew point is not a finite number"))
        .when(F.col("wind_speed").isNull(), F.lit("wind speed is not a finite number"))
    )
    parsed = fields.select("*", status.alias("status"), reason.alias("reason"))
    return computed_once(parsed, "status").select(*parsed.columns)


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")


def accepted_only(classified: DataFrame, on_error: str = "drop", where: Column | None = None) -> DataFrame:
    """Keep accepted lines. With ``on_error="fail"`` the first unreadable
    line stops the job, naming its place (``where``, e.g. file and line)."""
    _check_mode(on_error)
    accepted = F.col("status") == LineStatus.ACCEPTED
    if on_error == "drop":
        return classified.filter(accepted)
    place = where if where is not None else F.lit("?")
    fail = F.raise_error(F.concat(F.lit("unreadable archive line at "), place, F.lit(": "), F.col("reason")))
    return classified.filter(F.when(F.col("status") == LineStatus.UNREADABLE, fail).otherwise(accepted))


def archive_place(file_name: str = "file_name", line_no: str = "line_no") -> Column:
    """'file:line' text naming where a line sits."""
    return F.concat_ws(":", F.col(file_name), F.col(line_no).cast("string"))


def extract_observations(
    lines: DataFrame,
    on_error: str = "drop",
    header: Column | None = None,
    value: str = "value",
) -> DataFrame:
    """Accepted lines as typed readings: file_name, line_no, station, stamp
    and the three measures as DOUBLE, missing markers kept as values.

    ``lines`` carries ``file_name``, ``line_no`` and ``value``. Header lines
    (by default ``line_no == 1``) are skipped; dropped lines give no row;
    unreadable lines are left out (``"drop"``) or fail the job (``"fail"``).
    """
    if header is None:
        header = F.col("line_no") == 1
    classified = classify_lines(lines, value=value, header=header)
    return accepted_only(classified, on_error, archive_place()).select(
        "file_name", "line_no", "station", "stamp", "temperature", "dew_point", "wind_speed"
    )


def filter_malformed(
    lines: DataFrame,
    on_error: str = "fail",
    header: Column | None = None,
    value: str = "value",
) -> DataFrame:
    """Keep the lines that carry a usable reading, unchanged.

    Same columns as the input. Header and dropped lines give no row;
    unreadable lines fail the job by default or are left out with
    ``on_error="drop"`` (write them with :func:`unreadable_lines`).
    Running it on its own output returns that output unchanged.
    """
    if header is None:
        header = F.col("line_no") == 1 if "line_no" in lines.columns else None
    classified = classify_lines(lines, value=value, header=header)
    where = archive_place() if {"file_name", "line_no"} <= set(lines.columns) else F.col(value)
    return accepted_only(classified, on_error, where).select(*lines.columns)


def rejected_lines(
    lines: DataFrame, header: Column | None = None, value: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Every line that does not become a reading, with status and reason.

    Columns: file_name, line_no, status ('header', 'dropped' or
    'unreadable'), value (unchanged) and reason, then the input columns
    named in ``keep``.
    """
    if header is None:
        header = F.col("line_no") == 1
    classified = classify_lines(lines, value=value, header=header)
    return classified.filter(F.col("status") != LineStatus.ACCEPTED).select(
        "file_name", "line_no", "status", F.col(value).alias("value"), "reason", *keep
    )


def unreadable_lines(
    lines: DataFrame, header: Column | None = None, value: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """The quarantine: unreadable lines with file name, line number and reason."""
    return rejected_lines(lines, header, value, keep).filter(F.col("status") == LineStatus.UNREADABLE)
