"""Column-level building blocks: tokens, stamps, numbers and formats."""

from .numbers import (
    exact,
    format_pattern,
    mean,
    parse_decimal,
    parse_int32,
    report_text,
    round2,
    stage_one_text,
)
from .stamps import day_section, has_hour_piece, hour_of, month_text, year_month_text, year_text
from .text import strip_line_break, token, tokenize, trim_controls

__all__ = [
    "day_section",
    "exact",
    "format_pattern",
    "has_hour_piece",
    "hour_of",
    "mean",
    "month_text",
    "parse_decimal",
    "parse_int32",
    "report_text",
    "round2",
    "stage_one_text",
    "strip_line_break",
    "token",
    "tokenize",
    "trim_controls",
    "year_month_text",
    "year_text",
]
