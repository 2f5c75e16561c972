"""Number parsing, exact sums and the archive's rounding and formatting.

Rounding follows ``java.text.DecimalFormat``: half-even on the exact binary
value of the double, so 0.125 gives 0.12 and 0.025 gives 0.03. Spark's
``format_number`` with a pattern uses that class (in the US locale, so always
with a decimal point); ``round`` and ``bround`` do not match it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import REPORT_PATTERN, SECTION_MEANS_PATTERN

# A number as the archive's producers write it: optional sign, digits with an
# optional fraction (or a bare fraction) and an optional exponent, or the same
# in hexadecimal with a binary exponent; then an optional type suffix, which
# changes nothing. NaN and Infinity are not numbers.
DECIMAL_NUMBER = (
    r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?$"
)
# A 32-bit integer as text: optional sign, then digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Exact sums: a value that this type holds without loss is summed as a decimal;
# a larger or finer one is summed as the double it is, beside the exact sum.
EXACT_TYPE = "decimal(28,12)"
# Section totals as a table: six decimal places.
SUM_TYPE = "decimal(38,6)"
TOTAL_TYPE = "decimal(28,6)"

# From here on every double is a whole number.
_WHOLE = float(2**53)

_MAX_DOUBLE = 1.7976931348623157e308


def parse_decimal(text: Column) -> Column:
    """DOUBLE of a number token; null when not a finite number."""
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value)


def parse_int32(text: Column) -> Column:
    """INT of an integer token (leading zeros and '+' allowed); null otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def exact(value: Column) -> Column:
    """A double as a decimal for order-free sums; null where that would change it."""
    found = value.try_cast(EXACT_TYPE)
    return F.when(found.cast("double") == value, found)


def mean(total: Column, rest: Column, count: Column) -> Column:
    """Sum of the exact and the other values over the count; null when that is 0."""
    both = F.coalesce(total.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))
    return F.try_divide(both, count.cast("double"))


def format_pattern(value: Column, pattern: str) -> Column:
    """Render a double with a DecimalFormat pattern, e.g. '#.00' or '#00.00'."""
    return F.call_function("format_number", value, F.lit(pattern))


def round2(value: Column) -> Column:
    """Round to 2 decimals exactly as the archive's number format does."""
    return F.when(F.abs(value) < _WHOLE, format_pattern(value, SECTION_MEANS_PATTERN).cast("double")).otherwise(value)


def stage_one_text(value: Column) -> Column:
    """'#.00': two decimals and no integer digit below one ('.50', '-.00')."""
    return format_pattern(value, SECTION_MEANS_PATTERN)


def report_text(value: Column) -> Column:
    """'#00.00': two decimals and at least two integer digits ('05.00')."""
    return format_pattern(value, REPORT_PATTERN)
