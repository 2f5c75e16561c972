"""Column expressions for whitespace-delimited archive text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 at either end of a line are trimmed (the trim of
# the archive's producer), then the line splits on runs of ASCII whitespace.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def trim_controls(value: Column) -> Column:
    """Strip every character up to U+0020 from both ends of ``value``
    (a plain character-set trim, no regular expression)."""
    return F.trim(value, F.lit(CONTROL_CHARS))


def tokenize(value: Column, limit: int = -1) -> Column:
    """Split a line into its tokens; a blank line gives ``[""]``. With a
    positive ``limit`` the last token holds the rest of the line, which is
    cheaper when only the leading tokens matter."""
    return F.split(trim_controls(value), WHITESPACE_RUN, limit)


def token(tokens: Column, index: int) -> Column:
    """Token at a 0-based position, null past the end of the line."""
    return F.get(tokens, index)


def strip_line_break(value: Column) -> Column:
    """Remove one trailing carriage return, the rest of a CRLF line break."""
    return F.regexp_replace(value, "\r$", "")
