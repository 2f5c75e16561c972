"""Columns computed once per row.

Catalyst pushes filters below projections by substituting the projected
expressions into the filter, so a costly expression (splitting a line, a
chain of checks) can run once in the filter and again in the projection,
once per reference. Passing a column through a generator stops that: a
filter on a generator's output cannot move below it, so the column is
computed once, in the projection under the generator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokenize

TOKENS = "tokens"


def with_tokens(lines: DataFrame, value: str = "value", limit: int = -1, name: str = TOKENS) -> DataFrame:
    """Add the token array of each line as column ``name`` (see
    ``tokenize`` for ``limit``), computed once per line."""
    tokens = F.struct(tokenize(F.col(value), limit).alias(name))
    return lines.select("*", F.inline(F.array(tokens)))


def computed_once(df: DataFrame, column: str) -> DataFrame:
    """Pass ``column`` through a generator so that filters on it run on the
    computed value instead of being pushed down and evaluated again."""
    rest = [c for c in df.columns if c != column]
    return df.select(*rest, F.inline(F.array(F.struct(F.col(column).alias(column)))))
