"""The time-of-day profile: section totals, means, rounding and pivoting.

Readings are summed per key and section of the day. Sums are exact decimals
(so the result does not depend on row order or on how partial sums are
merged), counts are per measure, and a mean is the sum as a double divided
by the count, 0 when the count is 0. Stage one rounds each mean the way the
archive's number format does; stage two places the four sections side by
side as 12 values, with zeros for a section that has no readings.

Two plans are offered. The per-section plan groups by ``key + section``
(one row per section, as stage one writes them). The wide plan groups by the
key alone with conditional aggregates for each section, so the whole profile
costs one shuffle with map-side partial aggregation; stage-one rows are then
unstacked from it without a second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import SUM_TYPE, TOTAL_TYPE, exact, mean, round2
from ..spec import FILL, KEY, MEASURE_CODES, MEASURES, PROFILE_COLUMNS, SECTIONS


def section_totals(obs: DataFrame, keys: Sequence[str] = KEY, section: str = "section") -> DataFrame:
    """Exact sum and count of the valid values of each measure per key and section.

    ``obs`` holds the keys, ``section`` and the masked measures (null means
    missing). Columns: keys, section, then ``<measure>_sum`` DECIMAL(28,6)
    (0 when none) and ``<measure>_count`` BIGINT for each measure.
    """
    aggs = []
    for m in MEASURES:
        aggs.append(F.coalesce(F.sum(F.col(m).cast(SUM_TYPE)), F.lit(0)).cast(TOTAL_TYPE).alias(f"{m}_sum"))
        aggs.append(F.count(m).alias(f"{m}_count"))
    return obs.groupBy(*keys, section).agg(*aggs)


def mean_of(values: Column) -> Column:
    """Aggregate: the mean of doubles of any size, exact sums where a decimal
    holds the value; null without values."""
    found = exact(values)
    return mean(F.sum(found), F.sum(F.when(found.isNull(), values)), F.count(values))


def section_means(obs: DataFrame, keys: Sequence[str] = KEY, fill: float = FILL) -> DataFrame:
    """Unrounded mean of each measure per key and section of the readings
    ``obs`` (as for :func:`section_totals`), ``fill`` without a valid value."""
    means = [F.coalesce(mean_of(F.col(m)), F.lit(fill)).alias(f"avg_{m}") for m in MEASURES]
    return obs.groupBy(*keys, "section").agg(*means)


def round_means(means: DataFrame) -> DataFrame:
    """Round every ``avg_`` column to 2 decimals, half-even on the binary value."""
    return means.select(*[round2(F.col(c)).alias(c) if c.startswith("avg_") else F.col(c) for c in means.columns])


def rounded_section_means(obs: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Stage one: rounded section means per key and section (one shuffle)."""
    return round_means(section_means(obs, keys))


def _n(s: int) -> str:
    return f"s{s}_n"


def _sum(s: int, m: str) -> str:
    return f"s{s}_{m}_sum"


def _rest(s: int, m: str) -> str:
    return f"s{s}_{m}_rest"


def _count(s: int, m: str) -> str:
    return f"s{s}_{m}_count"


def total_columns() -> list[str]:
    """Names of the wide-total columns: per section rows, sums and counts."""
    return [c for s in SECTIONS for c in (_n(s), *(of(s, m) for m in MEASURES for of in (_sum, _rest, _count)))]


def mean_from_totals(s: int, m: str, fill: float = FILL) -> Column:
    """The rounded mean of a section's measure, ``fill`` without a valid value."""
    return round2(F.coalesce(mean(F.col(_sum(s, m)), F.col(_rest(s, m)), F.col(_count(s, m))), F.lit(fill)))


def profile_totals(
    obs: DataFrame, keys: Sequence[str] = KEY, section: str = "section", extra: Sequence = ()
) -> DataFrame:
    """Wide totals per key: for each section, the number of readings
    ``sN_n`` and, per measure, the exact sum, the sum of the values too large
    or fine for it, and the valid count (then the aggregate columns in ``extra``)."""
    obs = obs.withColumns({f"_exact_{m}": exact(F.col(m)) for m in MEASURES})

    def of_section(aggregate: str, s: int, also: str = "") -> Column:
        """The aggregate over one section's readings. A FILTER leaves the other
        sections' totals alone; a sum over CASE WHEN would rewrite them all."""
        return F.expr(f"{aggregate} FILTER (WHERE `{section}` = {s}{also})")

    aggs = []
    for s in SECTIONS:
        aggs.append(of_section("count(1)", s).alias(_n(s)))
        for m in MEASURES:
            aggs.append(of_section(f"sum(_exact_{m})", s).alias(_sum(s, m)))
            aggs.append(of_section(f"sum({m})", s, f" AND _exact_{m} IS NULL").alias(_rest(s, m)))
            aggs.append(of_section(f"count({m})", s).alias(_count(s, m)))
    return obs.groupBy(*keys).agg(*aggs, *extra)


def profile_from_totals(
    totals: DataFrame, keys: Sequence[str] = KEY, fill: float = FILL, keep: Sequence[str] = ()
) -> DataFrame:
    """The 12 rounded values per key from wide totals; an absent section
    (no readings) gives ``fill`` in its three slots. ``keep`` names further
    total columns to carry along after the keys."""
    cols = []
    for s in SECTIONS:
        for m in MEASURES:
            cols.append(F.when(F.col(_n(s)) > 0, mean_from_totals(s, m, fill)).otherwise(F.lit(fill)).alias(f"s{s}_{MEASURE_CODES[m]}"))
    return totals.select(*keys, *keep, *cols)


def sections_from_totals(totals: DataFrame, keys: Sequence[str] = KEY, fill: float = FILL) -> DataFrame:
    """Stage-one rows (rounded means per key and section) unstacked from
    wide totals; sections with no readings give no row."""
    rows = []
    for s in SECTIONS:
        fields = [F.lit(s).alias("section"), F.col(_n(s)).alias("n")]
        for m in MEASURES:
            fields.append(mean_from_totals(s, m, fill).alias(f"avg_{m}"))
        rows.append(F.struct(*fields))
    return (
        totals.select(*keys, F.inline(F.array(*rows)))
        .filter(F.col("n") > 0)
        .select(*keys, "section", *[f"avg_{m}" for m in MEASURES])
    )


def monthly_profile(obs: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Readings to one 12-value profile per key, in one shuffle."""
    return profile_from_totals(profile_totals(obs, keys), keys)


def pivot_sections(means: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Up to four section rows per key become one row of 12 values; a
    section with no row leaves its three values null (zeros stay 0).

    A conditional aggregate over the fixed section domain: one hash
    aggregation, unlike ``pivot`` which plans two.
    """
    sec = F.col("section")
    cols = [
        F.max(F.when(sec == s, F.col(f"avg_{m}"))).alias(f"s{s}_{MEASURE_CODES[m]}")
        for s in SECTIONS
        for m in MEASURES
    ]
    return means.groupBy(*keys).agg(*cols)


def fill_absent_sections(profile: DataFrame, fill: float = FILL) -> DataFrame:
    """Replace the nulls of absent sections with ``fill``."""
    return profile.select(
        *[F.coalesce(F.col(c), F.lit(fill)).alias(c) if c in PROFILE_COLUMNS else F.col(c) for c in profile.columns]
    )


def profile_vector(profile: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """The 12 values as one ordered ``vector``; slot 3*(section-1)+measure."""
    return profile.select(*keys, F.array(*[F.col(c) for c in PROFILE_COLUMNS]).alias("vector"))
