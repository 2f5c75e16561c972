"""Nearest stations: for each station-month, the k most alike other stations.

Exact k-nearest neighbours without comparing every pair of a month. A profile
is projected on three directions, one for each measure; no projection differs
by more than the Euclidean distance. Quantiles of the projections cut a month
into the cells of a grid, each with a few dozen profiles. Profiles close by in
the same slab of the grid give each profile an upper bound on its k-th nearest
distance, so that only the cells within that bound have to be looked through.
Cells follow the data: a profile far off from all others adds no empty cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..spec import MEASURE_CODES, PROFILE_COLUMNS, SECTIONS
from . import queries

GROUP = ("year", "month")

#: Profiles a cell should hold, the most slices of a direction, and how many
#: profiles before and after one are tried for its bound.
CELL_ROWS, SLICES, TRIED = 32, 16, 8


def _distance(a: Column, b: Column) -> Column:
    total = F.lit(0.0)
    for c in PROFILE_COLUMNS:
        total = total + (a[c] - b[c]) * (a[c] - b[c])
    return F.sqrt(total)


def _slice(edges: Column, value: Column) -> Column:
    """The number of the slice that ``value`` lies in."""
    return F.size(F.filter(edges, lambda edge: edge <= value))


def _picked(values: Column, places: Column) -> Column:
    """The values at some places, counted from one."""
    return F.transform(places, lambda i: values[i - 1])


def _with_cells(rows: DataFrame, group: list[str], axes: list[str]) -> DataFrame:
    """``rows`` with the edges of their group's slices and the cell they lie in."""
    fractions = [i / SLICES for i in range(1, SLICES)]
    cuts = rows.groupBy(*group).agg(
        F.least(F.lit(SLICES), F.greatest(F.lit(1), F.round(F.cbrt(F.count("*") / CELL_ROWS)))).cast("int").alias("_slices"),
        *[F.percentile_approx(p, fractions, 1000).alias(f"_edges{p}") for p in axes],
    )
    # Of the quantiles as many as the group has slices, evenly spaced.
    places = F.expr(f"slice(transform(sequence(1, {SLICES}), i -> int(i * {SLICES} / _slices)), 1, _slices - 1)")
    edges = [_picked(F.col(f"_edges{p}"), places).alias(f"_edges{p}") for p in axes]
    found = rows.join(cuts.select(*group, *edges), group)
    return found.select("*", *[_slice(F.col(f"_edges{p}"), F.col(p)).alias(f"_cell{p}") for p in axes])


def nearest_profiles(profiles: DataFrame, k: int = 3, ident: str = "station", group: Sequence[str] = GROUP) -> DataFrame:
    """Columns: ident, group..., rank (1..k), neighbor, distance.

    Equal distances are ranked by the neighbour's ident. A row alone in its
    group has no neighbours; one with fewer than ``k`` others has them all.
    """
    group = list(group)
    axes = [f"_{code}" for code in MEASURE_CODES.values()]
    along = [sum(F.col(f"s{s}{p}") / 2 for s in SECTIONS).alias(p) for p in axes]
    vector = F.struct(*[F.col(c) for c in PROFILE_COLUMNS]).alias("_v")
    rows = _with_cells(profiles.select(ident, *group, *along, vector), group, axes)

    first, second, third = axes
    slab = Window.partitionBy(*group, f"_cell{first}").orderBy(f"_cell{second}", third, ident)
    tried = F.collect_list(F.struct(ident, "_v")).over(slab.rowsBetween(-max(TRIED, k), max(TRIED, k)))
    others = F.filter(tried, lambda x: x[ident] != F.col(ident))
    kth = F.get(F.array_sort(F.transform(others, lambda x: _distance(F.col("_v"), x["_v"]))), k - 1)
    # A little slack, so that rounding never cuts off a neighbour at the edge.
    size = F.greatest(*[F.abs(p) for p in axes])
    bound = F.coalesce(kth + (kth + size) * 1e-9 + 1e-9, F.lit(float("inf")))
    # Both sides of the join read these rows, one per station-month.
    rows = rows.withColumn("_u", bound).checkpoint(eager=True)

    probes = rows.select(ident, *group, *axes, "_v", "_u", *[f"_edges{p}" for p in axes])
    for p in axes:
        low = _slice(F.col(f"_edges{p}"), F.nanvl(F.col(p) - F.col("_u"), F.lit(float("-inf"))))
        high = _slice(F.col(f"_edges{p}"), F.col(p) + F.col("_u"))
        probes = probes.withColumn(f"_cell{p}", F.explode(F.sequence(low, high))).drop(f"_edges{p}")
    members = rows.select(*group, *[f"_cell{p}" for p in axes], F.struct(ident, *axes, "_v").alias("_b"))

    pairs = probes.join(members, [*group, *[f"_cell{p}" for p in axes]]).filter(F.col(ident) != F.col(f"_b.{ident}"))
    for p in axes:
        pairs = pairs.filter(~(F.abs(F.col(p) - F.col(f"_b.{p}")) > F.col("_u")))
    found = pairs.select(ident, *group, "_u", F.col(f"_b.{ident}").alias("neighbor"), _distance(F.col("_v"), F.col("_b._v")).alias("distance"))
    order = Window.partitionBy(ident, *group).orderBy("distance", "neighbor")
    ranked = found.filter("distance <= _u").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(ident, *group, F.col("rank").cast("int"), "neighbor", "distance")


def nearest_station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The three most alike other stations of every station-month."""
    return nearest_profiles(queries.monthly_profile_rows(spark, folder))
