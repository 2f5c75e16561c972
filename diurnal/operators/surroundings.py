"""A station's surroundings: its nearest stations and how it departs from them."""

from __future__ import annotations

from collections.abc import Sequence
from math import asin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..spec import KEY, MEASURE_CODES, MEASURES, SECTIONS
from .profile import profile_from_totals

EARTH_KM = 6371.0
#: Side of the first search's cells in km, and how much wider each next search is.
FIRST_CELL_KM, WIDER = 10.0, 4
#: Distances are told apart to the metre.
METRE = 0.001


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two structs with latitude and longitude, to the metre."""
    lat, other = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    turn = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    half = F.pow(F.sin((other - lat) / 2), 2) + F.cos(lat) * F.cos(other) * F.pow(F.sin(turn / 2), 2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def located(stations: DataFrame) -> DataFrame:
    """One row per station with a location on the globe."""
    known = stations.filter("station is not null and latitude between -90 and 90 and longitude between -180 and 180")
    return known.groupBy("station").agg(F.min(F.struct("latitude", "longitude", "elevation")).alias("at")).select("station", "at.*")


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest others of every station by location.

    ``stations`` has station, latitude, longitude and elevation; rows without a
    location on the globe neither have neighbours nor are any. Equal distances
    are ranked by the neighbour's id.

    Stations are put in cells of a grid through the globe, so the 180th meridian
    and the poles are places like others. One search looks at the cells around a
    station; only stations with too few others there go on to a wider search. Of
    stations at one place only the first ``k + 1`` ids can be among the nearest.
    """
    one = located(stations)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]
    same_place = Window.partitionBy("latitude", "longitude").orderBy("station")
    rows = one.select("*", *point, F.row_number().over(same_place).alias("place")).checkpoint()
    members = rows.filter(F.col("place") <= k + 1)
    left, found, cell = rows, None, FIRST_CELL_KM / EARTH_KM

    while True:
        whole = cell >= 2  # the neighbouring cells hold the whole globe
        cells = [F.floor(F.col(c) / cell).alias(f"c{c}") for c in "xyz"]
        probes = left.select(F.struct(*left.columns).alias("a"), *cells)
        for name in ("cx", "cy", "cz"):
            probes = probes.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
        others = members.select(F.struct(*members.columns).alias("b"), *cells)
        pairs = probes.join(others, ["cx", "cy", "cz"]).filter("a.station <> b.station").withColumn("distance_km", _distance_km("a", "b"))
        if not whole:
            # Within this distance no station can be missing; less a little for rounding.
            pairs = pairs.filter(F.col("distance_km") <= 2 * EARTH_KM * asin(min(1.0, cell / 2)) - 2 * METRE)
        order = Window.partitionBy("a.station").orderBy("distance_km", "b.station")
        ranked = pairs.select(
            F.col("a.station").alias("station"), F.row_number().over(order).alias("rank"), F.col("b.station").alias("neighbor"),
            "distance_km", (F.col("b.elevation") - F.col("a.elevation")).alias("elevation_diff"),
        ).filter(F.col("rank") <= k).checkpoint()
        if whole:
            return ranked if found is None else found.union(ranked)
        done = ranked.filter(F.col("rank") == k).select("station")
        complete = ranked.join(done, "station", "left_semi")
        found = complete if found is None else found.union(complete)
        left = left.join(done, "station", "left_anti").checkpoint()
        if left.isEmpty():
            return found
        cell *= WIDER


def profile_values(totals: DataFrame, keys: Sequence[str] = KEY, absent: bool = False) -> DataFrame:
    """The rounded profile as one row per section and measure that has a valid
    reading; with ``absent`` the others have a row too, and null as value."""
    counts = {(s, m): f"s{s}_{m}_count" for s in SECTIONS for m in MEASURES}
    profile = profile_from_totals(totals, keys, keep=list(counts.values()))
    values = [
        F.struct(
            F.lit(s).alias("section"), F.lit(MEASURE_CODES[m]).alias("measure"),
            F.when(F.col(n) > 0, F.col(f"s{s}_{MEASURE_CODES[m]}")).alias("value"),
        )
        for (s, m), n in counts.items()
    ]
    rows = profile.select(*keys, F.inline(F.array(*values)))
    return rows if absent else rows.filter("value is not null")


def departures(values: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each profile value minus the mean of the same value at the neighbours.

    ``values`` as from :func:`profile_values`, ``neighbours`` with station and
    neighbor. A neighbour without the value is not replaced; a value that no
    neighbour has gives no row.
    """
    slot = ["year", "month", "section", "measure"]
    theirs = values.withColumnRenamed("station", "neighbor").join(neighbours.select("station", "neighbor"), "neighbor")
    around = theirs.groupBy("station", *slot).agg(F.count("*").alias("neighbors"), F.avg("value").alias("around"))
    difference = F.round(F.col("value") - F.col("around"), 4).alias("difference")
    return values.join(around, ["station", *slot]).select("station", *slot, "value", "neighbors", difference)
