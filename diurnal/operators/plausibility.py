"""Implausible values of the reading feed, and profiles without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import round2
from ..spec import KEY, MEASURE_CODES, MEASURES
from .profile import mean_of
from .station_reports import day_text

#: A measure that stays the same over this many different hours of a day is frozen.
FROZEN_HOURS = 12
#: Sample standard deviations from the mean beyond which a value is an outlier.
OUTLIER_DEVIATIONS = 4.0


def judge_values(readings: DataFrame, frozen_hours: int = FROZEN_HOURS, deviations: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """Every valid value with the reasons that speak against it, if any.

    ``readings`` holds obs_id, station, stamp, year, month, hour, section and the
    masked measures. ``reasons`` lists 'inverted' (dew point above temperature:
    both values), 'frozen' (equal over many hours of one day) and 'outlier' (far
    from the station's mean for the section and calendar month). All are judged
    on all valid values, so no removal hides another.

    Days and normals are summed up with partial aggregation and joined back;
    they have few rows beside the readings, whose hot stations spread over the
    days and sections.
    """
    spans = [F.struct(F.min(m).alias("low"), F.max(m).alias("high")).alias(f"_{m}") for m in MEASURES]
    rows = readings.withColumn("day", day_text(F.col("stamp")))

    hours = rows.groupBy("station", "day", "hour").agg(*spans)
    frozen = [
        ((F.count(f"_{m}.low") >= frozen_hours) & (F.min(f"_{m}.low") == F.max(f"_{m}.high"))).alias(f"_frozen_{m}") for m in MEASURES
    ]
    days = hours.groupBy("station", "day").agg(*frozen).filter(" or ".join(f"_frozen_{m}" for m in MEASURES))

    slot = ["station", "month", "section"]
    normals = rows.groupBy(*slot).agg(*[
        F.when(F.min(m) < F.max(m), F.struct(F.avg(m).alias("mean"), F.stddev_samp(m).alias("deviation"))).alias(f"_normal_{m}")
        for m in MEASURES
    ])

    inverted = F.col("dew_point") > F.col("temperature")

    def reasons(m: str) -> Column:
        far = F.abs(F.col(m) - F.col(f"_normal_{m}.mean")) > deviations * F.col(f"_normal_{m}.deviation")
        found = {"inverted": inverted if m in ("temperature", "dew_point") else F.lit(False), "frozen": F.col(f"_frozen_{m}"), "outlier": far}
        return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in found.items()]))

    values = [F.struct(F.lit(MEASURE_CODES[m]).alias("measure"), F.col(m).alias("value"), reasons(m).alias("reasons")) for m in MEASURES]
    judged = rows.join(days, ["station", "day"], "left").join(normals, slot, "left")
    return judged.select("obs_id", *KEY, "section", F.inline(F.array(*values))).filter("value is not null")


def profile_of_kept(judged: DataFrame) -> DataFrame:
    """Values kept and removed, and the mean of those kept, per station-month,
    section and measure; the mean is null where none is left."""
    kept = F.size("reasons") == 0
    return judged.groupBy(*KEY, "section", "measure").agg(
        F.count_if(kept).alias("kept"), F.count_if(~kept).alias("removed"),
        round2(mean_of(F.when(kept, F.col("value")))).alias("mean"),
    )
