"""Analyses over accepted readings: other grains, coverage, audits.

Every profile grain (station-month, station-year, station-calendar-month,
network-month) shares the exact wide totals of ``profile.profile_totals``;
coarser grains are roll-ups of finer totals, which is exact because sums and
counts add up. Distinct counts are computed in two aggregation levels (first
to one row per distinct pair, then counted) instead of Spark's expanded
distinct aggregation, so every level keeps map-side partial aggregation and
a hot key never funnels raw rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import round2
from ..functions.stamps import year_month_text
from ..spec import FILL, KEY, MEASURE_CODES, MEASURES, MISSING_MARKERS, SECTIONS
from .profile import mean_from_totals, mean_of, profile_from_totals, total_columns


def rollup_totals(totals: DataFrame, keys: Sequence[str], extra=()) -> DataFrame:
    """Add up wide totals to a coarser key (exact)."""
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in total_columns()], *extra)


def hourly_profile(obs: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Rounded means per key and hour (every hour value its own slot) and
    the number of readings in the slot."""
    means = [F.coalesce(round2(mean_of(F.col(m))), F.lit(FILL)).alias(f"avg_{m}") for m in MEASURES]
    return obs.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("readings"), *means)


def network_profile(monthly_totals: DataFrame) -> DataFrame:
    """Network-wide profile per year and month from station-month totals;
    ``stations`` counts the stations with a row that month."""
    net = rollup_totals(monthly_totals, ["year", "month"], [F.count(F.lit(1)).alias("stations")])
    return profile_from_totals(net, ["year", "month"], keep=["stations"])


def profile_anomaly(monthly_totals: DataFrame) -> DataFrame:
    """Each station-month minus the station's normal for that calendar
    month (both rounded), per section and measure, rounded again; null
    where the section has no readings that month."""
    monthly = profile_from_totals(monthly_totals, keep=[f"s{s}_n" for s in SECTIONS])
    normal = profile_from_totals(rollup_totals(monthly_totals, ["station", "month"]), ["station", "month"])
    normal = normal.select("station", "month", *[F.col(c).alias(f"_c_{c}") for c in normal.columns[2:]])
    joined = monthly.join(normal, ["station", "month"])
    cols = []
    for s in SECTIONS:
        for m in MEASURES:
            c = f"s{s}_{MEASURE_CODES[m]}"
            diff = round2(F.col(c) - F.col(f"_c_{c}"))
            cols.append(F.when(F.col(f"s{s}_n") > 0, diff).alias(c))
    return joined.select(*KEY, *cols)


def profile_zero_flags(monthly_totals: DataFrame) -> DataFrame:
    """Why each zero of the monthly profile is zero: 'no_lines' (section
    without readings), 'no_valid' (only missing markers) or 'zero_mean'
    (valid values whose rounded mean is zero); ``valid`` counts them."""
    cells = []
    for s in SECTIONS:
        for m in MEASURES:
            n = F.col(f"s{s}_n")
            cnt = F.col(f"s{s}_{m}_count")
            value = F.when(n > 0, mean_from_totals(s, m)).otherwise(F.lit(FILL))
            reason = F.when(n == 0, F.lit("no_lines")).when(cnt == 0, F.lit("no_valid")).otherwise(F.lit("zero_mean"))
            cells.append(
                F.struct(
                    F.lit(s).alias("section"),
                    F.lit(MEASURE_CODES[m]).alias("measure"),
                    value.alias("value"),
                    reason.alias("reason"),
                    F.when(n > 0, cnt).otherwise(F.lit(0).cast("bigint")).alias("valid"),
                )
            )
    return (
        monthly_totals.select(*KEY, F.inline(F.array(*cells)))
        .filter(F.col("value") == 0)
        .select(*KEY, "section", "measure", "reason", "valid")
    )


def missing_value_summary(readings: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Per key: accepted readings and how many hold each measure's marker."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in MEASURES:
        aggs.append(F.count(F.when(F.col(m) == F.lit(MISSING_MARKERS[m]), F.lit(1))).alias(f"{m}_missing"))
    return readings.groupBy(*keys).agg(*aggs)


def months_touched_by_delivery(readings: DataFrame) -> DataFrame:
    """Per landing date and station-month: accepted lines and files."""
    per_file = readings.groupBy(
        F.to_date("file_modified").alias("landed_date"), *KEY, "file_name"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("landed_date", *KEY).agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("files")
    )


def station_inventory(readings: DataFrame) -> DataFrame:
    """Per station: first and last yyyyMM, months, files and readings."""
    per = readings.groupBy(
        "station", year_month_text(F.col("stamp")).alias("ym"), "file_name"
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_month = per.groupBy("station", "ym").agg(F.sum("_n").alias("_n"))
    per_file = per.groupBy("station", "file_name").agg(F.lit(1).alias("_f"))
    months = per_month.groupBy("station").agg(
        F.min("ym").alias("first_stamp"),
        F.max("ym").alias("last_stamp"),
        F.count(F.lit(1)).alias("months"),
        F.sum("_n").alias("readings"),
    )
    files = per_file.groupBy("station").agg(F.count(F.lit(1)).alias("files"))
    return months.join(files, "station").select("station", "first_stamp", "last_stamp", "months", "files", "readings")


def approx_station_count(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per year and month (HyperLogLog++;
    ``rsd`` 1% keeps estimates well within 5% of the truth)."""
    return readings.groupBy("year", "month").agg(
        F.approx_count_distinct("station", rsd).alias("stations")
    )


def approx_section_quantiles(obs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per station,
    month and section (a mergeable quantile sketch per group, so a hot
    group is summarised on the map side). ``accuracy`` 1000 bounds the
    rank error by n/1000."""
    valid = obs.filter(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    agg = valid.groupBy(*KEY, "section").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        *KEY, "section", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def late_readings_by_month(readings: DataFrame) -> DataFrame:
    """Per station-month: messages, those received at or after the month's
    end (midnight starting the next month) and the last arrival."""
    y = F.col("year").try_cast("int")
    m = F.col("month").try_cast("int")
    # Months counted from year 0; the next month's index gives its start.
    nxt = y * 12 + m
    month_end = F.make_timestamp_ntz(
        F.floor(nxt / 12).cast("int"), F.pmod(nxt, F.lit(12)) + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    late = F.col("received_at") >= month_end
    return readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max("received_at").alias("last_received"),
    )


def section_coverage(obs: DataFrame) -> DataFrame:
    """How well each station-month section is sampled: readings, distinct
    hours and days reported, and valid values per measure.

    ``obs`` holds station, year, month, section, hour, ``day`` and the
    masked measures. The raw rows are reduced per hour and day first (with
    partial aggregation); the distinct counts then run on that small table.
    """
    per_slot = obs.groupBy(*KEY, "section", "day", "hour").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(m).alias(f"_{m}") for m in MEASURES]
    )
    return per_slot.groupBy(*KEY, "section").agg(
        F.sum("_n").alias("readings"),
        F.countDistinct("hour").alias("hours"),
        F.countDistinct("day").alias("days"),
        *[F.sum(f"_{m}").alias(f"{m}_valid") for m in MEASURES],
    )


def dead_sensor_report(accepted: DataFrame) -> DataFrame:
    """Files where a measure is missing on every accepted line of a
    station: a sensor outage rather than scattered gaps.

    ``accepted`` holds file_name, station and the three measures with
    markers kept. Columns: file_name, station, measure, lines.
    """
    per_file = accepted.groupBy("file_name", "station").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col(m) == F.lit(MISSING_MARKERS[m]), F.lit(1))).alias(f"_{m}") for m in MEASURES],
    )
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_{m}").alias("missing")) for m in MEASURES])
    return (
        per_file.select("file_name", "station", "lines", F.inline(cells))
        .filter(F.col("missing") == F.col("lines"))
        .select("file_name", "station", "measure", "lines")
    )


def profile_trend(monthly_totals: DataFrame) -> DataFrame:
    """Year-over-year change of each station-month profile: every value
    minus the same station's value in the same calendar month of the
    previous year (year read as a number), rounded half-even to 2 decimals;
    null where either year has no readings in that section. Months with no
    row the year before give no row."""
    present = [f"s{s}_n" for s in SECTIONS]
    # Both sides of the year-to-year join read these rows (one per
    # station-month): materialise them once.
    cur = profile_from_totals(monthly_totals, keep=present).withColumn("_y", F.col("year").try_cast("int"))
    cur = cur.checkpoint(eager=True)
    prev = cur.select(
        "station", "month", (F.col("_y") + 1).alias("_y"),
        *[F.col(c).alias(f"_p_{c}") for c in cur.columns if c not in ("station", "year", "month", "_y")],
    )
    joined = cur.join(prev, ["station", "month", "_y"])
    cols = []
    for s in SECTIONS:
        both = (F.col(f"s{s}_n") > 0) & (F.col(f"_p_s{s}_n") > 0)
        for m in MEASURES:
            c = f"s{s}_{MEASURE_CODES[m]}"
            cols.append(F.when(both, round2(F.col(c) - F.col(f"_p_{c}"))).alias(c))
    return joined.select(*KEY, *cols)


def station_drift(monthly_totals: DataFrame) -> DataFrame:
    """Yearly change of each station's monthly profile, per section and measure.

    The slope is a least-squares fit over the years with a level of its own for
    each calendar month, so neither seasons nor missing months pass for change.
    Values without a valid reading and years that aren't four digits are left
    out; the slope is null where no calendar month has values in two years.
    ``rank`` orders stations by absolute slope within section and measure.
    """
    counts = {(s, m): f"s{s}_{m}_count" for s in SECTIONS for m in MEASURES}
    profile = profile_from_totals(monthly_totals.filter(F.col("year").rlike("^[0-9]{4}$")), keep=list(counts.values()))
    values = [
        F.struct(
            F.lit(s).alias("section"), F.lit(MEASURE_CODES[m]).alias("measure"),
            F.when(F.col(n) > 0, F.col(f"s{s}_{MEASURE_CODES[m]}")).alias("value"),
        )
        for (s, m), n in counts.items()
    ]
    rows = profile.select("station", "month", F.col("year").cast("double").alias("year"), F.inline(F.array(*values))).filter("value is not null")
    by_month = rows.groupBy("station", "section", "measure", "month").agg(
        F.count("*").alias("n"), F.covar_pop("year", "value").alias("together"), F.var_pop("year").alias("spread")
    )
    fitted = by_month.groupBy("station", "section", "measure").agg(
        F.sum("n").alias("months"), F.sum(F.col("n") * F.col("together")).alias("together"), F.sum(F.col("n") * F.col("spread")).alias("spread")
    )
    slope = F.when(F.col("spread") > 0, F.round(F.col("together") / F.col("spread"), 8) + 0.0)
    steepest = Window.partitionBy("section", "measure").orderBy(F.abs("slope").desc_nulls_last())
    return fitted.select("station", "section", "measure", "months", slope.alias("slope")).withColumn(
        "rank", F.when(F.col("slope").isNotNull(), F.rank().over(steepest))
    )
