"""The two text outputs of the profile job: writers and readers.

Stage one (section means): ``station year month section<TAB>T D W`` with
'#.00' numbers, no header. The report (monthly profiles): a header line atop
every file, then ``station year month<TAB>`` and 12 '#00.00' values each
followed by one space. Both are ordered by the bytes of the '_'-joined key
and written with Spark's default ``errorifexists`` mode, so an existing
output folder is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.text import tokenize
from ..operators.columns import computed_once, with_tokens
from ..operators.report import format_report, format_section_means, order_key
from ..spec import KEY, PROFILE_COLUMNS, REPORT_HEADER_KEY, REPORT_HEADER_VALUES


def section_means_lines(means: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Stage-one text lines (``value``) in key-byte order."""
    fmt = format_section_means(means, keys)
    return fmt.orderBy(order_key([*keys, "section"])).select(
        F.concat(F.col("key_text"), F.lit("\t"), F.col("value_text")).alias("value")
    )


def write_section_means(means: DataFrame, path: str, keys: Sequence[str] = KEY) -> None:
    """Write rounded section means as headerless stage-one text."""
    section_means_lines(means, keys).write.mode("errorifexists").text(path)


def write_profile_report(profile: DataFrame, path: str, keys: Sequence[str] = KEY, files: int | None = None) -> None:
    """Write monthly profiles as the text report, a header atop each file.

    The CSV writer with a tab separator writes the header once per part
    file (and in the single file of an empty result); no quoting applies
    and trailing white space is kept, so each data line ends with a space.
    Part files hold consecutive key ranges, so reading them in name order
    gives the key-byte order; ``files`` fixes their number.
    """
    fmt = format_report(profile, keys)
    if files:
        ordered = fmt.repartitionByRange(files, order_key(keys)).sortWithinPartitions(order_key(keys))
    else:
        ordered = fmt.orderBy(order_key(keys))
    out = ordered.select(
        F.col("key_text").alias(REPORT_HEADER_KEY), F.col("value_text").alias(REPORT_HEADER_VALUES)
    )
    (
        out.write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` as ``value``."""
    return spark.read.option("recursiveFileLookup", True).text(path)


def parse_section_means(lines: DataFrame, value: str = "value") -> DataFrame:
    """Stage-one text lines to typed section means.

    Each line is trimmed and split on whitespace runs into station, year,
    month, section and three means. A line with fewer than seven tokens or
    a section or mean that is not a number fails the job.
    """
    t = F.col("_t")
    nums = {i: parse_decimal(F.get(t, i)) for i in (3, 4, 5, 6)}
    parsed = with_tokens(lines.select(value), value, name="_t").select(
        F.col(value),
        F.get(t, 0).alias("station"),
        F.get(t, 1).alias("year"),
        F.get(t, 2).alias("month"),
        nums[3].alias("_section"),
        nums[4].alias("avg_temperature"),
        nums[5].alias("avg_dew_point"),
        nums[6].alias("avg_wind_speed"),
        (F.coalesce(F.size(t), F.lit(0)) >= 7).alias("_ok"),
    )
    ok = F.col("_ok") & F.col("_section").isNotNull() & F.col("avg_temperature").isNotNull()
    ok = ok & F.col("avg_dew_point").isNotNull() & F.col("avg_wind_speed").isNotNull()
    fail = F.raise_error(F.concat(F.lit("unreadable stage-one line: "), F.col(value)))
    checked = computed_once(parsed.withColumn("_ok", ok), "_ok")
    return checked.filter(F.when(F.col("_ok"), F.lit(True)).otherwise(fail.isNull())).select(
        "station", "year", "month", F.col("_section").cast("int").alias("section"),
        "avg_temperature", "avg_dew_point", "avg_wind_speed",
    )


def parse_profile_report(lines: DataFrame, value: str = "value") -> DataFrame:
    """Report text lines to profile rows, skipping header lines wherever
    they occur (first token 'STN---'). A data line is split at the tab: the
    key part on spaces into station, year, month; the value part on white
    space into the 12 numbers. A data line that does not parse fails."""
    v = F.col(value)
    halves = F.split(v, "\t", 2)
    parts = lines.select(
        v, tokenize(F.get(halves, 0)).alias("_k"), tokenize(F.get(halves, 1)).alias("_v")
    )
    parts = computed_once(computed_once(parts, "_k"), "_v")
    data = parts.filter(F.coalesce(F.get(F.col("_k"), 0) != F.lit("STN---"), F.lit(True)) & (F.length(F.trim(v)) > 0))
    nums = [parse_decimal(F.get(F.col("_v"), i)) for i in range(len(PROFILE_COLUMNS))]
    parsed = data.select(
        v,
        F.get(F.col("_k"), 0).alias("station"),
        F.get(F.col("_k"), 1).alias("year"),
        F.get(F.col("_k"), 2).alias("month"),
        *[n.alias(c) for n, c in zip(nums, PROFILE_COLUMNS)],
        ((F.coalesce(F.size("_k"), F.lit(0)) >= 3) & (F.coalesce(F.size("_v"), F.lit(0)) >= len(PROFILE_COLUMNS)))
        .alias("_ok"),
    )
    ok = F.col("_ok")
    for c in PROFILE_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    fail = F.raise_error(F.concat(F.lit("unreadable report line: "), v))
    checked = computed_once(parsed.withColumn("_ok", ok), "_ok")
    return checked.filter(F.when(F.col("_ok"), F.lit(True)).otherwise(fail.isNull())).select(
        "station", "year", "month", *PROFILE_COLUMNS
    )


def read_section_means(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage-one text folder (every file) as typed section means."""
    return parse_section_means(read_text_lines(spark, path))


def read_profile_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report folder (every file) as profile rows."""
    return parse_profile_report(read_text_lines(spark, path))
