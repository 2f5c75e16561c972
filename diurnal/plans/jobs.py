"""The profile jobs: archive lines to section means, monthly profiles and reports.

``monthly_profile_job`` is the whole job. It reads archive lines once,
aggregates them into wide per-station-month totals in a single shuffle
(partial aggregation on the map side, so a busy station costs one row per
task and key before the exchange), checkpoints those totals to the shared
work folder, and derives both text outputs and the returned profile from
them. Unreadable lines are written to a quarantine table with their file
name and line number, or fail the run in strict mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lines import accepted_only, archive_place, classify_lines, rejected_lines
from ..operators.profile import (
    fill_absent_sections,
    profile_from_totals,
    profile_totals,
    sections_from_totals,
)
from ..operators.readings import assign_day_section, mask_missing, validate_readings
from ..session import fresh_path, path_exists, work_dir
from ..sources.stage_text import (
    parse_section_means,
    read_text_lines,
    write_profile_report,
    write_section_means,
)
from ..spec import KEY, MEASURES, PROFILE_COLUMNS, SECTIONS, LineStatus

STAGE_ONE_SUFFIX = "_3v"
QUARANTINE_SUFFIX = "_quarantine"


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output already exists (empty entries
    are ignored), so a job never leaves one output written and the next
    refused."""
    for p in paths:
        if p and path_exists(spark, p):
            raise FileExistsError(f"output already exists: {p}")


def archive_observations(
    lines: DataFrame,
    on_error: str = "drop",
    header: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Accepted archive lines as profile input: station, year, month, hour,
    section and the three measures with missing markers masked to null,
    after the input columns named in ``keep``."""
    if header is None:
        header = F.col("line_no") == 1
    classified = classify_lines(lines, header=header)
    where = archive_place() if "line_no" in lines.columns else F.col("file_name")
    accepted = accepted_only(classified, on_error, where)
    obs = accepted.select(*keep, *KEY, "hour", *MEASURES)
    return mask_missing(assign_day_section(obs))


def accepted_and_quarantine(
    lines: DataFrame, quarantine: str, columns: Sequence[str], derived: Mapping[str, Column] | None = None
) -> DataFrame:
    """``columns`` of the accepted archive lines; unreadable lines go to
    ``quarantine`` with file name, line number, text and reason. ``derived``
    adds further columns worked out from the line's tokens.

    One pass over the archive feeds both: it writes the lines apart by status,
    and each output reads its own part.
    """
    spark = lines.sparkSession
    require_absent(spark, quarantine)
    bad = F.col("status") == LineStatus.UNREADABLE
    kept = classify_lines(lines, header=F.col("line_no") == 1).filter(bad | (F.col("status") == LineStatus.ACCEPTED))
    needed = list(dict.fromkeys(["file_name", "line_no", *columns, "value", "reason", "status"]))
    text = F.col("value") if "value" in columns else F.when(bad, F.col("value"))
    kept = kept.withColumns({"value": text, **(derived or {})}).select(*needed, *(derived or {}))
    parts = fresh_path(spark, "lines-by-status")
    kept.write.partitionBy("status").parquet(parts)
    stored = spark.read.schema(kept.schema).parquet(parts)
    stored.filter(bad).select("file_name", "line_no", "status", "value", "reason").write.parquet(quarantine)
    return stored.filter(F.col("status") == LineStatus.ACCEPTED).select(*columns, *(derived or {}))


LINE_PLACE = ("file_name", "line_no")
TEXT_PLACE = ("file_name", "_path", "_start", "_row")


def _q(name: str) -> str:
    return f"_q_{name}"


def totals_with_quarantine(
    lines: DataFrame,
    header: Column | None = None,
    keep: Sequence[str] = (),
    place: Sequence[str] = LINE_PLACE,
) -> DataFrame:
    """One pass over the archive for both the profile and the quarantine.

    Accepted lines are grouped by station-month into wide totals; each
    unreadable line becomes its own group keyed by its ``place`` columns
    (file and line number, or file, split and row for text read without
    line numbers), so the same scan and the same shuffle carry the (few)
    unreadable lines. The quarantined text rides in the grouping key, so
    every aggregate buffer stays fixed-width and the plan stays a hash
    aggregation. Columns in ``keep`` (e.g. a batch name) lead every
    grouping key. Split the result with :func:`split_totals`.
    """
    if header is None:
        header = F.col("line_no") == 1
    classified = classify_lines(lines, header=header)
    bad = F.col("status") == LineStatus.UNREADABLE
    good = F.col("status") == LineStatus.ACCEPTED
    carried = [*place, "value", "reason"]
    kept = classified.filter(good | bad).select(
        *keep,
        *[F.when(good, F.col(k)).alias(k) for k in KEY],
        F.when(good, F.col("hour")).alias("hour"),
        *[F.when(good, F.col(m)).alias(m) for m in MEASURES],
        *[F.when(bad, F.col(c)).alias(_q(c)) for c in carried],
    )
    obs = mask_missing(assign_day_section(kept))
    return profile_totals(obs, [*keep, *KEY, *[_q(c) for c in carried]])


def split_totals(combined: DataFrame, place: Sequence[str] = LINE_PLACE) -> tuple[DataFrame, DataFrame]:
    """(wide totals per station-month, quarantine rows) of
    :func:`totals_with_quarantine`. Quarantine rows hold the leading
    ``keep`` columns, the ``place`` columns, status, value and reason."""
    carried = [*place, "value", "reason"]
    is_bad = F.col(_q("reason")).isNotNull()
    totals = combined.filter(~is_bad).drop(*[_q(c) for c in carried])
    leading = combined.columns[: combined.columns.index(KEY[0])]
    quarantine = combined.filter(is_bad).select(
        *leading,
        *[F.col(_q(c)).alias(c) for c in place],
        F.lit(LineStatus.UNREADABLE).alias("status"),
        F.col(_q("value")).alias("value"),
        F.col(_q("reason")).alias("reason"),
    )
    return totals, quarantine


def _profile_totals_and_quarantine(
    spark: SparkSession, lines: DataFrame, on_error: str, quarantine: str
) -> DataFrame:
    """Checkpointed wide totals; the quarantine is written from the same
    pass, or, in strict mode, the first unreadable line fails the run."""
    if on_error == "fail":
        return profile_totals(archive_observations(lines, on_error)).checkpoint(eager=True)
    combined = totals_with_quarantine(lines).checkpoint(eager=True)
    totals, bad = split_totals(combined)
    bad.write.mode("errorifexists").parquet(quarantine)
    return totals


def _write_outputs(totals: DataFrame, output: str) -> DataFrame:
    """Stage-one text at ``<output>_3v`` and the report at ``<output>``,
    both from the same (checkpointed) totals; returns the profile rows."""
    write_section_means(sections_from_totals(totals), output + STAGE_ONE_SUFFIX)
    profile = profile_from_totals(totals)
    write_profile_report(profile, output)
    return profile


def section_means_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    quarantine: str | None = None,
    on_error: str = "drop",
) -> DataFrame:
    """Stage one: archive lines to rounded section means per station, month
    and section, written as stage-one text at ``output``.

    Returns the means (from checkpointed totals, so returning them does not
    rescan the archive). Unreadable lines go to ``quarantine`` (default
    ``<output>_quarantine``) or, with ``on_error="fail"``, stop the job.
    """
    quarantine = quarantine or output + QUARANTINE_SUFFIX
    require_absent(spark, output, quarantine if on_error == "drop" else None)
    work_dir(spark)
    totals = _profile_totals_and_quarantine(spark, lines, on_error, quarantine)
    means = sections_from_totals(totals)
    write_section_means(means, output)
    return means


def monthly_profile_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    quarantine: str | None = None,
    on_error: str = "drop",
) -> DataFrame:
    """The whole job: archive lines to one 12-value profile per station and
    month. Writes stage-one text to ``<output>_3v`` and the report to
    ``<output>``; either existing is an error. Returns the profile rows.

    The archive is read once: totals and quarantine come from one pass and
    one shuffle, and both text outputs are written from the checkpointed
    totals."""
    stage_one = output + STAGE_ONE_SUFFIX
    quarantine = quarantine or output + QUARANTINE_SUFFIX
    require_absent(spark, output, stage_one, quarantine if on_error == "drop" else None)
    work_dir(spark)
    totals = _profile_totals_and_quarantine(spark, lines, on_error, quarantine)
    return _write_outputs(totals, output)


def profile_from_section_means(means: DataFrame) -> DataFrame:
    """Stage two over stage-one rows: one row per station-month with the
    sections' values as read and zeros for absent sections.

    A section outside 1-4 or a station, year, month and section seen twice
    fails the job. The check rides on the pivot's own aggregation, so stage
    two stays one shuffle.
    """
    sec = F.col("section")
    bad_section = ~sec.between(1, 4) | sec.isNull()
    fail_range = F.raise_error(F.concat(F.lit("section outside 1-4 in stage-one row for "),
                                        F.concat_ws(" ", *KEY)))
    checked = means.filter(F.when(bad_section, fail_range.isNull()).otherwise(F.lit(True)))
    aggs = []
    for s in SECTIONS:
        aggs.append(F.count(F.when(sec == s, F.lit(1))).alias(f"_n{s}"))
        for m, code in zip(MEASURES, ("at", "ad", "aw")):
            aggs.append(F.max(F.when(sec == s, F.col(f"avg_{m}"))).alias(f"s{s}_{code}"))
    wide = checked.groupBy(*KEY).agg(*aggs)
    dup = F.greatest(*[F.col(f"_n{s}") for s in SECTIONS]) > 1
    fail_dup = F.raise_error(F.concat(F.lit("section seen twice in stage-one text for "), F.concat_ws(" ", *KEY)))
    unique = wide.filter(F.when(dup, fail_dup.isNull()).otherwise(F.lit(True)))
    return fill_absent_sections(unique.select(*KEY, *PROFILE_COLUMNS))


def profile_report_job(spark: SparkSession, stage_one_lines: DataFrame, output: str) -> DataFrame:
    """Stage two alone over kept stage-one text lines (column ``value``):
    monthly profiles, written as the report at ``output``."""
    require_absent(spark, output)
    work_dir(spark)
    profile = profile_from_section_means(parse_section_means(stage_one_lines)).checkpoint(eager=True)
    write_profile_report(profile, output)
    return profile


def validate_archive(
    spark: SparkSession, lines: DataFrame, quarantine: str | None = None, strict: bool = False
) -> tuple[DataFrame, dict[str, int]]:
    """Every archive line that does not become a reading, with its class
    and reason, plus a count per class. Unreadable lines are written to
    ``quarantine`` when given; in strict mode any unreadable line fails the
    run after the report is written."""
    work_dir(spark)
    rejected = rejected_lines(lines).checkpoint(eager=True)
    counts = {r["status"]: r["count"] for r in rejected.groupBy("status").count().collect()}
    if quarantine:
        rejected.filter(F.col("status") == LineStatus.UNREADABLE).write.mode("errorifexists").parquet(quarantine)
    if strict and counts.get(LineStatus.UNREADABLE, 0):
        raise ValueError(f"{counts[LineStatus.UNREADABLE]} unreadable archive lines (see {quarantine or 'the report'})")
    return rejected, counts


def validate_feed(spark: SparkSession, readings: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Feed rows whose stamp cannot place them, with the reason, written to
    ``quarantine`` when given."""
    rejected = validate_readings(readings)
    if quarantine:
        rejected.write.mode("errorifexists").parquet(quarantine)
        return readings.sparkSession.read.parquet(quarantine)
    return rejected


def run_monthly_profile_job(
    spark: SparkSession, input_path: str, output_path: str, on_error: str = "drop"
) -> DataFrame:
    """Entry point over a folder of archive text files (plain or compressed).

    The archive is read once: the first line of every file is recognised
    by its position, and unreadable lines carry their file, split and row.
    Their line numbers follow directly for lines in a file's first split;
    only when one lies further in does a counting pass over the text give
    the offsets of later splits.
    """
    from ..sources.archive import read_archive_positions

    stage_one = output_path + STAGE_ONE_SUFFIX
    quarantine = output_path + QUARANTINE_SUFFIX
    require_absent(spark, output_path, stage_one, quarantine if on_error == "drop" else None)
    work_dir(spark)
    positioned = read_archive_positions(spark, input_path)
    header = (F.col("_start") == 0) & (F.col("_row") == 0)
    if on_error == "fail":
        where = F.concat_ws(" ", F.col("file_name"), F.lit("split at byte"), F.col("_start").cast("string"),
                            F.lit("row"), (F.col("_row") + 1).cast("string"))
        obs = accepted_only(classify_lines(positioned, header=header), "fail", where)
        totals = profile_totals(mask_missing(assign_day_section(obs.select(*KEY, "hour", *MEASURES))))
        return _write_outputs(totals.checkpoint(eager=True), output_path)
    combined = totals_with_quarantine(positioned, header=header, place=TEXT_PLACE).checkpoint(eager=True)
    totals, bad = split_totals(combined, place=TEXT_PLACE)
    numbered = number_quarantine(spark, bad.checkpoint(eager=True), input_path)
    numbered.select("file_name", "line_no", "status", "value", "reason").write.mode("errorifexists").parquet(
        quarantine
    )
    return _write_outputs(totals, output_path)


def number_quarantine(
    spark: SparkSession, bad: DataFrame, input_path: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Line numbers for positioned quarantine rows (``_path``, ``_start``,
    ``_row``) of the archive read from ``input_path`` (and ``files``).
    Rows in a file's first split are numbered directly; a counting pass
    over the same files runs only when some row lies further in. ``bad``
    should be materialised (it is read twice)."""
    from ..sources.archive import number_lines, split_line_offsets

    if bad.filter(F.col("_start") > 0).isEmpty():
        return bad.withColumn("line_no", F.col("_row") + 1)
    return number_lines(bad, split_line_offsets(spark, input_path, files))


def run_profile_report_job(spark: SparkSession, stage_one_path: str, output_path: str) -> DataFrame:
    """Entry point over a kept stage-one folder (every file)."""
    return profile_report_job(spark, read_text_lines(spark, stage_one_path), output_path)
