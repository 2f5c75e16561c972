"""Ready-made queries over a folder of archive tables.

Each function takes a SparkSession and the folder holding the parquet
tables ``reading_lines`` (raw archive lines), ``readings`` (the typed
reading feed) and ``section_lines`` (kept stage-one text), and returns a
DataFrame. Queries that write (reports, tables, quarantines) write under a
fresh folder in the session's shared work folder (``spark.checkpoint.dir``)
unless given an output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analysis, audits, station_reports, surroundings
from ..operators.lines import classify_lines
from ..operators.profile import (
    fill_absent_sections as fill_sections,
    monthly_profile,
    pivot_sections as pivot,
    profile_from_totals,
    profile_totals,
    profile_vector as vector_of,
    round_means as round_section_means,
    rounded_section_means,
    section_means as means_of,
    section_totals as totals_of,
)
from ..operators.readings import (
    assign_day_section as with_section,
    derive_time_parts as time_parts,
    distinct_readings as distinct_by_id,
    latest_versions,
    mask_missing as mask,
    section_readings,
)
from ..session import fresh_path
from ..sources import tables
from ..sources.stage_text import (
    parse_section_means,
    read_profile_report as read_report_folder,
    read_text_lines,
    section_means_lines,
    write_profile_report as write_report,
    write_section_means as write_stage_one,
)
from ..spec import MEASURES, LineStatus
from . import jobs

# ---------------------------------------------------------------- readings


def derive_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month (text) and hour (INT) of every feed row with a usable stamp."""
    return time_parts(tables.readings(spark, folder), keep=["obs_id", "station"])


def assign_day_section(spark: SparkSession, folder: str) -> DataFrame:
    """Hour and section of the day of every feed row with a usable stamp."""
    return with_section(time_parts(tables.readings(spark, folder), keep=["obs_id"])).select(
        "obs_id", "hour", "section"
    )


def mask_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with missing markers replaced by null."""
    r = tables.readings(spark, folder).select("obs_id", "station", "stamp", "temperature", "dew_point", "wind_speed")
    return mask(r)


def section_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sums and valid counts per station, month and section."""
    return totals_of(section_readings(tables.readings(spark, folder)))


def section_means(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded section means of the feed."""
    return means_of(section_readings(tables.readings(spark, folder)))


def round_means(spark: SparkSession, folder: str) -> DataFrame:
    """Section means of the feed rounded as the archive's format rounds."""
    return round_section_means(means_of(section_readings(tables.readings(spark, folder))))


def section_means_from_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stage one over the typed feed; writes stage-one text when ``output`` is given."""
    means = rounded_section_means(section_readings(tables.readings(spark, folder)))
    if output:
        write_stage_one(means, output)
    return means


def monthly_profile_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The 12-value profile per station-month over the typed feed."""
    return monthly_profile(section_readings(tables.readings(spark, folder)))


def distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One feed row per message id."""
    return distinct_by_id(tables.readings(spark, folder))


def validate_readings(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Feed rows whose stamp cannot place them, with the reason, written to a quarantine table."""
    quarantine = quarantine or fresh_path(spark, "feed-quarantine")
    return jobs.validate_feed(spark, tables.readings(spark, folder), quarantine)


def current_readings_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Current version per station and stamp: latest received_at, then larger obs_id."""
    return latest_versions(tables.readings(spark, folder))


def monthly_profile_current(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profiles over the current version of each reading."""
    return monthly_profile(section_readings(latest_versions(tables.readings(spark, folder))))


def late_readings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month: messages, late arrivals and the last arrival."""
    parts = time_parts(distinct_by_id(tables.readings(spark, folder)), keep=["station", "received_at"])
    return analysis.late_readings_by_month(parts)


# ---------------------------------------------------------- stage-one text


def _section_rows(spark: SparkSession, folder: str) -> DataFrame:
    return parse_section_means(tables.section_lines(spark, folder))


def read_section_means(spark: SparkSession, folder: str) -> DataFrame:
    """Typed section means from kept stage-one text."""
    return _section_rows(spark, folder)


def pivot_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Stage-one rows as one row of 12 values per station-month, nulls for absent sections."""
    return pivot(_section_rows(spark, folder))


def fill_absent_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Pivoted profiles with absent sections as zeros."""
    return fill_sections(pivot(_section_rows(spark, folder)))


def profile_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Each station-month profile as one 12-element vector."""
    return vector_of(fill_sections(pivot(_section_rows(spark, folder))))


def profile_report_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stage two over kept stage-one text, writing the report."""
    output = output or fresh_path(spark, "report")
    return jobs.profile_report_job(spark, tables.section_lines(spark, folder), output)


def write_section_means(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write stage-one rows as text and read every written line back."""
    output = output or fresh_path(spark, "stage-one")
    jobs.require_absent(spark, output)
    section_means_lines(_section_rows(spark, folder)).write.mode("errorifexists").text(output)
    return read_text_lines(spark, output)


def write_profile_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the report of stage two and read its data lines back."""
    output = output or fresh_path(spark, "report")
    jobs.profile_report_job(spark, tables.section_lines(spark, folder), output)
    lines = read_text_lines(spark, output)
    return lines.filter(~F.col("value").startswith("STN--- "))


def read_profile_report(spark: SparkSession, folder: str, output: str | None = None, files: int = 4) -> DataFrame:
    """Write the report of stage two in several files, then parse it back."""
    output = output or fresh_path(spark, "report")
    jobs.require_absent(spark, output)
    profile = jobs.profile_from_section_means(_section_rows(spark, folder))
    write_report(profile, output, files=files)
    return read_report_folder(spark, output)


# ------------------------------------------------------------ archive lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.reading_lines(spark, folder)


def _accepted(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Accepted lines with parsed fields (markers kept)."""
    classified = classify_lines(_lines(spark, folder), header=F.col("line_no") == 1)
    return classified.filter(F.col("status") == LineStatus.ACCEPTED).select(
        "file_name", "line_no", "station", "stamp", "year", "month", "hour",
        "temperature", "dew_point", "wind_speed", *extra,
    )


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.archive_observations(_lines(spark, folder))


def _monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profile_totals(_observations(spark, folder))


def extract_observations(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed readings of the accepted archive lines; unreadable lines are
    written to ``quarantine`` with file name, line number and reason."""
    columns = ("file_name", "line_no", "station", "stamp", *MEASURES)
    return jobs.accepted_and_quarantine(_lines(spark, folder), quarantine or fresh_path(spark, "quarantine"), columns)


def filter_malformed(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Accepted archive lines, unchanged; unreadable lines are written to
    ``quarantine`` with file name, line number and reason."""
    columns = ("file_name", "line_no", "value")
    return jobs.accepted_and_quarantine(_lines(spark, folder), quarantine or fresh_path(spark, "quarantine"), columns)


def validate_reading_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every archive line that does not become a reading, with its class;
    unreadable lines are also written to a quarantine table."""
    quarantine = quarantine or fresh_path(spark, "quarantine")
    rejected, _ = jobs.validate_archive(spark, _lines(spark, folder), quarantine)
    return rejected


def section_means_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stage one over the archive lines, writing stage-one text and the quarantine."""
    output = output or fresh_path(spark, "section-means")
    return jobs.section_means_job(spark, _lines(spark, folder), output)


def monthly_profile_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole job over the archive lines, writing both text outputs."""
    output = output or fresh_path(spark, "profile")
    return jobs.monthly_profile_job(spark, _lines(spark, folder), output)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded means per station, month and hour of the stamp."""
    return analysis.hourly_profile(_observations(spark, folder))


def yearly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The 12-value profile per station and year."""
    return monthly_profile(_observations(spark, folder), ["station", "year"])


def climatology_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The 12-value profile per station and calendar month over all years."""
    return monthly_profile(_observations(spark, folder), ["station", "month"])


def profile_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Each station-month's departure from the station's normal for that month."""
    return analysis.profile_anomaly(_monthly_totals(spark, folder))


def network_monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide profile per month and the number of reporting stations."""
    return analysis.network_profile(_monthly_totals(spark, folder))


def profile_zero_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The reason behind every zero of the monthly profile."""
    return analysis.profile_zero_flags(_monthly_totals(spark, folder))


def missing_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month: accepted readings and missing markers per measure."""
    return analysis.missing_value_summary(_accepted(spark, folder))


def months_touched_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date: the station-months its files add readings to."""
    return analysis.months_touched_by_delivery(_accepted(spark, folder, "file_modified"))


def station_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: span, months, files and readings of its archive."""
    return analysis.station_inventory(_accepted(spark, folder))


def approx_station_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting stations per month."""
    return analysis.approx_station_count(_accepted(spark, folder))


def approx_section_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate temperature percentiles per station, month and section."""
    return analysis.approx_section_quantiles(_observations(spark, folder))


def monthly_profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly profile rows over the archive lines, without writing."""
    return profile_from_totals(_monthly_totals(spark, folder))



def file_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive file: its first line and whether skipping it loses a reading."""
    return audits.file_header_audit(_lines(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings found on more than one accepted line."""
    return audits.duplicate_line_report(_lines(spark, folder))


def duplicate_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered again with identical content, and their originals."""
    return audits.duplicate_file_report(_lines(spark, folder))


def section_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling of each station-month section: readings, hours, days, valid values."""
    day = F.substring(F.col("stamp"), 7, 2)
    accepted = _accepted(spark, folder).select(
        "station", "year", "month", "hour", day.alias("day"), "temperature", "dew_point", "wind_speed"
    )
    return analysis.section_coverage(mask(with_section(accepted)))


def dead_sensor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files where one measure is missing on every line of a station."""
    return analysis.dead_sensor_report(_accepted(spark, folder))


def profile_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each station-month profile from the same month a year before."""
    return analysis.profile_trend(_monthly_totals(spark, folder))


def station_drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by how fast their monthly profile changes over the years."""
    return analysis.station_drift(_monthly_totals(spark, folder))


def monthly_climate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily high and low per station-month, and its extremes with their days."""
    return station_reports.monthly_climate(mask(_accepted(spark, folder)))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of a station longer than a day, where archive files may be missing."""
    return station_reports.reporting_gaps(_accepted(spark, folder))


def archive_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per station-month: hours only in the archive or the feed, and where they disagree."""
    feed = time_parts(latest_versions(tables.readings(spark, folder)), keep=["station", "stamp", "temperature", "dew_point", "wind_speed"])
    return station_reports.reconcile(mask(_accepted(spark, folder)), mask(feed))


def geographic_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other stations, by location, of every station with readings."""
    reporting = _accepted(spark, folder).select("station").distinct()
    return surroundings.nearest_stations(tables.stations(spark, folder).join(reporting, "station", "left_semi"))


def neighbor_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each monthly profile value departs from the nearest stations' values."""
    totals = _monthly_totals(spark, folder).checkpoint()
    known = tables.stations(spark, folder).join(totals.select("station").distinct(), "station", "left_semi")
    return surroundings.departures(surroundings.profile_values(totals), surroundings.nearest_stations(known))
