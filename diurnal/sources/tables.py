"""Parquet tables of the archive, by name, from a folder holding them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads: raw archive lines, the typed reading feed, kept
# stage-one text and the station register.
READING_LINES = "reading_lines"
READINGS = "readings"
SECTION_LINES = "section_lines"
STATIONS = "stations"


def spread(df: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Use every core even when the source has fewer splits than cores.

    A large table arrives in many splits (row groups, file blocks) and is
    returned as it is. A table stored as one or a few row groups would
    otherwise be parsed by one task; it is spread over the cluster's
    default parallelism first, a shuffle that only happens when the input
    is small. Hashing on a unique ``key`` spreads evenly and gives the same
    placement on every retry; without one, rows go round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *key) if key else df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines: file_name, line_no, value, file_modified. Parsing a
    line is the costliest step of every job, so a table in too few splits
    is spread over all cores first."""
    return spread(read_table(spark, folder, READING_LINES), key=("file_name", "line_no"))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Reading feed: obs_id, station, stamp, 3 measures, received_at.
    Read as stored, so filters and column pruning reach the scan."""
    return read_table(spark, folder, READINGS)


def section_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stage-one text lines: file_name, line_no, value."""
    return read_table(spark, folder, SECTION_LINES)


def stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station register: station, name, latitude, longitude, elevation."""
    return read_table(spark, folder, STATIONS)
