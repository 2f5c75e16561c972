"""Archive audits: headers, repeated lines and resent files.

Repeated content is found in two phases. A first pass shuffles only short
fingerprints (two independent hashes, 96 bits) to find candidate groups;
the text itself is only moved for those candidates, and the final counts
and comparisons are exact on the text, so a hash collision can never make
a report wrong, only add a candidate that the exact phase discards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tokenize
from ..spec import LineStatus
from .lines import classify_lines


def file_header_audit(lines: DataFrame) -> DataFrame:
    """Per file: its first line, whether that line would be a reading,
    the number of lines and the landing time. Counts come from a hash
    aggregation over two narrow columns; only first lines are parsed."""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max("file_modified").alias("landed"),
    )
    first = lines.filter(F.col("line_no") == 1).select("file_name", F.col("value").alias("first_line"))
    # Rows sharing a file name and line number are copies: distinct keeps one.
    classified = classify_lines(first.distinct(), value="first_line")
    reading = F.coalesce(F.col("status") == LineStatus.ACCEPTED, F.lit(False))
    heads = classified.select("file_name", "first_line", reading.alias("first_is_reading"))
    joined = per_file.join(heads, "file_name", "left")
    return joined.select(
        "file_name",
        "first_line",
        F.coalesce(F.col("first_is_reading"), F.lit(False)).alias("first_is_reading"),
        "line_count",
        "landed",
    )


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Token lists found on two or more accepted lines: ``line_text`` (the
    tokens joined by single spaces), station, stamp, ``copies`` and the
    number of distinct ``files`` holding them."""
    accepted = classify_lines(lines, header=F.col("line_no") == 1).filter(
        F.col("status") == LineStatus.ACCEPTED
    )
    text = F.concat_ws(" ", tokenize(F.col("value")))
    keyed = accepted.select(
        "file_name", "station", "stamp", text.alias("line_text"),
        F.xxhash64(text).alias("_h1"), F.hash(text).alias("_h2"),
    )
    candidates = (
        keyed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= 2).select("_h1", "_h2")
    ).checkpoint(eager=True)
    dup = keyed.join(candidates, ["_h1", "_h2"], "left_semi")
    # Station and stamp are tokens of the text, so they can join the key
    # and every aggregate stays a fixed-width hash aggregation.
    per_file = dup.groupBy("line_text", "station", "stamp", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy("line_text", "station", "stamp")
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .filter(F.col("copies") >= 2)
    )


def duplicate_file_report(lines: DataFrame) -> DataFrame:
    """Files whose content (line count and the text at every line number)
    equals an earlier file's: file_name, its original (earliest landing,
    then smallest name), and both landing times."""
    row_hash1 = F.xxhash64(F.col("line_no"), F.col("value"))
    row_hash2 = F.hash(F.col("line_no"), F.col("value"))
    fingerprints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.bit_xor(row_hash1).alias("_f1"),
        F.bit_xor(row_hash2).alias("_f2"),
        F.max("file_modified").alias("landed"),
    )
    group = Window.partitionBy("_lines", "_f1", "_f2")
    first = group.orderBy("landed", "file_name")
    ranked = fingerprints.select(
        "file_name",
        "landed",
        F.count(F.lit(1)).over(group).alias("_size"),
        F.first("file_name").over(first).alias("original"),
        F.first("landed").over(first).alias("original_landed"),
    )
    pairs = ranked.filter((F.col("_size") > 1) & (F.col("file_name") != F.col("original"))).select(
        "file_name", "original", "landed", "original_landed"
    ).checkpoint(eager=True)
    # Exact check: every line of the copy equals the original's line.
    copy_lines = lines.join(pairs.select("file_name", "original"), "file_name").select(
        "file_name", "original", "line_no", F.col("value").alias("_v")
    )
    originals = pairs.select(F.col("original").alias("file_name")).distinct()
    orig_lines = lines.join(originals, "file_name", "left_semi").select(
        F.col("file_name").alias("original"), "line_no", F.col("value").alias("_o")
    )
    compared = copy_lines.join(orig_lines, ["original", "line_no"], "left")
    mismatched = compared.filter(F.col("_o").isNull() | (F.col("_o") != F.col("_v"))).select("file_name").distinct()
    return pairs.join(mismatched, "file_name", "left_anti")
