"""End to end: a small archive file through the whole job, byte for byte.

The input covers every section boundary, hour 24, per-measure markers, a
measure with no valid reading, absent sections, markers of one measure used
as values of another, rounding ties, negative zero, dropped lines and key
order (station '1000' sorts before '100'). The readings are made up.
"""

from __future__ import annotations

import glob
import os

import pytest

from diurnal.plans.jobs import monthly_profile_job, run_monthly_profile_job, run_profile_report_job
from diurnal.spec import REPORT_HEADER_KEY, REPORT_HEADER_VALUES

ARCHIVE = [
    "STN X1 STAMP TEMP DEWP X5 X6 X7 X8 X9 X10 X11 WIND",
    "100 x 20060101_5 10.0 1.0 x x x x x x x 2.0",
    "100 x 20060102_11 20.0 9999.9 x x x x x x x 4.0",
    "100 x 20060101_12 30.0 -5.5 x x x x x x x 999.9",
    "100 x 20060101_17 9999.9 -6.5 x x x x x x x 999.9",
    "100 x 20060101_18 0.4 -0.4 x x x x x x x 0.0",
    "100 x 20060101_23 0.6 -0.6 x x x x x x x 0.25",
    "100 x 20060101_0 100.0 3.0 x x x x x x x 1.0",
    "100 x 20060101_4 101.0 3.0 x x x x x x x 1.0",
    "100 x 20060101_24 101.0 4.0 x x x x x x x 1.0",
    "100 x 20060201_05 999.9 2.675 x x x x x x x 9999.9 extra",
    "  1000   x 20060101_13 -0.004 7.0 x x x x x x x 8.0",
    "short line",
    "100 x 20060101 1.0 1.0 x x x x x x x 1.0",
    "100 x 20060101_ 1.0 1.0 x x x x x x x 1.0",
]

STAGE_ONE = [
    "1000 2006 01 2\t-.00 7.00 8.00",
    "100 2006 01 1\t15.00 1.00 3.00",
    "100 2006 01 2\t30.00 -6.00 .00",
    "100 2006 01 3\t.50 -.50 .12",
    "100 2006 01 4\t100.67 3.33 1.00",
    "100 2006 02 1\t999.90 2.67 9999.90",
]

HEADER = f"{REPORT_HEADER_KEY}\t{REPORT_HEADER_VALUES}"
REPORT = [
    "1000 2006 01\t00.00 00.00 00.00 -00.00 07.00 08.00 00.00 00.00 00.00 00.00 00.00 00.00 ",
    "100 2006 01\t15.00 01.00 03.00 30.00 -06.00 00.00 00.50 -00.50 00.12 100.67 03.33 01.00 ",
    "100 2006 02\t999.90 02.67 9999.90 00.00 00.00 00.00 00.00 00.00 00.00 00.00 00.00 00.00 ",
]


def read_parts(folder):
    """Lines of every part file in name order, with each file's lines."""
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    per_file = []
    for f in files:
        with open(f, encoding="utf-8", newline="") as handle:
            text = handle.read()
        if not text:
            per_file.append([])
            continue
        assert text.endswith("\n")
        per_file.append(text[:-1].split("\n"))
    return per_file


def archive_table(spark):
    rows = [("wx/f1.dat", i + 1, v) for i, v in enumerate(ARCHIVE)]
    return spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")


def check_outputs(output):
    stage_one = [line for part in read_parts(output + "_3v") for line in part]
    assert stage_one == STAGE_ONE
    report = read_parts(output)
    assert report and all(part[0] == HEADER for part in report)
    assert [line for part in report for line in part[1:]] == REPORT


def test_monthly_profile_job_golden(spark, scratch):
    output = os.path.join(scratch, "out")
    rows = monthly_profile_job(spark, archive_table(spark), output)
    check_outputs(output)
    assert rows.count() == 3


def test_job_from_text_files_golden(spark, scratch):
    archive = os.path.join(scratch, "archive", "2006")
    os.makedirs(archive)
    with open(os.path.join(archive, "f1.dat"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(ARCHIVE) + "\n")
    output = os.path.join(scratch, "out")
    run_monthly_profile_job(spark, os.path.join(scratch, "archive"), output)
    check_outputs(output)


def test_stage_two_alone_reads_kept_text(spark, scratch):
    output = os.path.join(scratch, "out")
    monthly_profile_job(spark, archive_table(spark), output)
    again = os.path.join(scratch, "again")
    run_profile_report_job(spark, output + "_3v", again)
    assert [line for part in read_parts(again) for line in part[1:]] == REPORT


def test_existing_output_is_an_error(spark, scratch):
    output = os.path.join(scratch, "out")
    os.makedirs(output)
    with pytest.raises(FileExistsError):
        monthly_profile_job(spark, archive_table(spark), output)


def test_quarantine_names_file_and_line(spark, scratch):
    table = archive_table(spark).union(
        spark.createDataFrame([("wx/f1.dat", 99, "100 x 20060101_HR 1 1 x x x x x x x 1")],
                              "file_name STRING, line_no BIGINT, value STRING")
    )
    output = os.path.join(scratch, "out")
    monthly_profile_job(spark, table, output)
    bad = spark.read.parquet(output + "_quarantine").collect()
    assert [(r.file_name, r.line_no, r.status) for r in bad] == [("wx/f1.dat", 99, "unreadable")]


def test_strict_mode_fails(spark, scratch):
    table = archive_table(spark).union(
        spark.createDataFrame([("wx/f1.dat", 99, "100 x 20060101_5 M 1 x x x x x x x 1")],
                              "file_name STRING, line_no BIGINT, value STRING")
    )
    with pytest.raises(Exception, match="unreadable archive line"):
        monthly_profile_job(spark, table, os.path.join(scratch, "out"), on_error="fail")


@pytest.mark.parametrize("split_bytes", [None, "64"])
def test_text_job_quarantine_line_numbers(spark, scratch, split_bytes):
    archive = os.path.join(scratch, "archive")
    os.makedirs(archive)
    bad = "100 x 20060101_5 1O.2 1 x x x x x x x 1"  # made-up unreadable reading
    lines = [ARCHIVE[0], bad] + ARCHIVE[1:] + [bad]
    with open(os.path.join(archive, "f.dat"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_open = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        if split_bytes:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
        output = os.path.join(scratch, "out")
        run_monthly_profile_job(spark, archive, output)
        got = sorted((r.file_name, r.line_no) for r in spark.read.parquet(output + "_quarantine").collect())
        assert got == [("f.dat", 2), ("f.dat", len(lines))]
        assert [line for part in read_parts(output) for line in part[1:]] == REPORT
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_open)


def test_header_only_archive_gives_a_report_with_just_its_header(spark, scratch):
    table = spark.createDataFrame([("wx/h.dat", 1, ARCHIVE[0])], "file_name STRING, line_no BIGINT, value STRING")
    output = os.path.join(scratch, "out")
    assert monthly_profile_job(spark, table, output).count() == 0
    assert [line for part in read_parts(output + "_3v") for line in part] == []
    report = read_parts(output)
    assert report and all(part == [HEADER] for part in report)


def test_mean_over_files_is_the_true_mean(spark, scratch):
    rows = [
        ("a.dat", 1, ARCHIVE[0]), ("a.dat", 2, "100 x 20060101_5 10.0 1.0 x x x x x x x 1.0"),
        ("a.dat", 3, "100 x 20060101_6 20.0 1.0 x x x x x x x 1.0"),
        ("b.dat", 1, ARCHIVE[0]), ("b.dat", 2, "100 x 20060101_7 60.0 1.0 x x x x x x x 1.0"),
    ]
    table = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING").repartition(3)
    got = monthly_profile_job(spark, table, os.path.join(scratch, "out")).collect()
    assert [(r.station, r.s1_at) for r in got] == [("100", 30.0)]
