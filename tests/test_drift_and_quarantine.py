"""Long-term drift with a known slope, and the quarantine of the line queries."""

from __future__ import annotations

from diurnal.operators.analysis import station_drift
from diurnal.operators.profile import profile_totals
from diurnal.plans import jobs, queries
from tests.conftest import lines_df


def _line(station: str, stamp: str, temperature: str) -> str:
    return f"{station} x {stamp} {temperature} 9999.9 x x x x x x x 5"


def test_drift_has_the_slope_of_the_values(spark):
    rows = [_line("1", f"{year}{month:02}01_6", str(10 * month + 0.5 * (year - 2000))) for month in (1, 7) for year in range(2001, 2005)]
    rows = rows[1:]  # a missing month doesn't tilt the fit
    rows += [_line("2", f"{year}0101_6", str(-2 * (year - 2000))) for year in (2001, 2004)] + [_line("3", "20010101_6", "1")]
    found = {(r.station, r.section, r.measure): r for r in station_drift(profile_totals(jobs.archive_observations(lines_df(spark, rows)))).collect()}
    assert {k[2] for k in found} == {"at", "aw"} and {k[1] for k in found} == {1}
    one, two, three = (found[s, 1, "at"] for s in "123")
    assert (one.slope, one.months, one.rank) == (0.5, 7, 2)
    assert (two.slope, two.months, two.rank) == (-2.0, 2, 1)
    assert (three.slope, three.months, three.rank) == (None, 1, None)
    assert found["1", 1, "aw"].slope == 0 and found["1", 1, "aw"].rank == found["2", 1, "aw"].rank == 1


def test_line_queries_write_their_quarantine(spark, scratch):
    # Made-up lines; the second one's temperature can't be read.
    rows = [_line("1", "20010101_6", "1"), _line("1", "20010101_7", "1O.2"), "EOF"]
    lines = lines_df(spark, rows).selectExpr("*", "timestamp_ntz'2001-02-01' file_modified")
    lines.write.parquet(f"{scratch}/reading_lines.parquet")
    for query in (queries.extract_observations, queries.filter_malformed):
        path = f"{scratch}/{query.__name__}"
        assert [r.line_no for r in query(spark, scratch, path).collect()] == [2]
        bad = spark.read.parquet(path).collect()
        assert [(r.file_name, r.line_no, r.value) for r in bad] == [("wx/a.dat", 3, rows[1])] and bad[0].reason
