"""DuckDB statements that state what the table queries return.

They run over the parquet tables registered as views named ``reading_lines``,
``readings`` and ``section_lines`` and serve as independent checks of the
Spark plans: same line rules, masking, exact sums and rounding, written the
plain way (one statement each). Rounding uses ``printf('%.2f')``, which
rounds the exact binary value half-even like the archive's number format.
"""

from __future__ import annotations

from ..spec import MEASURE_CODES, MEASURES, SECTIONS

# --------------------------------------------------------------- fragments

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(tok: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({tok}, '{NUMBER_RE}') AND isfinite(TRY_CAST({tok} AS DOUBLE)) "
        f"THEN TRY_CAST({tok} AS DOUBLE) END"
    )


def _hour(stamp: str) -> str:
    piece = f"string_split({stamp}, '_')[2]"
    return f"CASE WHEN regexp_full_match({piece}, '[+-]?[0-9]+') THEN TRY_CAST({piece} AS INTEGER) END"


SECTION_CASE = (
    "CASE WHEN hour BETWEEN 5 AND 11 THEN 1 WHEN hour BETWEEN 12 AND 17 THEN 2 "
    "WHEN hour BETWEEN 18 AND 23 THEN 3 ELSE 4 END"
)

# Archive lines parsed and classified; ``accepted`` keeps markers,
# ``observations`` masks them and adds the section.
LINES_CTE = f"""
tok AS (
  SELECT file_name, line_no, value, file_modified,
         regexp_split_to_array(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                               '[ \\t\\n\\x0B\\f\\r]+') AS t
  FROM reading_lines
),
parsed AS (
  SELECT *, len(t) AS n, t[1] AS station, t[3] AS stamp, {_hour('t[3]')} AS hour,
         {_num('t[4]')} AS temperature, {_num('t[5]')} AS dew_point, {_num('t[13]')} AS wind_speed
  FROM tok
),
classified AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN n < 3 OR length(stamp) < 6 OR NOT regexp_matches(stamp, '_[^_]') THEN 'dropped'
         WHEN hour IS NULL OR n < 13 THEN 'unreadable'
         WHEN temperature IS NULL OR dew_point IS NULL OR wind_speed IS NULL THEN 'unreadable'
         ELSE 'accepted' END AS status
  FROM parsed
),
accepted AS (
  SELECT file_name, line_no, value, file_modified, t, station, stamp,
         substr(stamp, 1, 4) AS year, substr(stamp, 5, 2) AS month, hour,
         temperature, dew_point, wind_speed
  FROM classified WHERE status = 'accepted'
),
observations AS (
  SELECT station, year, month, hour, {SECTION_CASE} AS section,
         nullif(temperature, 9999.9) AS temperature, nullif(dew_point, 9999.9) AS dew_point,
         nullif(wind_speed, 999.9) AS wind_speed
  FROM accepted
)"""

# Feed rows with a usable stamp, parts, section and masked measures.
READINGS_CTE = f"""
feed_parts AS (
  SELECT *, substr(stamp, 1, 4) AS year, substr(stamp, 5, 2) AS month, {_hour('stamp')} AS hour
  FROM feed
  WHERE stamp IS NOT NULL AND length(stamp) >= 6 AND regexp_matches(stamp, '_[^_]')
),
observations AS (
  SELECT station, year, month, hour, {SECTION_CASE} AS section,
         nullif(temperature, 9999.9) AS temperature, nullif(dew_point, 9999.9) AS dew_point,
         nullif(wind_speed, 999.9) AS wind_speed
  FROM feed_parts WHERE hour IS NOT NULL
)"""


def _mean(m: str, where: str = "") -> str:
    f = f" FILTER (WHERE {where})" if where else ""
    return (
        f"CASE WHEN count({m}){f} > 0 THEN sum({m}::DECIMAL(38,6)){f}::DOUBLE / count({m}){f} ELSE 0 END"
    )


def _round(x: str) -> str:
    return f"printf('%.2f', {x})::DOUBLE"


def _profile_select(keys: str, source: str = "observations") -> str:
    cols = []
    for s in SECTIONS:
        for m in MEASURES:
            cell = f"CASE WHEN count(*) FILTER (WHERE section = {s}) > 0 THEN {_round(_mean(m, f'section = {s}'))} ELSE 0 END"
            cols.append(f"{cell} AS s{s}_{MEASURE_CODES[m]}")
    return f"SELECT {keys}, " + ",\n  ".join(cols) + f"\nFROM {source} GROUP BY {keys}"


SECTION_MEANS_SELECT = (
    "SELECT station, year, month, section, "
    + ", ".join(f"{_round(_mean(m))} AS avg_{m}" for m in MEASURES)
    + " FROM observations GROUP BY station, year, month, section"
)

# --------------------------------------------------------------- statements

EXTRACT_OBSERVATIONS = f"""WITH {LINES_CTE}
SELECT file_name, line_no, station, stamp, temperature, dew_point, wind_speed FROM accepted"""

FILTER_MALFORMED = f"""WITH {LINES_CTE}
SELECT file_name, line_no, value FROM accepted"""

VALIDATE_READING_LINES_KEYS = f"""WITH {LINES_CTE}
SELECT file_name, line_no, status, value FROM classified WHERE status <> 'accepted'"""

SECTION_MEANS_JOB = f"WITH {LINES_CTE}\n{SECTION_MEANS_SELECT}"

MONTHLY_PROFILE_JOB = f"WITH {LINES_CTE}\n{_profile_select('station, year, month')}"

YEARLY_PROFILE = f"WITH {LINES_CTE}\n{_profile_select('station, year')}"

CLIMATOLOGY_PROFILE = f"WITH {LINES_CTE}\n{_profile_select('station, month')}"

HOURLY_PROFILE = f"""WITH {LINES_CTE}
SELECT station, year, month, hour, count(*) AS readings,
  {', '.join(f'{_round(_mean(m))} AS avg_{m}' for m in MEASURES)}
FROM observations GROUP BY station, year, month, hour"""

NETWORK_MONTHLY_PROFILE = f"""WITH {LINES_CTE},
prof AS ({_profile_select('year, month')}),
st AS (SELECT year, month, count(DISTINCT station) AS stations FROM observations GROUP BY year, month)
SELECT prof.year, prof.month, st.stations, {', '.join(f'prof.s{s}_{MEASURE_CODES[m]}' for s in SECTIONS for m in MEASURES)}
FROM prof JOIN st USING (year, month)"""

PROFILE_ANOMALY = f"""WITH {LINES_CTE},
mon AS ({_profile_select('station, year, month')}),
clim AS ({_profile_select('station, month')}),
present AS (SELECT station, year, month, {', '.join(f'count(*) FILTER (WHERE section = {s}) AS n{s}' for s in SECTIONS)}
            FROM observations GROUP BY station, year, month)
SELECT mon.station, mon.year, mon.month,
  {', '.join(f"CASE WHEN present.n{s} > 0 THEN {_round(f'mon.s{s}_{MEASURE_CODES[m]} - clim.s{s}_{MEASURE_CODES[m]}')} END AS s{s}_{MEASURE_CODES[m]}" for s in SECTIONS for m in MEASURES)}
FROM mon JOIN clim ON mon.station = clim.station AND mon.month = clim.month
JOIN present ON present.station = mon.station AND present.year = mon.year AND present.month = mon.month"""

MISSING_VALUE_SUMMARY = f"""WITH {LINES_CTE}
SELECT station, year, month, count(*) AS readings,
  count(*) FILTER (WHERE temperature = 9999.9) AS temperature_missing,
  count(*) FILTER (WHERE dew_point = 9999.9) AS dew_point_missing,
  count(*) FILTER (WHERE wind_speed = 999.9) AS wind_speed_missing
FROM accepted GROUP BY station, year, month"""

MONTHS_TOUCHED_BY_DELIVERY = f"""WITH {LINES_CTE}
SELECT CAST(file_modified AS DATE) AS landed_date, station, year, month,
       count(*) AS lines, count(DISTINCT file_name) AS files
FROM accepted GROUP BY ALL"""

STATION_INVENTORY = f"""WITH {LINES_CTE}
SELECT station, min(substr(stamp, 1, 6)) AS first_stamp, max(substr(stamp, 1, 6)) AS last_stamp,
       count(DISTINCT substr(stamp, 1, 6)) AS months, count(DISTINCT file_name) AS files, count(*) AS readings
FROM accepted GROUP BY station"""

APPROX_STATION_COUNT_EXACT = f"""WITH {LINES_CTE}
SELECT year, month, count(DISTINCT station) AS stations FROM accepted GROUP BY year, month"""

FILE_HEADER_AUDIT = f"""WITH {LINES_CTE.replace("WHEN line_no = 1 THEN 'header'", "WHEN false THEN 'header'")}
SELECT file_name, max(value) FILTER (WHERE line_no = 1) AS first_line,
       coalesce(bool_or(status = 'accepted') FILTER (WHERE line_no = 1), false) AS first_is_reading,
       count(*) AS line_count, max(file_modified) AS landed
FROM classified GROUP BY file_name"""

DUPLICATE_LINE_REPORT = f"""WITH {LINES_CTE}
SELECT array_to_string(t, ' ') AS line_text, any_value(station) AS station, any_value(stamp) AS stamp,
       count(*) AS copies, count(DISTINCT file_name) AS files
FROM accepted GROUP BY array_to_string(t, ' ') HAVING count(*) >= 2"""

DUPLICATE_FILE_REPORT = """WITH files AS (
  SELECT file_name, max(file_modified) AS landed,
         string_agg(line_no::VARCHAR || chr(1) || value, chr(2) ORDER BY line_no) AS content
  FROM reading_lines GROUP BY file_name
), ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY landed, file_name) AS original,
            first_value(landed) OVER (PARTITION BY content ORDER BY landed, file_name) AS original_landed
  FROM files
)
SELECT file_name, original, landed, original_landed FROM ranked WHERE file_name <> original"""

# ------------------------------------------------------------ reading feed

_FEED_ALL = "feed AS (SELECT * FROM readings)"
_FEED_CURRENT = """feed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station, stamp ORDER BY received_at DESC, obs_id DESC) AS rn
    FROM readings WHERE stamp IS NOT NULL AND station IS NOT NULL) WHERE rn = 1)"""

DERIVE_TIME_PARTS = f"""WITH {_FEED_ALL}, {READINGS_CTE}
SELECT obs_id, station, year, month, hour FROM feed_parts WHERE hour IS NOT NULL"""

ASSIGN_DAY_SECTION = f"""WITH {_FEED_ALL}, {READINGS_CTE}
SELECT obs_id, hour, {SECTION_CASE} AS section FROM feed_parts WHERE hour IS NOT NULL"""

MASK_MISSING = """SELECT obs_id, station, stamp, nullif(temperature, 9999.9) AS temperature,
       nullif(dew_point, 9999.9) AS dew_point, nullif(wind_speed, 999.9) AS wind_speed
FROM readings"""

SECTION_TOTALS = f"""WITH {_FEED_ALL}, {READINGS_CTE}
SELECT station, year, month, section,
  {', '.join(f'coalesce(sum({m}::DECIMAL(38,6)), 0)::DECIMAL(28,6) AS {m}_sum, count({m}) AS {m}_count' for m in MEASURES)}
FROM observations GROUP BY station, year, month, section"""

SECTION_MEANS = f"""WITH {_FEED_ALL}, {READINGS_CTE}
SELECT station, year, month, section, {', '.join(f'{_mean(m)} AS avg_{m}' for m in MEASURES)}
FROM observations GROUP BY station, year, month, section"""

ROUND_MEANS = f"WITH {_FEED_ALL}, {READINGS_CTE}\n{SECTION_MEANS_SELECT}"

MONTHLY_PROFILE_FROM_READINGS = f"WITH {_FEED_ALL}, {READINGS_CTE}\n{_profile_select('station, year, month')}"

MONTHLY_PROFILE_CURRENT = f"WITH {_FEED_CURRENT}, {READINGS_CTE}\n{_profile_select('station, year, month')}"

CURRENT_READINGS_MERGE = f"WITH {_FEED_CURRENT} SELECT * FROM feed"

DISTINCT_READINGS = "SELECT DISTINCT * FROM readings"

VALIDATE_READINGS = f"""SELECT obs_id, station, stamp,
  CASE WHEN stamp IS NULL THEN 'no_stamp'
       WHEN length(stamp) < 6 OR NOT regexp_matches(stamp, '_[^_]') THEN 'dropped'
       ELSE 'unreadable' END AS status
FROM readings
WHERE stamp IS NULL OR length(stamp) < 6 OR NOT regexp_matches(stamp, '_[^_]') OR ({_hour('stamp')}) IS NULL"""

LATE_READINGS_BY_MONTH = f"""WITH feed AS (SELECT DISTINCT * FROM readings), {READINGS_CTE}
SELECT station, year, month, count(*) AS messages,
  count(*) FILTER (WHERE received_at >= make_timestamp(
      CAST(year AS INTEGER) + (CAST(month AS INTEGER)) // 12, (CAST(month AS INTEGER)) % 12 + 1, 1, 0, 0, 0)) AS late,
  max(received_at) AS last_received
FROM feed_parts WHERE hour IS NOT NULL GROUP BY station, year, month"""

# ---------------------------------------------------------- stage-one text

SECTION_ROWS_CTE = """
st AS (
  SELECT regexp_split_to_array(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                               '[ \\t\\n\\x0B\\f\\r]+') AS t
  FROM section_lines
),
section_rows AS (
  SELECT t[1] AS station, t[2] AS year, t[3] AS month, CAST(CAST(t[4] AS DOUBLE) AS INTEGER) AS section,
         CAST(t[5] AS DOUBLE) AS avg_temperature, CAST(t[6] AS DOUBLE) AS avg_dew_point,
         CAST(t[7] AS DOUBLE) AS avg_wind_speed
  FROM st
)"""

READ_SECTION_MEANS = f"WITH {SECTION_ROWS_CTE} SELECT * FROM section_rows"


def _pivot_select(fill: bool) -> str:
    cols = []
    for s in SECTIONS:
        for m in MEASURES:
            v = f"max(avg_{m}) FILTER (WHERE section = {s})"
            cols.append(f"{'coalesce(' + v + ', 0)' if fill else v} AS s{s}_{MEASURE_CODES[m]}")
    return "SELECT station, year, month, " + ", ".join(cols) + " FROM section_rows GROUP BY station, year, month"


PIVOT_SECTIONS = f"WITH {SECTION_ROWS_CTE}\n{_pivot_select(False)}"

FILL_ABSENT_SECTIONS = f"WITH {SECTION_ROWS_CTE}\n{_pivot_select(True)}"

PROFILE_REPORT_JOB = FILL_ABSENT_SECTIONS
READ_PROFILE_REPORT = FILL_ABSENT_SECTIONS

ORDER_BY_KEY = f"""WITH {SECTION_ROWS_CTE}
SELECT station, year, month,
  CAST(row_number() OVER (ORDER BY CAST(station || '_' || year || '_' || month AS BLOB)) AS INTEGER) AS position
FROM (SELECT DISTINCT station, year, month FROM section_rows)"""

_REPORT_NUM = "regexp_replace(printf('%.2f', {x}), '^(-?)(\\d)\\.', '\\10\\2.')"
_STAGE_NUM = "regexp_replace(printf('%.2f', {x}), '^(-?)0\\.', '\\1.')"

FORMAT_REPORT = f"""WITH {SECTION_ROWS_CTE}, prof AS ({_pivot_select(True)})
SELECT station, year, month, station || ' ' || year || ' ' || month AS key_text,
  {' || '.join(_REPORT_NUM.format(x=f's{s}_{MEASURE_CODES[m]}') + " || ' '" for s in SECTIONS for m in MEASURES)} AS value_text
FROM prof"""

WRITE_PROFILE_REPORT = f"""WITH {SECTION_ROWS_CTE}, prof AS ({_pivot_select(True)})
SELECT station || ' ' || year || ' ' || month || chr(9) ||
  {' || '.join(_REPORT_NUM.format(x=f's{s}_{MEASURE_CODES[m]}') + " || ' '" for s in SECTIONS for m in MEASURES)} AS value
FROM prof"""

WRITE_SECTION_MEANS = "SELECT value FROM section_lines"

FORMAT_SECTION_MEANS = f"""WITH {_FEED_ALL}, {READINGS_CTE}, sm AS ({SECTION_MEANS_SELECT})
SELECT station, year, month, section, station || ' ' || year || ' ' || month || ' ' || section AS key_text,
  {" || ' ' || ".join(_STAGE_NUM.format(x=f'avg_{m}') for m in MEASURES)} AS value_text
FROM sm"""

PROFILE_ZERO_FLAGS = f"""WITH {LINES_CTE},
cells AS (
  SELECT station, year, month, s.section, m.measure,
         count(*) FILTER (WHERE o.section = s.section) AS n,
         CASE m.measure WHEN 'at' THEN count(o.temperature) FILTER (WHERE o.section = s.section)
                        WHEN 'ad' THEN count(o.dew_point) FILTER (WHERE o.section = s.section)
                        ELSE count(o.wind_speed) FILTER (WHERE o.section = s.section) END AS valid,
         CASE m.measure WHEN 'at' THEN {_mean('o.temperature', 'o.section = s.section')}
                        WHEN 'ad' THEN {_mean('o.dew_point', 'o.section = s.section')}
                        ELSE {_mean('o.wind_speed', 'o.section = s.section')} END AS mean
  FROM observations o, (VALUES (1), (2), (3), (4)) s(section), (VALUES ('at'), ('ad'), ('aw')) m(measure)
  GROUP BY station, year, month, s.section, m.measure
)
SELECT station, year, month, section, measure,
       CASE WHEN n = 0 THEN 'no_lines' WHEN valid = 0 THEN 'no_valid' ELSE 'zero_mean' END AS reason,
       CASE WHEN n = 0 THEN 0 ELSE valid END AS valid
FROM cells WHERE n = 0 OR {_round('mean')} = 0"""

NEAREST_STATION_PROFILES = f"""WITH {LINES_CTE},
prof AS ({_profile_select('station, year, month')}),
pairs AS (
  SELECT a.station, a.year, a.month, b.station AS neighbor,
         sqrt({' + '.join(f'(a.{c} - b.{c}) * (a.{c} - b.{c})' for c in [f's{s}_{MEASURE_CODES[m]}' for s in SECTIONS for m in MEASURES])}) AS distance
  FROM prof a JOIN prof b ON a.year = b.year AND a.month = b.month AND a.station <> b.station
)
SELECT station, year, month, CAST(rank AS INTEGER) AS rank, neighbor, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY station, year, month
                               ORDER BY distance, CAST(neighbor AS BLOB)) AS rank FROM pairs)
WHERE rank <= 3"""

SCAN_TEXT = "SELECT file_name, regexp_replace(value, '\\r$', '') AS value FROM reading_lines"

SCAN_TEXT_SKIP_HEADER = (
    "SELECT file_name, regexp_replace(value, '\\r$', '') AS value FROM reading_lines WHERE line_no > 1"
)

PROFILE_VECTOR = f"""WITH {SECTION_ROWS_CTE}, prof AS ({_pivot_select(True)})
SELECT station, year, month, [{', '.join(f's{s}_{MEASURE_CODES[m]}' for s in SECTIONS for m in MEASURES)}] AS vector
FROM prof"""

SECTION_COVERAGE = f"""WITH {LINES_CTE},
obs AS (SELECT *, substr(stamp, 7, 2) AS day, {SECTION_CASE} AS section,
               nullif(temperature, 9999.9) AS t_valid, nullif(dew_point, 9999.9) AS d_valid,
               nullif(wind_speed, 999.9) AS w_valid
        FROM accepted)
SELECT station, year, month, section, count(*) AS readings, count(DISTINCT hour) AS hours,
       count(DISTINCT day) AS days, count(t_valid) AS temperature_valid, count(d_valid) AS dew_point_valid,
       count(w_valid) AS wind_speed_valid
FROM obs GROUP BY station, year, month, section"""

DEAD_SENSOR_REPORT = f"""WITH {LINES_CTE},
per_file AS (
  SELECT file_name, station, count(*) AS lines,
         count(*) FILTER (WHERE temperature = 9999.9) AS t_missing,
         count(*) FILTER (WHERE dew_point = 9999.9) AS d_missing,
         count(*) FILTER (WHERE wind_speed = 999.9) AS w_missing
  FROM accepted GROUP BY file_name, station
)
SELECT file_name, station, 'temperature' AS measure, lines FROM per_file WHERE t_missing = lines
UNION ALL SELECT file_name, station, 'dew_point', lines FROM per_file WHERE d_missing = lines
UNION ALL SELECT file_name, station, 'wind_speed', lines FROM per_file WHERE w_missing = lines"""

PROFILE_TREND = f"""WITH {LINES_CTE},
mon AS ({_profile_select('station, year, month')}),
present AS (SELECT station, year, month, {', '.join(f'count(*) FILTER (WHERE section = {s}) AS n{s}' for s in SECTIONS)}
            FROM observations GROUP BY station, year, month),
cur AS (SELECT mon.*, {', '.join(f'present.n{s}' for s in SECTIONS)}, TRY_CAST(mon.year AS INTEGER) AS y
        FROM mon JOIN present USING (station, year, month))
SELECT c.station, c.year, c.month,
  {', '.join(f"CASE WHEN c.n{s} > 0 AND p.n{s} > 0 THEN {_round(f'c.s{s}_{MEASURE_CODES[m]} - p.s{s}_{MEASURE_CODES[m]}')} END AS s{s}_{MEASURE_CODES[m]}" for s in SECTIONS for m in MEASURES)}
FROM cur c JOIN cur p ON c.station = p.station AND c.month = p.month AND c.y = p.y + 1"""

ALL = {
    "profile_trend": PROFILE_TREND,
    "dead_sensor_report": DEAD_SENSOR_REPORT,
    "section_coverage": SECTION_COVERAGE,
    "scan_text": SCAN_TEXT,
    "scan_text_skip_header": SCAN_TEXT_SKIP_HEADER,
    "scan_compressed_text": SCAN_TEXT,
    "profile_vector": PROFILE_VECTOR,
    "profile_zero_flags": PROFILE_ZERO_FLAGS,
    "nearest_station_profiles": NEAREST_STATION_PROFILES,
    "extract_observations": EXTRACT_OBSERVATIONS,
    "filter_malformed": FILTER_MALFORMED,
    "section_means_job": SECTION_MEANS_JOB,
    "monthly_profile_job": MONTHLY_PROFILE_JOB,
    "yearly_profile": YEARLY_PROFILE,
    "climatology_profile": CLIMATOLOGY_PROFILE,
    "hourly_profile": HOURLY_PROFILE,
    "network_monthly_profile": NETWORK_MONTHLY_PROFILE,
    "profile_anomaly": PROFILE_ANOMALY,
    "missing_value_summary": MISSING_VALUE_SUMMARY,
    "months_touched_by_delivery": MONTHS_TOUCHED_BY_DELIVERY,
    "station_inventory": STATION_INVENTORY,
    "file_header_audit": FILE_HEADER_AUDIT,
    "duplicate_line_report": DUPLICATE_LINE_REPORT,
    "duplicate_file_report": DUPLICATE_FILE_REPORT,
    "derive_time_parts": DERIVE_TIME_PARTS,
    "assign_day_section": ASSIGN_DAY_SECTION,
    "mask_missing": MASK_MISSING,
    "section_totals": SECTION_TOTALS,
    "section_means": SECTION_MEANS,
    "round_means": ROUND_MEANS,
    "section_means_from_readings": ROUND_MEANS,
    "format_section_means": FORMAT_SECTION_MEANS,
    "monthly_profile_from_readings": MONTHLY_PROFILE_FROM_READINGS,
    "monthly_profile_current": MONTHLY_PROFILE_CURRENT,
    "current_readings_merge": CURRENT_READINGS_MERGE,
    "distinct_readings": DISTINCT_READINGS,
    "validate_readings": VALIDATE_READINGS,
    "late_readings_by_month": LATE_READINGS_BY_MONTH,
    "read_section_means": READ_SECTION_MEANS,
    "pivot_sections": PIVOT_SECTIONS,
    "fill_absent_sections": FILL_ABSENT_SECTIONS,
    "profile_report_job": PROFILE_REPORT_JOB,
    "read_profile_report": READ_PROFILE_REPORT,
    "order_by_key": ORDER_BY_KEY,
    "format_report": FORMAT_REPORT,
    "write_profile_report": WRITE_PROFILE_REPORT,
    "write_section_means": WRITE_SECTION_MEANS,
}
