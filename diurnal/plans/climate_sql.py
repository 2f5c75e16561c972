"""DuckDB statements that state what the climate queries return.

They run over the parquet tables registered as views under their names, and say
the plain way (self-joins, all pairs of stations) what the Spark plans work out
with partial aggregates, windows and grid searches.
"""

from __future__ import annotations

from ..operators.parameters import PARAMETERS
from ..spec import MEASURE_CODES, MEASURES, MISSING_MARKERS
from .duckdb_sql import _FEED_CURRENT, LINES_CTE, READINGS_CTE, SECTION_CASE, _mean, _num, _profile_select, _round

_DAY = "string_split(stamp, '_')[1]"
_DATE = f"CASE WHEN regexp_full_match({_DAY}, '[0-9]{{8}}') THEN try_strptime({_DAY}, '%Y%m%d') END"
_TIME = f"CASE WHEN hour BETWEEN 0 AND 24 THEN {_DATE} + hour * INTERVAL 1 HOUR END"


def _parameter(name: str) -> str:
    at, marker = PARAMETERS[name]
    return f"nullif({_num(f't[{at + 1}]')}, {marker})"


PARAMETER_STATISTICS = f"WITH {LINES_CTE}, p AS (" + " UNION ALL ".join(
    f"SELECT station, year, month, '{name}' AS parameter, {_parameter(name)} AS v FROM accepted" for name in PARAMETERS
) + f""")
SELECT station, year, month, parameter, count(v) AS valid, CASE WHEN count(v) > 0 THEN {_round(_mean('v'))} END AS mean,
  stddev_samp(v) AS std_dev, min(v) AS minimum, median(v) AS median, max(v) AS maximum
FROM p GROUP BY station, year, month, parameter"""


def _feed_value(name: str) -> str:
    return f"CASE WHEN isfinite({name}) THEN nullif({name}, {MISSING_MARKERS[name]}) END" if name in MEASURES else "NULL::DOUBLE"


HOURLY_STATION_TABLE = f"""WITH feed AS (SELECT * FROM readings), {LINES_CTE}, {READINGS_CTE.replace('observations AS', 'feed_observations AS')},
records AS (
  SELECT station, {_TIME} AS time, file_modified AS arrived, {', '.join(f'{_parameter(n)} AS {n}' for n in PARAMETERS)} FROM accepted
  UNION ALL
  SELECT station, {_TIME}, received_at, {', '.join(_feed_value(n) for n in PARAMETERS)} FROM feed_parts
)
SELECT station, time, {', '.join(f"(max({{'a': arrived, 'v': {n}}}) FILTER (WHERE {n} IS NOT NULL)).v AS {n}" for n in PARAMETERS)}
FROM records WHERE time IS NOT NULL GROUP BY station, time"""

_VALUES = [f"s{s}_{MEASURE_CODES[m]}" for s in (1, 2, 3, 4) for m in MEASURES]

PROFILE_HISTORY = f"""WITH {LINES_CTE},
landed AS (
  SELECT station, year, month, {SECTION_CASE} AS section, file_modified::DATE AS landed, nullif(temperature, 9999.9) AS temperature,
    nullif(dew_point, 9999.9) AS dew_point, nullif(wind_speed, 999.9) AS wind_speed
  FROM accepted
),
known AS (
  SELECT o.*, d.landed AS valid_from FROM landed o
  JOIN (SELECT DISTINCT station, year, month, landed FROM landed) d
    ON o.station = d.station AND o.year = d.year AND o.month = d.month AND o.landed <= d.landed
),
dated AS ({_profile_select('station, year, month, valid_from', 'known')}),
compared AS (SELECT *, lag([{', '.join(_VALUES)}]) OVER (PARTITION BY station, year, month ORDER BY valid_from) AS before FROM dated)
SELECT station, year, month, valid_from, lead(valid_from) OVER (PARTITION BY station, year, month ORDER BY valid_from) AS valid_to, {', '.join(_VALUES)}
FROM compared WHERE before IS DISTINCT FROM [{', '.join(_VALUES)}]"""

QUALITY_CONTROLLED_PROFILE = f"""WITH {_FEED_CURRENT}, {READINGS_CTE},
valid AS (
  SELECT * FROM (""" + " UNION ALL ".join(
    f"""SELECT station, year, month, hour, {_DAY} AS day, {SECTION_CASE} AS section, '{MEASURE_CODES[m]}' AS measure, {_feed_value(m)} AS v,
    {'FALSE' if m == 'wind_speed' else f"coalesce({_feed_value('dew_point')} > {_feed_value('temperature')}, FALSE)"} AS inverted
  FROM feed_parts WHERE hour IS NOT NULL"""
    for m in MEASURES
) + f""") WHERE v IS NOT NULL
),
days AS (SELECT station, day, measure FROM valid GROUP BY ALL HAVING count(DISTINCT hour) >= 12 AND min(v) = max(v)),
normals AS (
  SELECT station, month, section, measure, avg(v) AS mean, stddev_samp(v) AS deviation
  FROM valid GROUP BY station, month, section, measure HAVING min(v) < max(v)
),
judged AS (
  SELECT valid.*, inverted OR days.day IS NOT NULL OR coalesce(abs(v - mean) > 4 * deviation, FALSE) AS bad
  FROM valid LEFT JOIN days USING (station, day, measure) LEFT JOIN normals USING (station, month, section, measure)
)
SELECT station, year, month, section, measure, count(*) FILTER (WHERE NOT bad) AS kept, count(*) FILTER (WHERE bad) AS removed,
  CASE WHEN kept > 0 THEN {_round(_mean('v', 'NOT bad'))} END AS mean
FROM judged GROUP BY station, year, month, section, measure"""

# Values, normals and departures per section and measure, and each station's five neighbours.
_NORMALS = f"""{LINES_CTE},
long AS (""" + " UNION ALL ".join(f"SELECT station, year, month, section, '{MEASURE_CODES[m]}' AS measure, {m} AS v FROM observations" for m in MEASURES) + f"""),
monthly AS (SELECT station, year, month, section, measure, {_round(_mean('v'))} AS value FROM long WHERE v IS NOT NULL GROUP BY ALL),
normal AS (SELECT station, month, section, measure, {_round(_mean('v'))} AS normal FROM long WHERE v IS NOT NULL GROUP BY ALL),
departures AS (SELECT *, value - normal AS departure FROM monthly JOIN normal USING (station, month, section, measure)),
places AS (
  SELECT DISTINCT station, latitude, longitude FROM stations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND station IN (SELECT station FROM accepted)
),
pairs AS (
  SELECT a.station, b.station AS neighbor, round(2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))), 3) AS km
  FROM places a JOIN places b ON a.station <> b.station
),
near AS (SELECT station, neighbor FROM pairs QUALIFY row_number() OVER (PARTITION BY station ORDER BY km, neighbor) <= 5),
around AS (
  SELECT near.station, year, month, section, measure, avg(departure) AS around
  FROM near JOIN departures d ON d.station = near.neighbor GROUP BY ALL
)"""

GAP_FILLED_PROFILE = f"""WITH {_NORMALS},
slots AS (
  SELECT DISTINCT station, year, month, s.section, m.measure
  FROM accepted, (VALUES (1), (2), (3), (4)) s(section), (VALUES ('at'), ('ad'), ('aw')) m(measure)
),
filled AS (
  SELECT *, round(normal + around, 4) AS estimate FROM slots LEFT JOIN monthly USING (station, year, month, section, measure)
  LEFT JOIN normal USING (station, month, section, measure) LEFT JOIN around USING (station, year, month, section, measure)
)
SELECT station, year, month, section, measure,
  coalesce(value, CASE WHEN measure = 'aw' AND estimate < 0 THEN 0 ELSE estimate END, normal) AS value,
  CASE WHEN value IS NOT NULL THEN 'measured' WHEN estimate IS NOT NULL THEN 'estimated' WHEN normal IS NOT NULL THEN 'normal' ELSE 'none' END AS source
FROM filled"""

AREA_TEMPERATURE_SERIES = f"""WITH {_NORMALS},
by_station AS (SELECT station, year, month, avg(departure) AS d FROM departures WHERE measure = 'at' GROUP BY ALL),
cells AS (
  SELECT year, month, least(floor(latitude / 5), 17) AS cy, floor(CASE longitude WHEN 180 THEN -180 ELSE longitude END / 5) AS cx,
    count(*) AS n, avg(d) AS d
  FROM by_station JOIN places USING (station) GROUP BY ALL
)
SELECT year, month, sum(n)::BIGINT AS stations, count(*) AS cells, round(sum(d * cos(radians(cy * 5 + 2.5))) / sum(cos(radians(cy * 5 + 2.5))), 8) AS departure
FROM cells GROUP BY year, month"""

STATION_BREAK_DETECTION = f"""WITH {_NORMALS},
months AS (
  SELECT station, measure, year || month AS ym, round(avg(departure - around), 6) AS x
  FROM departures JOIN around USING (station, year, month, section, measure) GROUP BY ALL
),
series AS (
  SELECT *, count(*) OVER w AS n, avg(x) OVER w AS mean, stddev_samp(x) OVER w AS deviation, min(x) OVER w < max(x) OVER w AS varies
  FROM months WINDOW w AS (PARTITION BY station, measure)
),
splits AS (
  SELECT b.station, b.measure, b.n, b.ym, count(*) AS k, avg(a.x) AS before,
    (SELECT avg(c.x) FROM series c WHERE c.station = b.station AND c.measure = b.measure AND c.ym >= b.ym) AS after, b.mean, b.deviation
  FROM series b JOIN series a ON a.station = b.station AND a.measure = b.measure AND a.ym < b.ym
  WHERE b.n >= 12 AND b.varies GROUP BY b.station, b.measure, b.n, b.ym, b.mean, b.deviation
),
tested AS (SELECT *, k * ((before - mean) / deviation) ** 2 + (n - k) * ((after - mean) / deviation) ** 2 AS t FROM splits)
SELECT station, measure, n AS months, ym AS break_month, after - before AS shift, t AS statistic
FROM tested QUALIFY row_number() OVER (PARTITION BY station, measure ORDER BY round(t, 6) DESC, k) = 1"""

TEMPERATURE_WAVES = f"""WITH {LINES_CTE},
days AS (
  SELECT station, day, max(temperature) AS high, min(temperature) AS low
  FROM (SELECT station, ({_DATE})::DATE AS day, temperature FROM accepted WHERE temperature <> 9999.9)
  WHERE day IS NOT NULL GROUP BY station, day
),
signed AS (
  SELECT station, 'heat' AS kind, day, high AS v FROM days UNION ALL SELECT station, 'cold', day, -low FROM days
),
shares AS (
  SELECT *, count(*) OVER (PARTITION BY station, kind, month(day) ORDER BY v) AS upto, count(*) OVER (PARTITION BY station, kind, month(day)) AS n FROM signed
),
limits AS (SELECT station, kind, month(day) AS m, min(v) AS most FROM shares WHERE 10 * upto >= 9 * n GROUP BY ALL),
extremes AS (SELECT s.* FROM signed s JOIN limits l ON s.station = l.station AND s.kind = l.kind AND month(s.day) = l.m AND s.v > l.most),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY station, kind ORDER BY day)::INTEGER AS run FROM extremes)
SELECT station, kind, min(day) AS first_day, max(day) AS last_day, count(*) AS days, CASE kind WHEN 'heat' THEN max(v) ELSE -max(v) END AS extreme
FROM runs GROUP BY station, kind, run HAVING count(*) >= 3"""

ALL = {
    "parameter_statistics": PARAMETER_STATISTICS,
    "hourly_station_table": HOURLY_STATION_TABLE,
    "profile_history": PROFILE_HISTORY,
    "quality_controlled_profile": QUALITY_CONTROLLED_PROFILE,
    "gap_filled_profile": GAP_FILLED_PROFILE,
    "area_temperature_series": AREA_TEMPERATURE_SERIES,
    "station_break_detection": STATION_BREAK_DETECTION,
    "temperature_waves": TEMPERATURE_WAVES,
}
