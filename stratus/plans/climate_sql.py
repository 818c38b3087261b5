"""Reference SQL (DuckDB dialect) for the long-run analyses."""

from __future__ import annotations

from stratus.plans.etl_sql import CLEAN_HOURLY_SERIES_SQL
from stratus.plans.records_sql import CAST_FIELDS, CLEAN_FIELDS, OBS_TIME, STATION_KEY

TEMPERATURE_EXTREMES_7D_SQL = f"""
WITH s AS ({CLEAN_HOURLY_SERIES_SQL})
SELECT a.station_id, a.obs_time, count(b.temperature) AS n_reported, max(b.temperature) AS temp_max_7d, min(b.temperature) AS temp_min_7d
FROM s a LEFT JOIN s b ON a.station_id = b.station_id AND b.obs_time > a.obs_time - INTERVAL 168 HOURS AND b.obs_time <= a.obs_time
GROUP BY ALL"""

_VALUES = "temperature, dewPoint, relativeHumidity, precipitation, snowDepth, windDirection, windSpeed, peakWindGust, pressure, sunshine, weatherCondition"
_LANDING = "PARTITION BY station_id, obs_time ORDER BY ingested_at, rec_id"

OBSERVATION_HISTORY_SQL = f"""
WITH c AS (SELECT station_id, obs_time, rec_id, ingested_at, {CLEAN_FIELDS}
           FROM (SELECT {STATION_KEY} AS station_id, {OBS_TIME} AS obs_time, rec_id, CAST(ingested_at AS TIMESTAMP) AS ingested_at, {CAST_FIELDS} FROM hourly_obs)
           WHERE obs_time IS NOT NULL),
v AS (SELECT *, row({_VALUES}) AS v FROM c),
f AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w THEN 1 ELSE 0 END AS first FROM v WINDOW w AS ({_LANDING})),
n AS (SELECT *, sum(first) OVER ({_LANDING}) AS version FROM f),
g AS (SELECT station_id, obs_time, CAST(version AS BIGINT) AS version, min(ingested_at) AS valid_from, arg_min(rec_id, (ingested_at, rec_id)) AS rec_id, count(*) AS n_landings
      FROM n GROUP BY ALL)
SELECT g.station_id, g.obs_time, g.version, valid_from, lead(valid_from) OVER (PARTITION BY g.station_id, g.obs_time ORDER BY version) AS valid_to,
  g.rec_id, n_landings, {_VALUES}
FROM g JOIN c USING (station_id, obs_time, rec_id)"""

_ANOMALIES = f"""
m AS (SELECT station_id, CAST(date_trunc('month', obs_time) AS DATE) AS month, avg(CAST(temperature AS DOUBLE)) AS mean
      FROM ({CLEAN_HOURLY_SERIES_SQL}) WHERE temperature IS NOT NULL GROUP BY ALL),
normals AS (SELECT station_id, month(month) AS cal, avg(mean) AS normal FROM m GROUP BY ALL HAVING count(*) > 1),
a AS (SELECT station_id, month, mean - normal AS anomaly FROM m JOIN normals USING (station_id) WHERE month(month) = cal)"""

STATION_SHIFT_DETECTION_SQL = f"""
WITH {_ANOMALIES},
st AS (SELECT station_id, count(*) AS n, avg(anomaly) AS mean, stddev_samp(anomaly) AS sd FROM a GROUP BY ALL HAVING count(*) >= 10 AND stddev_samp(anomaly) >= 1e-9),
z AS (SELECT station_id, anomaly, n, (anomaly - mean) / sd AS z, row_number() OVER w AS i, lead(month) OVER w AS shift_month
      FROM a JOIN st USING (station_id) WINDOW w AS (PARTITION BY station_id ORDER BY month)),
halves AS (SELECT l.station_id, l.n, l.i AS k, l.shift_month, avg(r.z) FILTER (WHERE r.i <= l.i) AS a, avg(r.z) FILTER (WHERE r.i > l.i) AS b,
    avg(r.anomaly) FILTER (WHERE r.i > l.i) - avg(r.anomaly) FILTER (WHERE r.i <= l.i) AS shift
  FROM z l JOIN z r ON l.station_id = r.station_id WHERE l.i < l.n GROUP BY l.station_id, l.n, l.i, l.shift_month),
cuts AS (SELECT *, k * a * a + (n - k) * b * b AS t FROM halves),
best AS (SELECT station_id, max(t) AS top FROM cuts GROUP BY ALL)
SELECT station_id, n AS n_months, shift_month, t AS t_max, shift FROM cuts JOIN best USING (station_id) WHERE t >= top * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY k) = 1"""

NETWORK_TEMPERATURE_INDEX_SQL = f"""
WITH {_ANOMALIES},
p AS (SELECT a.*, CASE WHEN latitude = 90 THEN 85 ELSE 5 * floor(latitude / 5) END AS south, CASE WHEN longitude = 180 THEN -180 ELSE 5 * floor(longitude / 5) END AS west
      FROM a JOIN station_meta s USING (station_id) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
c AS (SELECT month, south, west, count(*) AS n, avg(anomaly) AS value, cos(radians(south + 2.5)) AS weight FROM p GROUP BY ALL)
SELECT month, CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_cells, sum(value * weight) / sum(weight) AS temperature_index FROM c GROUP BY month"""
