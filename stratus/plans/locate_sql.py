"""Reference SQL (DuckDB dialect) for the request and registry jobs.

These state the results by brute force (every request against every
station), which is what the grid joins of the jobs must reproduce exactly.
"""

from __future__ import annotations

from stratus.plans.etl_sql import CLEAN_HOURLY_SERIES_SQL
from stratus.plans.records_sql import OBS_TIME


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))")


USABLE_POINT = "lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"

TRAILING_WINDOW_SQL = """
SELECT request_id, window_start, window_end,
  CASE WHEN window_start IS NOT NULL THEN 'weather_' || strftime(window_start, '%Y-%m-%d') || '_' || strftime(window_end, '%Y-%m-%d') END AS batch
FROM (SELECT request_id,
        CASE WHEN coalesce(days, 1) >= 1 THEN CAST(as_of AS TIMESTAMP) - to_hours(24 * coalesce(days, 1)) END AS window_start,
        CASE WHEN coalesce(days, 1) >= 1 THEN CAST(as_of AS TIMESTAMP) END AS window_end
      FROM fetch_requests)"""

_RANKED = f"""SELECT u.request_id, s.station_id, {haversine('u.lat', 'u.lon', 's.latitude', 's.longitude')} AS distance_km,
    row_number() OVER (PARTITION BY u.request_id ORDER BY distance_km, s.station_id) AS rank
  FROM (SELECT request_id, lat, lon FROM fetch_requests WHERE {USABLE_POINT}) u CROSS JOIN station_meta s"""

RESOLVE_LOCATION_SQL = f"""
SELECT r.request_id, n.station_id, n.distance_km
FROM fetch_requests r LEFT JOIN (SELECT * FROM ({_RANKED}) WHERE rank = 1) n USING (request_id)"""

NEAREST_STATIONS_K_SQL = f"""
SELECT request_id, CAST(rank AS INTEGER) AS rank, station_id, distance_km FROM ({_RANKED}) WHERE rank <= 3"""

STATIONS_WITHIN_RADIUS_SQL = f"""
SELECT request_id, station_id, distance_km FROM ({_RANKED}) WHERE distance_km <= 50.0"""

# Usable requests with window and nearest station.
SERVED_WINDOWS = f"""
SELECT r.request_id, r.city, n.station_id, n.distance_km,
  CAST(r.as_of AS TIMESTAMP) - to_hours(24 * coalesce(r.days, 1)) AS window_start, CAST(r.as_of AS TIMESTAMP) AS window_end
FROM fetch_requests r JOIN (SELECT * FROM ({_RANKED}) WHERE rank = 1) n USING (request_id)
WHERE coalesce(r.days, 1) >= 1"""

EXTRACT_HOURLY_SQL = f"""
WITH w AS ({SERVED_WINDOWS}),
o AS (SELECT *, upper(trim(station_id)) AS k, {OBS_TIME} AS t FROM hourly_obs)
SELECT w.request_id, o.rec_id, o.station_id, o.time, o.temp, o.dwpt, o.rhum, o.prcp, o.snow, o.wdir, o.wspd,
  o.wpgt, o.pres, o.tsun, o.coco
FROM w JOIN o ON o.k = w.station_id AND o.t BETWEEN w.window_start AND w.window_end"""

REQUEST_COVERAGE_SQL = f"""
WITH w AS ({SERVED_WINDOWS}),
s AS ({CLEAN_HOURLY_SERIES_SQL}),
e AS (SELECT *, greatest(CAST(floor(epoch_us(window_end) / 3600000000) AS BIGINT)
                          - CAST(ceil(epoch_us(window_start) / 3600000000) AS BIGINT) + 1, 0) AS expected_hours FROM w),
h AS (SELECT w.request_id, count(*) AS observed_hours FROM w JOIN s
        ON s.station_id = w.station_id AND s.obs_time BETWEEN w.window_start AND w.window_end
           AND epoch_us(s.obs_time) % 3600000000 = 0
      GROUP BY w.request_id)
SELECT e.request_id, e.station_id, e.distance_km, e.expected_hours, coalesce(h.observed_hours, 0) AS observed_hours,
  coalesce(h.observed_hours, 0) / e.expected_hours AS coverage
FROM e LEFT JOIN h USING (request_id)"""

IDW_TEMPERATURE_AT_REQUEST_SQL = f"""
WITH r AS (SELECT request_id, lat, lon, date_trunc('hour', CAST(as_of AS TIMESTAMP)) AS hour FROM fetch_requests
           WHERE {USABLE_POINT}),
s AS ({CLEAN_HOURLY_SERIES_SQL}),
d AS (SELECT r.request_id, r.hour, {haversine('r.lat', 'r.lon', 'm.latitude', 'm.longitude')} AS dist,
        CAST(s.temperature AS DOUBLE) AS t
      FROM r CROSS JOIN station_meta m JOIN s ON s.station_id = m.station_id AND s.obs_time = r.hour
      WHERE s.temperature IS NOT NULL)
SELECT request_id, hour AS obs_time, count(*) AS n_donors,
  coalesce(avg(t) FILTER (WHERE dist <= 0.001),
           sum(t / (dist * dist)) FILTER (WHERE dist > 0.001) / sum(1 / (dist * dist)) FILTER (WHERE dist > 0.001)) AS temperature_est
FROM d WHERE dist <= 50.0 GROUP BY request_id, hour"""

REQUEST_VALIDATION_SQL = """
SELECT request_id, problems FROM (
  SELECT request_id, list_filter([
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing_coordinates' END,
    CASE WHEN NOT (lat BETWEEN -90 AND 90) OR NOT (lon BETWEEN -180 AND 180) THEN 'coordinates_out_of_range' END,
    CASE WHEN coalesce(days, 1) < 1 THEN 'bad_days' END,
    CASE WHEN city IS NULL OR trim(city) = '' THEN 'missing_city' END], lambda x: x IS NOT NULL) AS problems
  FROM fetch_requests)
WHERE len(problems) > 0"""

_SITE_PAIRS = f"""SELECT a.station_id AS a, b.station_id AS b FROM station_meta a JOIN station_meta b
  ON a.station_id <> b.station_id
  AND {haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 1.0"""

STATION_REGISTRY_CHECK_SQL = f"""
WITH dup AS (SELECT lower(trim(name)) AS f FROM station_meta GROUP BY 1 HAVING count(*) > 1),
shared AS (SELECT DISTINCT a FROM ({_SITE_PAIRS}))
SELECT station_id, problems FROM (
  SELECT m.station_id, list_filter([
    CASE WHEN m.name <> trim(m.name) THEN 'padded_name' END,
    CASE WHEN lower(trim(m.name)) IN (SELECT f FROM dup) THEN 'duplicate_name' END,
    CASE WHEN m.timezone IS NULL THEN 'missing_timezone' END,
    CASE WHEN m.elevation IS NULL THEN 'missing_elevation' END,
    CASE WHEN m.hourly_start > m.hourly_end THEN 'bad_inventory' END,
    CASE WHEN m.station_id IN (SELECT a FROM shared) THEN 'shared_site' END,
    CASE WHEN NOT (m.latitude BETWEEN -90 AND 90) OR NOT (m.longitude BETWEEN -180 AND 180) THEN 'bad_coordinates' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM station_meta m)
WHERE len(problems) > 0"""

COLOCATED_STATION_GROUPS_SQL = f"""
WITH RECURSIVE e AS ({_SITE_PAIRS}),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a)
SELECT a AS station_id, least(a, min(b)) AS group_id, count(DISTINCT b) AS group_size
FROM reach GROUP BY a"""

PLAN_FETCH_WINDOWS_SQL = f"""
WITH w AS ({SERVED_WINDOWS}),
o AS (SELECT *, max(window_end) OVER (PARTITION BY station_id ORDER BY window_start, window_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM w),
g AS (SELECT *, sum(CASE WHEN latest IS NULL OR window_start > latest THEN 1 ELSE 0 END)
        OVER (PARTITION BY station_id ORDER BY window_start, window_end ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT station_id, min(window_start) AS fetch_start, max(window_end) AS fetch_end, count(*) AS n_requests,
  sum(epoch_us(window_end) - epoch_us(window_start)) / 3.6e9 AS requested_hours, (epoch_us(max(window_end)) - epoch_us(min(window_start))) / 3.6e9 AS fetch_hours
FROM g GROUP BY station_id, run"""
