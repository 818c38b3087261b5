"""Reference SQL (DuckDB dialect) for the request-serving jobs."""

from __future__ import annotations

from stratus.plans.locate_sql import SERVED_WINDOWS
from stratus.plans.records_sql import CAST_FIELDS, CLEAN_FIELDS, OBS_TIME


def _selected(requests: str) -> str:
    """Archive records selected by the usable requests among ``requests`` (a relation name)."""
    windows = SERVED_WINDOWS.replace("FROM fetch_requests r JOIN", f"FROM {requests} r JOIN")
    return f"""
SELECT w.request_id, w.city, w.station_id AS req_station,
  'weather_' || strftime(w.window_start, '%Y-%m-%d') || '_' || strftime(w.window_end, '%Y-%m-%d') AS req_batch,
  o.rec_id, o.time, o.temp, o.dwpt, o.rhum, o.prcp, o.snow, o.wdir, o.wspd, o.wpgt, o.pres, o.tsun, o.coco
FROM ({windows}) w
JOIN (SELECT *, upper(trim(station_id)) AS k, {OBS_TIME} AS t FROM hourly_obs) o
  ON o.k = w.station_id AND o.t BETWEEN w.window_start AND w.window_end"""


LAND_REQUESTED_BATCHES_SQL = f"""
SELECT req_batch AS batch, req_station AS station_id, count(DISTINCT rec_id) AS n_records
FROM ({_selected('fetch_requests')}) GROUP BY ALL"""


def _documents(requests: str) -> str:
    return f"""
WITH d AS (SELECT request_id, req_station AS station_id, city, {CAST_FIELDS} FROM ({_selected(requests)})
           QUALIFY row_number() OVER (PARTITION BY request_id, time ORDER BY rec_id) = 1)
SELECT request_id, station_id, timestamp, temperature, dewPoint, relativeHumidity, precipitation, snowDepth,
  windDirection, windSpeed, peakWindGust, pressure, sunshine, weatherCondition, climateStation
FROM (SELECT request_id, station_id, city AS climateStation, {CLEAN_FIELDS} FROM d)"""


REQUEST_TO_DOCUMENTS_SQL = _documents("fetch_requests")

SCHEDULED_DAILY_RUN_SQL = _documents("""(SELECT * FROM fetch_requests WHERE CAST(submitted_at AS DATE) = (
    SELECT d FROM (SELECT CAST(submitted_at AS DATE) AS d, count(*) AS n FROM fetch_requests GROUP BY 1)
    ORDER BY n DESC, d LIMIT 1))""")
