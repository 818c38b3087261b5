"""Reference SQL (DuckDB dialect) for the ETL and the clean hourly series."""

from __future__ import annotations

from stratus.plans.records_sql import CAST_FIELDS, CLEAN_FIELDS, OBS_TIME, STATION_KEY

def weather_etl_sql(source: str = "hourly_obs", carry: tuple[str, ...] = ()) -> str:
    """The ETL over the records of ``source``, keeping ``carry`` columns of the survivor first."""
    kept = "".join(f"{c}, " for c in carry)
    out = "".join(f"c.{c}, " for c in carry)
    return f"""
WITH d AS (
  SELECT {STATION_KEY} AS station_id, rec_id, {kept}{CAST_FIELDS} FROM {source}
  QUALIFY row_number() OVER (PARTITION BY {STATION_KEY}, time ORDER BY rec_id) = 1)
SELECT {out}c.station_id, c.timestamp, c.temperature, c.dewPoint, c.relativeHumidity, c.precipitation,
  c.snowDepth, c.windDirection, c.windSpeed, c.peakWindGust, c.pressure, c.sunshine, c.weatherCondition,
  s.name AS climateStation
FROM (SELECT {kept}station_id, {CLEAN_FIELDS} FROM d) c LEFT JOIN station_meta s ON c.station_id = s.station_id"""


WEATHER_ETL_SQL = weather_etl_sql()

CLEAN_HOURLY_SERIES_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT {STATION_KEY} AS station_id, {OBS_TIME} AS obs_time, rec_id, {CAST_FIELDS}
                 FROM hourly_obs) WHERE obs_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY rec_id) = 1)
SELECT station_id, obs_time, rec_id, temperature, dewPoint, relativeHumidity, precipitation, snowDepth,
  windDirection, windSpeed, peakWindGust, pressure, sunshine, weatherCondition
FROM (SELECT station_id, obs_time, rec_id, {CLEAN_FIELDS} FROM d)"""
