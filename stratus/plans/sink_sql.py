"""Reference SQL (DuckDB dialect) for the sink audits and the columnar archive."""

from __future__ import annotations

from stratus.functions.fields import WEATHER_CONDITIONS
from stratus.plans.etl_sql import WEATHER_ETL_SQL
from stratus.plans.records_sql import LABELS, obs_time_sql

# Place of a label: NFC, trimmed, case-folded.
PLACE = "lower(trim(nfc_normalize({})))"
_FLOATS = ["temperature", "dewPoint", "precipitation", "windSpeed", "peakWindGust", "pressure"]
_RULES = [("temperature", -50, 60), ("dewPoint", -50, 60), ("relativeHumidity", 0, 100), ("pressure", 870, 1085),
          ("precipitation", 0, None), ("snowDepth", 0, None), ("windSpeed", 0, None)]


def _ok(c, lo, hi):
    s = f"isfinite(CAST({c} AS DOUBLE))"
    if lo is not None:
        s += f" AND {c} >= {lo}"
    if hi is not None:
        s += f" AND {c} <= {hi}"
    return s


SINK_VALUE_AUDIT_SQL = f"""
SELECT doc_id, nan_columns, out_of_range_columns FROM (
  SELECT doc_id,
    list_filter([{', '.join(f"CASE WHEN isnan({c}) THEN '{c}' END" for c in _FLOATS)}], lambda x: x IS NOT NULL) AS nan_columns,
    list_filter([{', '.join(f"CASE WHEN {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) AND NOT ({_ok(c, lo, hi)}) THEN '{c}' END" for c, lo, hi in _RULES)}], lambda x: x IS NOT NULL) AS out_of_range_columns
  FROM weather_docs)
WHERE len(nan_columns) > 0 OR len(out_of_range_columns) > 0"""

_LABEL_LIST = "[" + ", ".join(f"'{x}'" for x in WEATHER_CONDITIONS) + "]"
_CODE = "TRY_CAST(trim(weatherCondition) AS DOUBLE)"
CODE_LABEL = (f"CASE WHEN {_CODE} = floor({_CODE}) AND {_CODE} BETWEEN 1 AND 27 "
              f"THEN list_extract({LABELS}, CAST({_CODE} AS INTEGER)) END")

UNDECODED_CONDITIONS_SQL = f"""
SELECT weatherCondition, count(*) AS n_docs, any_value({CODE_LABEL}) AS label
FROM weather_docs WHERE weatherCondition IS NOT NULL AND NOT list_contains({_LABEL_LIST}, weatherCondition)
GROUP BY weatherCondition"""

SINK_DAILY_AUDIT_SQL = f"""
SELECT {PLACE.format('climateStation')} AS place,
  CASE WHEN length(substr(timestamp, 1, 10)) = 10 THEN TRY_CAST(try_strptime(substr(timestamp, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
  count(*) AS n_docs, count(DISTINCT timestamp) AS n_hours,
  count(*) - count(DISTINCT coalesce(timestamp, chr(0) || 'null')) AS n_repeats,
  count(*) FILTER (WHERE {' OR '.join(f'isnan({c})' for c in _FLOATS)}) AS n_nan_docs,
  count(*) FILTER (WHERE weatherCondition IS NOT NULL AND NOT list_contains({_LABEL_LIST}, weatherCondition)) AS n_undecoded
FROM weather_docs GROUP BY ALL"""

CITY_LABEL_NORMALIZE_SQL = f"""
WITH r AS (SELECT city AS label, count(*) AS n_requests FROM fetch_requests WHERE city IS NOT NULL GROUP BY 1),
d AS (SELECT climateStation AS label, count(*) AS n_docs FROM weather_docs WHERE climateStation IS NOT NULL GROUP BY 1)
SELECT label, {PLACE.format('label')} AS place, coalesce(n_requests, 0) AS n_requests, coalesce(n_docs, 0) AS n_docs
FROM r FULL JOIN d USING (label)"""

EXPORT_CLEAN_ARCHIVE_SQL = f"""
SELECT *, CAST(obs_time AS DATE) AS obs_date FROM (
  SELECT e.*, {obs_time_sql('e.timestamp')} AS obs_time
  FROM ({WEATHER_ETL_SQL}) e)"""
