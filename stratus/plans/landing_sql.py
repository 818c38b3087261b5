"""Reference SQL (DuckDB dialect) for the landed JSON Lines jobs."""

from __future__ import annotations

from stratus.plans.records_sql import CAST_FIELDS, CLEAN_FIELDS

_FIELDS = ["time", "temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco"]

# Each landed line with its kind: empty, object, array (of objects only) or damaged.
LINE_KINDS = """
SELECT path, line, landed_at,
  CASE WHEN line = '' THEN 'empty'
       WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'object'
       WHEN json_valid(line) AND json_type(line) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(line, '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
         THEN 'array'
       ELSE 'damaged' END AS kind
FROM landed_lines"""

def records_sql(text: str = "line") -> str:
    """One row per record: the line's columns, the record's position and its JSON text, read from ``text``."""
    records = f"CASE WHEN kind = 'object' THEN [CAST({text} AS JSON)] ELSE json_extract({text}, '$[*]') END"
    return f"""
SELECT path, line, landed_at, e.pos - 1 AS element, e.rec
FROM ({LINE_KINDS}) l, LATERAL (SELECT unnest({records}) AS rec, generate_subscripts({records}, 1) AS pos) e
WHERE kind IN ('object', 'array')"""


RECORDS = records_sql()
# Numbers in quotes, since the JSON functions would respell them.
_QUOTED = r"""regexp_replace(line, '(:\s*)(-?\d[0-9.eE+-]*)(\s*[,}])', '\1"\2"\3', 'g')"""

_TEXT = ", ".join(f"json_extract_string(rec, '$.{f}') AS {f}" for f in _FIELDS)

READ_RAW_JSON_SQL = f"""
SELECT path, {_TEXT}, CAST(NULL AS VARCHAR) AS corrupt_record FROM ({records_sql(_QUOTED)})
UNION ALL
SELECT path, {', '.join(f'CAST(NULL AS VARCHAR) AS {f}' for f in _FIELDS)}, line AS corrupt_record
FROM ({LINE_KINDS}) WHERE kind = 'damaged'"""

QUARANTINE_CORRUPT_LINES_SQL = f"""
SELECT path, line, CAST(landed_at AS TIMESTAMP) AS landed_at FROM ({LINE_KINDS}) WHERE kind = 'damaged'"""

_EXPECTED = "[" + ", ".join(f"'{f}'" for f in _FIELDS) + "]"

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH k AS (SELECT path, count(*) FILTER (WHERE kind = 'damaged') AS n_damaged FROM ({LINE_KINDS}) GROUP BY path),
r AS (SELECT path, count(*) AS n_records, list_distinct(flatten(list(json_keys(rec)))) AS keys FROM ({RECORDS}) GROUP BY path)
SELECT k.path, coalesce(r.n_records, 0) AS n_records, k.n_damaged,
  list_filter({_EXPECTED}, lambda f: NOT list_contains(coalesce(r.keys, []), f)) AS missing_fields,
  list_sort(list_filter(coalesce(r.keys, []), lambda f: NOT list_contains({_EXPECTED}, f))) AS extra_fields
FROM k LEFT JOIN r USING (path)"""

COLUMN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, count(*) FILTER (WHERE list_contains(json_keys(rec), '{f}')) > 0 AS present, "
    f"count(json_extract_string(rec, '$.{f}')) AS n_non_null, count(*) AS n_records FROM ({RECORDS})"
    for f in _FIELDS
)

_NUMERIC = ", ".join(["json_extract_string(rec, '$.time') AS time"]
                     + [f"TRY_CAST(json_extract_string(rec, '$.{f}') AS DOUBLE) AS {f}" for f in _FIELDS[1:]])

INGEST_LANDED_LINES_SQL = f"""
WITH r AS (SELECT upper(trim(regexp_extract(path, 'station=([^/]*)', 1))) AS station_id, landed_at, path, line, element,
             {_NUMERIC} FROM ({RECORDS})),
d AS (SELECT station_id, {CAST_FIELDS} FROM r
      QUALIFY row_number() OVER (PARTITION BY station_id, time ORDER BY landed_at, path, line, element) = 1)
SELECT c.station_id, c.timestamp, c.temperature, c.dewPoint, c.relativeHumidity, c.precipitation, c.snowDepth,
  c.windDirection, c.windSpeed, c.peakWindGust, c.pressure, c.sunshine, c.weatherCondition, s.name AS climateStation
FROM (SELECT station_id, {CLEAN_FIELDS} FROM d) c LEFT JOIN station_meta s ON c.station_id = s.station_id"""

WRITE_RAW_JSONL_SQL = "SELECT batch, rec_id, station_id, time, " + ", ".join(
    f"CASE WHEN isfinite({f}) THEN {f} END AS {f}" for f in _FIELDS[1:]) + " FROM hourly_obs"
