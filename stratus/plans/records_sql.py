"""Reference SQL (DuckDB dialect) stating what the record-level jobs return.

Each constant reads the archive tables as views under their own names and is
used by the test suite as an independent statement of the expected rows.
Shared fragments are plain SQL text; the constants are whole queries.
"""

from __future__ import annotations

from stratus.functions.fields import WEATHER_CONDITIONS

# Station key: trimmed, upper case.
STATION_KEY = "upper(trim(station_id))"

# Observation time text to a UTC instant: strict shape check, then date-time,
# fraction and offset applied by arithmetic.
def obs_time_sql(c: str = "time") -> str:
    """SQL reading the observation time text ``c`` as a UTC instant."""
    return r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
  THEN try_strptime(replace(substr({c}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
     + to_microseconds(CASE WHEN regexp_extract({c}, '\.(\d{{1,6}})', 1) = '' THEN 0
                            ELSE CAST(rpad(regexp_extract({c}, '\.(\d{{1,6}})', 1), 6, '0') AS BIGINT) END)
     - to_minutes(CASE WHEN regexp_extract({c}, '([+-]\d{{2}}:\d{{2}})$', 1) = '' THEN 0
                       ELSE (CASE WHEN regexp_extract({c}, '([+-])\d{{2}}:\d{{2}}$', 1) = '-' THEN -1 ELSE 1 END)
                            * (CAST(regexp_extract({c}, '[+-](\d{{2}}):\d{{2}}$', 1) AS INTEGER) * 60
                               + CAST(regexp_extract({c}, '[+-]\d{{2}}:(\d{{2}})$', 1) AS INTEGER)) END)
END""".format(c=c)


OBS_TIME = obs_time_sql("time")


def _int(c: str) -> str:
    return f"CASE WHEN isfinite({c}) AND {c} > -2147483649 AND {c} < 2147483648 THEN CAST(trunc({c}) AS INTEGER) END"


def _code_text(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'NaN' WHEN {c} = 'inf'::DOUBLE THEN 'Infinity' "
            f"WHEN {c} = '-inf'::DOUBLE THEN '-Infinity' ELSE CAST({c} AS VARCHAR) END")


# The twelve raw fields cast to their output types (raw names kept).
CAST_FIELDS = f"""time,
  CAST(temp AS FLOAT) AS temp, CAST(dwpt AS FLOAT) AS dwpt, {_int('rhum')} AS rhum,
  CAST(prcp AS FLOAT) AS prcp, {_int('snow')} AS snow, {_int('wdir')} AS wdir,
  CAST(wspd AS FLOAT) AS wspd, CAST(wpgt AS FLOAT) AS wpgt, CAST(pres AS FLOAT) AS pres,
  {_int('tsun')} AS tsun, {_code_text('coco')} AS coco"""

LABELS = "[" + ", ".join(f"'{x}'" for x in WEATHER_CONDITIONS) + "]"


def _label(d: str) -> str:
    return f"CASE WHEN {d} = floor({d}) AND {d} BETWEEN 1 AND 27 THEN list_extract({LABELS}, CAST({d} AS INTEGER)) END"


def _ok(c: str, lo, hi) -> str:
    cond = f"isfinite(CAST({c} AS DOUBLE))"
    if lo is not None:
        cond += f" AND {c} >= {lo}"
    if hi is not None:
        cond += f" AND {c} <= {hi}"
    return cond


_RULES = [("temp", -50, 60), ("dwpt", -50, 60), ("rhum", 0, 100), ("prcp", 0, None),
          ("snow", 0, None), ("wspd", 0, None), ("pres", 870, 1085)]

# Cleaned values under output names, from a relation holding CAST_FIELDS.
CLEAN_FIELDS = f"""time AS timestamp,
  CASE WHEN {_ok('temp', -50, 60)} THEN temp END AS temperature,
  CASE WHEN {_ok('dwpt', -50, 60)} THEN dwpt END AS dewPoint,
  CASE WHEN {_ok('rhum', 0, 100)} THEN rhum END AS relativeHumidity,
  CASE WHEN {_ok('prcp', 0, None)} THEN prcp END AS precipitation,
  CASE WHEN {_ok('snow', 0, None)} THEN snow END AS snowDepth,
  wdir AS windDirection,
  CASE WHEN {_ok('wspd', 0, None)} THEN wspd END AS windSpeed,
  wpgt AS peakWindGust,
  CASE WHEN {_ok('pres', 870, 1085)} THEN pres END AS pressure,
  tsun AS sunshine,
  coalesce({_label('TRY_CAST(coco AS DOUBLE)')}, coco) AS weatherCondition"""

NORMALIZE_OBSERVATION_TIME_SQL = f"SELECT rec_id, time, {OBS_TIME} AS obs_time FROM hourly_obs"

DEDUPLICATED_RECORDS_SQL = f"""
SELECT rec_id, batch, station_id, time, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco,
       CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM hourly_obs
QUALIFY row_number() OVER (PARTITION BY {STATION_KEY}, time ORDER BY rec_id) = 1"""

CAST_RECORDS_SQL = f"SELECT rec_id, station_id, {CAST_FIELDS} FROM hourly_obs"

NULLIFIED_RECORDS_SQL = f"""
SELECT rec_id, station_id, time,
  CASE WHEN {_ok('temp', -50, 60)} THEN temp END AS temp,
  CASE WHEN {_ok('dwpt', -50, 60)} THEN dwpt END AS dwpt,
  CASE WHEN {_ok('rhum', 0, 100)} THEN rhum END AS rhum,
  CASE WHEN {_ok('prcp', 0, None)} THEN prcp END AS prcp,
  CASE WHEN {_ok('snow', 0, None)} THEN snow END AS snow,
  wdir,
  CASE WHEN {_ok('wspd', 0, None)} THEN wspd END AS wspd,
  wpgt,
  CASE WHEN {_ok('pres', 870, 1085)} THEN pres END AS pres,
  tsun, coco
FROM ({CAST_RECORDS_SQL})"""

DECODED_CONDITIONS_SQL = f"""
SELECT rec_id, coco, coalesce({_label('coco')}, {_code_text('coco')}) AS weatherCondition FROM hourly_obs"""

TAGGED_RECORDS_SQL = f"""
SELECT o.rec_id, o.station_id, s.name AS climateStation
FROM hourly_obs o LEFT JOIN station_meta s ON upper(trim(o.station_id)) = s.station_id"""

RENAMED_RECORDS_SQL = """
SELECT rec_id, batch, station_id, time AS timestamp, temp AS temperature, dwpt AS dewPoint,
  rhum AS relativeHumidity, prcp AS precipitation, snow AS snowDepth, wdir AS windDirection,
  wspd AS windSpeed, wpgt AS peakWindGust, pres AS pressure, tsun AS sunshine, coco AS weatherCondition,
  CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM hourly_obs"""


def rule_lists() -> tuple[str, str]:
    nulls = ", ".join(f"CASE WHEN {n} IS NULL THEN '{n}' END" for n, _, _ in _RULES)
    bad = ", ".join(f"CASE WHEN {n} IS NOT NULL AND NOT ({_ok(n, lo, hi)}) THEN '{n}' END" for n, lo, hi in _RULES)
    return (f"list_filter([{nulls}], lambda x: x IS NOT NULL)", f"list_filter([{bad}], lambda x: x IS NOT NULL)")


INVALID_RECORDS_SQL = f"""
SELECT rec_id, null_columns, out_of_range_columns FROM (
  SELECT rec_id, {rule_lists()[0]} AS null_columns, {rule_lists()[1]} AS out_of_range_columns
  FROM ({CAST_RECORDS_SQL}))
WHERE len(null_columns) > 0 OR len(out_of_range_columns) > 0"""

DUPLICATE_KEYS_SQL = f"""
SELECT {STATION_KEY} AS station_id, time, count(*) AS n FROM hourly_obs
GROUP BY ALL HAVING count(*) > 1"""

RANGE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {n} IS NOT NULL AND NOT ({_ok(n, lo, hi)})) AS n_out_of_range, "
    f"count(*) FILTER (WHERE {n} IS NULL OR NOT ({_ok(n, lo, hi)})) AS n_invalid "
    f"FROM (SELECT {CAST_FIELDS} FROM ({DEDUPLICATED_RECORDS_SQL}))"
    for n, lo, hi in _RULES
)

HAS_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) > 0 FROM (SELECT 1 FROM {t} LIMIT 1)) AS has_rows"
    for t in ("station_meta", "fetch_requests", "hourly_obs", "landed_lines", "weather_docs")
)

_MEASURES = ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco"]

DUPLICATE_CONFLICTS_SQL = f"""
WITH k AS (SELECT {STATION_KEY} AS station_id, time, {', '.join(_MEASURES)} FROM hourly_obs),
g AS (
  SELECT station_id, time, count(*) AS n,
         count(DISTINCT ({', '.join(f'coalesce(CAST({m} AS VARCHAR), chr(0))' for m in _MEASURES)})) AS n_versions,
         {', '.join(f"(count(DISTINCT {m}) + (count(*) > count({m}))::INT > 1) AS d_{m}" for m in _MEASURES)}
  FROM k GROUP BY station_id, time)
SELECT station_id, time, n, n_versions,
  list_filter([{', '.join(f"CASE WHEN d_{m} THEN '{m}' END" for m in _MEASURES)}], lambda x: x IS NOT NULL) AS differing_columns
FROM g WHERE n > 1 AND n_versions > 1"""

SAME_INSTANT_DUPLICATES_SQL = f"""
SELECT station_id, obs_time, count(*) AS n_rows, list_sort(list_distinct(list(time))) AS spellings
FROM (SELECT {STATION_KEY} AS station_id, time, {OBS_TIME} AS obs_time FROM hourly_obs)
WHERE obs_time IS NOT NULL
GROUP BY station_id, obs_time HAVING count(DISTINCT time) >= 2"""

LATE_ARRIVALS_SQL = f"""
SELECT rec_id, station_id, obs_time, ingested_at,
       epoch_us(ingested_at - obs_time) / 3600000000.0 AS delay_hours
FROM (SELECT rec_id, {STATION_KEY} AS station_id, {OBS_TIME} AS obs_time,
             CAST(ingested_at AS TIMESTAMP) AS ingested_at FROM hourly_obs)
WHERE obs_time IS NOT NULL AND epoch_us(ingested_at - obs_time) > 48 * 3600000000"""

BATCH_MANIFEST_SQL = f"""
SELECT batch, station_id, count(*) AS n_records, count(DISTINCT time) AS n_distinct_times,
  min(obs_time) AS first_obs, max(obs_time) AS last_obs,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
  count(DISTINCT date_trunc('minute', ingested_at)) AS n_landings
FROM (SELECT batch, {STATION_KEY} AS station_id, time, {OBS_TIME} AS obs_time,
             CAST(ingested_at AS TIMESTAMP) AS ingested_at FROM hourly_obs)
GROUP BY batch, station_id"""

STATION_ID_MISMATCHES_SQL = """
SELECT o.station_id, count(*) AS n_rows, any_value(r.station_id) AS resolved_station_id
FROM hourly_obs o
LEFT JOIN station_meta r ON upper(trim(o.station_id)) = r.station_id
WHERE o.station_id NOT IN (SELECT station_id FROM station_meta)
GROUP BY o.station_id"""
