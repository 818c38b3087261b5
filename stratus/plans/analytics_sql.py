"""Reference SQL (DuckDB dialect) for the analyses of the clean hourly series.

Every statement starts from the clean series (``CLEAN_HOURLY_SERIES_SQL``) as
the CTE ``s``. The approximate and random analyses (quantiles, distinct
counts, samples) have no exact statement and are tested by their error bounds.
"""

from __future__ import annotations

from stratus.plans.etl_sql import CLEAN_HOURLY_SERIES_SQL

S = f"WITH s AS ({CLEAN_HOURLY_SERIES_SQL})"

DAILY_SUMMARY_SQL = f"""{S},
d AS (SELECT *, CAST(obs_time AS DATE) AS day FROM s),
dom AS (SELECT station_id, day, weatherCondition FROM (
          SELECT station_id, day, weatherCondition, count(*) AS n FROM d
          WHERE weatherCondition IS NOT NULL GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY n DESC, weatherCondition) = 1),
a AS (SELECT station_id, day, count(*) AS n_hours,
        min(CAST(temperature AS DOUBLE)) AS temp_min, max(CAST(temperature AS DOUBLE)) AS temp_max,
        avg(CAST(temperature AS DOUBLE)) AS temp_mean, sum(CAST(precipitation AS DOUBLE)) AS precip_total,
        max(CAST(windSpeed AS DOUBLE)) AS wind_max, avg(CAST(pressure AS DOUBLE)) AS pressure_mean,
        CAST(sum(sunshine) AS BIGINT) AS sunshine_total
      FROM d GROUP BY ALL)
SELECT a.*, dom.weatherCondition AS dominant_condition FROM a LEFT JOIN dom USING (station_id, day)"""

LOCAL_DAY_SUMMARY_SQL = f"""{S},
z AS (SELECT s.*, coalesce(m.timezone, 'UTC') AS zone FROM s LEFT JOIN station_meta m USING (station_id))
SELECT station_id, CAST(timezone(zone, CAST(obs_time AS TIMESTAMPTZ)) AS DATE) AS local_day, zone,
  count(*) AS n_hours, min(CAST(temperature AS DOUBLE)) AS temp_min, max(CAST(temperature AS DOUBLE)) AS temp_max,
  sum(CAST(precipitation AS DOUBLE)) AS precip_total
FROM z GROUP BY ALL"""

MONTHLY_CLIMATOLOGY_SQL = f"""{S},
y AS (SELECT station_id, CAST(month(obs_time) AS INTEGER) AS month, year(obs_time) AS year,
        sum(CAST(temperature AS DOUBLE)) AS tsum, count(temperature) AS tcnt,
        min(CAST(temperature AS DOUBLE)) AS tmin, max(CAST(temperature AS DOUBLE)) AS tmax,
        coalesce(sum(CAST(precipitation AS DOUBLE)), 0) AS ptot
      FROM s GROUP BY ALL)
SELECT station_id, month, count(*) AS n_years, sum(tsum) / sum(tcnt) AS temp_mean,
  min(tmin) AS temp_min, max(tmax) AS temp_max, avg(ptot) AS precip_mean_total
FROM y GROUP BY ALL"""

DEGREE_DAYS_SQL = f"""{S}
SELECT station_id, day, mean_temp, greatest(0, 18.0 - mean_temp) AS hdd, greatest(0, mean_temp - 18.0) AS cdd
FROM (SELECT station_id, CAST(obs_time AS DATE) AS day,
        (min(CAST(temperature AS DOUBLE)) + max(CAST(temperature AS DOUBLE))) / 2 AS mean_temp
      FROM s WHERE temperature IS NOT NULL GROUP BY ALL)"""

CONDITION_FREQUENCY_SQL = f"""{S}
SELECT station_id, month, weatherCondition, n_hours,
  n_hours / sum(n_hours) OVER (PARTITION BY station_id, month) AS share
FROM (SELECT station_id, CAST(date_trunc('month', obs_time) AS DATE) AS month, weatherCondition, count(*) AS n_hours
      FROM s WHERE weatherCondition IS NOT NULL GROUP BY ALL)"""

WIND_ROSE_SQL = f"""{S}
SELECT station_id, sector, speed_class, n_hours, n_hours / sum(n_hours) OVER (PARTITION BY station_id) AS share
FROM (SELECT station_id,
        CAST(floor(((windDirection % 360) + 11.25) / 22.5) AS INTEGER) % 16 AS sector,
        CASE WHEN windSpeed < 5 THEN 'calm' WHEN windSpeed < 20 THEN 'light'
             WHEN windSpeed < 40 THEN 'moderate' ELSE 'strong' END AS speed_class,
        count(*) AS n_hours
      FROM s WHERE windDirection BETWEEN 0 AND 360 AND windSpeed IS NOT NULL GROUP BY ALL)"""

RECORD_EXTREMES_SQL = f"""{S},
f AS (SELECT station_id, obs_time,
        CASE WHEN isfinite(temperature) THEN temperature END AS t,
        CASE WHEN isfinite(precipitation) THEN precipitation END AS p,
        CASE WHEN isfinite(peakWindGust) THEN peakWindGust END AS g FROM s),
m AS (SELECT station_id, max(t) AS temp_max, min(t) AS temp_min, max(p) AS precip_max, max(g) AS gust_max
      FROM f GROUP BY station_id)
SELECT m.station_id,
  m.temp_max, (SELECT min(obs_time) FROM f WHERE f.station_id = m.station_id AND f.t = m.temp_max) AS temp_max_time,
  m.temp_min, (SELECT min(obs_time) FROM f WHERE f.station_id = m.station_id AND f.t = m.temp_min) AS temp_min_time,
  m.precip_max, (SELECT min(obs_time) FROM f WHERE f.station_id = m.station_id AND f.p = m.precip_max) AS precip_max_time,
  m.gust_max, (SELECT min(obs_time) FROM f WHERE f.station_id = m.station_id AND f.g = m.gust_max) AS gust_max_time
FROM m"""

HOTTEST_HOURS_TOPK_SQL = f"""{S}
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY temperature DESC, obs_time) AS INTEGER) AS rank,
  obs_time, temperature
FROM s WHERE temperature IS NOT NULL
QUALIFY rank <= 5"""

TEMPERATURE_ANOMALY_SQL = f"""{S},
d AS (SELECT station_id, CAST(obs_time AS DATE) AS day, avg(CAST(temperature AS DOUBLE)) AS daily_mean
      FROM s WHERE temperature IS NOT NULL GROUP BY ALL),
n AS (SELECT station_id, month(day) AS m, avg(daily_mean) AS normal, stddev_samp(daily_mean) AS sd FROM d GROUP BY ALL)
SELECT d.station_id, d.day, d.daily_mean, n.normal, d.daily_mean - n.normal AS anomaly,
  CASE WHEN n.sd IS NOT NULL AND n.sd <> 0 THEN (d.daily_mean - n.normal) / n.sd END AS z
FROM d JOIN n ON d.station_id = n.station_id AND month(d.day) = n.m"""

MONTHLY_PRECIPITATION_SQL = f"""{S}
SELECT station_id, CAST(date_trunc('month', obs_time) AS DATE) AS month, count(precipitation) AS n_reported,
  sum(CAST(precipitation AS DOUBLE)) AS precip_total, count(*) FILTER (WHERE precipitation > 0) AS wet_hours,
  max(CAST(precipitation AS DOUBLE)) AS max_hourly
FROM s GROUP BY ALL"""

ROLLING_PRECIP_24H_SQL = f"""{S}
SELECT station_id, obs_time, n_reported, CASE WHEN n_reported > 0 THEN total END AS precip_24h
FROM (SELECT station_id, obs_time,
        count(precipitation) OVER w AS n_reported, sum(CAST(precipitation AS DOUBLE)) OVER w AS total
      FROM s WINDOW w AS (PARTITION BY station_id ORDER BY epoch_us(obs_time)
                         RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW))"""

_RUNS = """
  SELECT *, sum(CASE WHEN cont THEN 0 ELSE 1 END) OVER (PARTITION BY station_id ORDER BY obs_time
                                                        ROWS UNBOUNDED PRECEDING) AS run_id
  FROM (SELECT *, coalesce(obs_time = lag(obs_time) OVER w + INTERVAL 1 HOUR AND {same}, false) AS cont
        FROM ({rows}) WINDOW w AS (PARTITION BY station_id ORDER BY obs_time))"""

PRECIPITATION_EVENTS_SQL = f"""{S},
r AS ({_RUNS.format(rows="SELECT station_id, obs_time, CAST(precipitation AS DOUBLE) AS p, coalesce(precipitation > 0, false) AS wet FROM s",
                    same="wet AND lag(wet) OVER w")})
SELECT station_id, min(obs_time) AS event_start, max(obs_time) AS event_end, count(*) AS n_hours,
  sum(p) AS total, max(p) AS peak
FROM r WHERE wet GROUP BY station_id, run_id"""

FLATLINE_DETECTION_SQL = f"""{S},
r AS ({_RUNS.format(rows="SELECT station_id, obs_time, temperature FROM s",
                    same="temperature IS NOT NULL AND temperature = lag(temperature) OVER w")})
SELECT station_id, min(obs_time) AS run_start, max(obs_time) AS run_end, count(*) AS n_hours,
  any_value(temperature) AS temperature
FROM r WHERE temperature IS NOT NULL GROUP BY station_id, run_id HAVING count(*) >= 6"""


def _day_runs(agg: str, cond: str, name: str) -> str:
    return f"""{S},
d AS (SELECT station_id, CAST(obs_time AS DATE) AS day, {agg}(CAST(temperature AS DOUBLE)) AS v
      FROM s WHERE temperature IS NOT NULL GROUP BY ALL),
h AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS island
      FROM d WHERE {cond})
SELECT station_id, min(day) AS start_day, max(day) AS end_day, count(*) AS n_days, {agg}(v) AS {name}
FROM h GROUP BY station_id, island HAVING count(*) >= 3"""


HEAT_WAVES_SQL = _day_runs("max", "v >= 30.0", "peak")
FROST_SPELLS_SQL = _day_runs("min", "v < 0.0", "lowest")


def _offset_join(col: str, hours: int) -> str:
    return f"""SELECT a.station_id, a.obs_time, a.{col} AS v_now, b.{col} AS v_before
FROM s a JOIN s b ON a.station_id = b.station_id AND a.obs_time = b.obs_time + INTERVAL {hours} HOUR
WHERE a.{col} IS NOT NULL AND b.{col} IS NOT NULL"""


PRESSURE_TENDENCY_SQL = f"""{S}
SELECT station_id, obs_time, tendency,
  CASE WHEN tendency > 1.0 THEN 'rising' WHEN tendency < -1.0 THEN 'falling' ELSE 'steady' END AS trend
FROM (SELECT station_id, obs_time, CAST(v_now AS DOUBLE) - CAST(v_before AS DOUBLE) AS tendency
      FROM ({_offset_join('pressure', 3)}))"""

SPIKE_DETECTION_SQL = f"""{S}
SELECT station_id, obs_time, v_now AS temperature, v_before AS prev_temperature,
  CAST(v_now AS DOUBLE) - CAST(v_before AS DOUBLE) AS delta
FROM ({_offset_join('temperature', 1)})
WHERE abs(CAST(v_now AS DOUBLE) - CAST(v_before AS DOUBLE)) > 10.0"""

DEWPOINT_ABOVE_TEMPERATURE_SQL = f"""{S}
SELECT station_id, obs_time, temperature, dewPoint, CAST(dewPoint AS DOUBLE) - CAST(temperature AS DOUBLE) AS excess
FROM s WHERE temperature IS NOT NULL AND dewPoint IS NOT NULL AND dewPoint > temperature"""

HUMIDITY_CONSISTENCY_SQL = f"""{S}
SELECT station_id, obs_time, relativeHumidity, derived_rh, relativeHumidity - derived_rh AS diff
FROM (SELECT station_id, obs_time, relativeHumidity,
        100 * exp(17.625 * CAST(dewPoint AS DOUBLE) / (243.04 + CAST(dewPoint AS DOUBLE)))
            / exp(17.625 * CAST(temperature AS DOUBLE) / (243.04 + CAST(temperature AS DOUBLE))) AS derived_rh
      FROM s WHERE temperature IS NOT NULL AND dewPoint IS NOT NULL AND relativeHumidity IS NOT NULL)
WHERE abs(relativeHumidity - derived_rh) > 10.0"""

STATION_QUALITY_DAILY_SQL = f"""{S}
SELECT station_id, CAST(obs_time AS DATE) AS obs_date, count(*) AS n_hours, count(temperature) AS n_temperature,
  count(precipitation) AS n_precipitation, count(pressure) AS n_pressure, count(windSpeed) AS n_wind_speed,
  count(weatherCondition) AS n_condition, count(*) / 24.0 AS completeness
FROM s GROUP BY ALL"""

_HOURS = f"""{S}, hrs AS (SELECT DISTINCT station_id, date_trunc('hour', obs_time) AS h FROM s)"""

MISSING_HOUR_GAPS_SQL = f"""{_HOURS}
SELECT station_id, h + INTERVAL 1 HOUR AS gap_start, nh - INTERVAL 1 HOUR AS gap_end,
  CAST(epoch_us(nh - h) / 3600000000 - 1 AS BIGINT) AS n_missing
FROM (SELECT station_id, h, lead(h) OVER (PARTITION BY station_id ORDER BY h) AS nh FROM hrs)
WHERE nh - h > INTERVAL 1 HOUR"""

GAP_FILL_LINEAR_SQL = f"""{S},
k AS (SELECT station_id, date_trunc('hour', obs_time) AS h, arg_min(CAST(temperature AS DOUBLE), obs_time) AS t
      FROM s WHERE temperature IS NOT NULL GROUP BY ALL),
p AS (SELECT station_id, h, t, lead(h) OVER w AS h2, lead(t) OVER w AS t2 FROM k
      WINDOW w AS (PARTITION BY station_id ORDER BY h))
SELECT station_id, g.hh AS obs_time,
  t + (t2 - t) * (epoch_us(g.hh - h) / 3600000000.0) / (epoch_us(h2 - h) / 3600000000.0) AS temperature
FROM p, LATERAL (SELECT unnest(generate_series(h + INTERVAL 1 HOUR, h2 - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hh) g
WHERE h2 - h BETWEEN INTERVAL 2 HOUR AND INTERVAL 4 HOUR"""

HOURLY_REGULAR_GRID_SQL = f"""{S},
o AS (SELECT station_id, date_trunc('hour', obs_time) AS h,
        arg_min(temperature, obs_time) AS temperature, arg_min(precipitation, obs_time) AS precipitation,
        arg_min(pressure, obs_time) AS pressure
      FROM s GROUP BY ALL),
sp AS (SELECT station_id, min(h) AS h0, max(h) AS h1 FROM o GROUP BY ALL),
g AS (SELECT station_id, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS h FROM sp)
SELECT g.station_id, g.h AS obs_time, o.h IS NOT NULL AS present, o.temperature, o.precipitation, o.pressure
FROM g LEFT JOIN o USING (station_id, h)"""

HOURLY_COMPLETENESS_SQL = f"""{_HOURS},
sp AS (SELECT station_id, min(h) AS h0, max(h) AS h1 FROM hrs GROUP BY ALL),
m AS (SELECT station_id, h0, h1, unnest(generate_series(date_trunc('month', h0), date_trunc('month', h1), INTERVAL 1 MONTH)) AS m FROM sp),
e AS (SELECT station_id, CAST(m AS DATE) AS month,
        CAST(epoch_us(least(m + INTERVAL 1 MONTH - INTERVAL 1 HOUR, h1) - greatest(m, h0)) / 3600000000 + 1 AS BIGINT) AS expected_hours
      FROM m),
ob AS (SELECT station_id, CAST(date_trunc('month', h) AS DATE) AS month, count(*) AS observed_hours FROM hrs GROUP BY ALL)
SELECT e.station_id, e.month, e.expected_hours, coalesce(ob.observed_hours, 0) AS observed_hours,
  coalesce(ob.observed_hours, 0) / e.expected_hours AS ratio
FROM e LEFT JOIN ob USING (station_id, month)"""
