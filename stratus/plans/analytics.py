"""Jobs analysing the archive's clean hourly series: each takes (spark, base_dir).

All of them start from :func:`stratus.plans.etl.clean_hourly_series` over the
whole ``hourly_obs`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.timeparse import parse_obs_time
from stratus.operators import series as ops
from stratus.operators.clean import station_key
from stratus.plans.etl import clean_hourly_series
from stratus.sources.tables import read_table


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_hourly_series(read_table(spark, base_dir, "hourly_obs"))


def daily_summary(spark, base_dir):
    """Per station and UTC day: hours, temperature extremes and mean, totals, dominant condition."""
    return ops.daily_summary(_series(spark, base_dir)).select(
        "station_id", "day", "n_hours", "temp_min", "temp_max", "temp_mean", "precip_total", "wind_max",
        "pressure_mean", "sunshine_total", "dominant_condition")


def local_day_summary(spark, base_dir):
    """Per station and local calendar day in the station's own time zone."""
    return ops.local_day_summary(_series(spark, base_dir), read_table(spark, base_dir, "station_meta"))


def monthly_climatology(spark, base_dir):
    """Climate normals per station and calendar month across years."""
    return ops.monthly_climatology(_series(spark, base_dir))


def degree_days(spark, base_dir):
    """Heating and cooling degree days (base 18 °C) per station and day."""
    return ops.degree_days(_series(spark, base_dir))


def condition_frequency(spark, base_dir):
    """Hours and share of each weather condition per station and month."""
    return ops.condition_frequency(_series(spark, base_dir))


def wind_rose(spark, base_dir):
    """Wind rose: hours per compass sector and speed class per station."""
    return ops.wind_rose(_series(spark, base_dir))


def record_extremes(spark, base_dir):
    """All-time extremes per station with the earliest hour they occurred."""
    return ops.record_extremes(_series(spark, base_dir))


def hottest_hours_topk(spark, base_dir):
    """The five hottest hours on record per station."""
    return ops.top_hours(_series(spark, base_dir), 5, "temperature")


def temperature_anomaly(spark, base_dir):
    """Daily mean temperature as a departure from the station's calendar-month normal."""
    return ops.temperature_anomaly(_series(spark, base_dir))


def monthly_precipitation(spark, base_dir):
    """Monthly precipitation totals, wet hours and wettest hour per station."""
    return ops.monthly_precipitation(_series(spark, base_dir))


def rolling_precip_24h(spark, base_dir):
    """Trailing 24-hour precipitation total for every clean hour."""
    return ops.rolling_precip_24h(_series(spark, base_dir))


def precipitation_events(spark, base_dir):
    """Rain or snow events: runs of consecutive wet hours."""
    return ops.precipitation_events(_series(spark, base_dir))


def heat_waves(spark, base_dir):
    """Runs of three or more consecutive days reaching 30 °C."""
    return ops.heat_waves(_series(spark, base_dir))


def frost_spells(spark, base_dir):
    """Runs of three or more consecutive days dropping below 0 °C."""
    return ops.frost_spells(_series(spark, base_dir))


def pressure_tendency(spark, base_dir):
    """Three-hour pressure tendency and trend at each station hour."""
    return ops.pressure_tendency(_series(spark, base_dir))


def gap_fill_linear(spark, base_dir):
    """Linearly interpolated temperatures for holes of up to three hours."""
    return ops.gap_fill_linear(_series(spark, base_dir))


def hourly_regular_grid(spark, base_dir):
    """Each station's record on a complete hourly grid, missing hours marked."""
    return ops.hourly_regular_grid(_series(spark, base_dir))


def spike_detection(spark, base_dir):
    """Temperature jumps over 10 °C from the hour before."""
    return ops.spike_detection(_series(spark, base_dir))


def flatline_detection(spark, base_dir):
    """Stuck sensors: six or more consecutive hours with the same temperature."""
    return ops.flatline_detection(_series(spark, base_dir))


def dewpoint_above_temperature(spark, base_dir):
    """Hours whose dew point exceeds the air temperature."""
    return ops.dewpoint_above_temperature(_series(spark, base_dir))


def humidity_consistency(spark, base_dir):
    """Hours whose reported humidity disagrees with temperature and dew point by over 10 points."""
    return ops.humidity_consistency(_series(spark, base_dir))


def station_quality_daily(spark, base_dir):
    """Hours present and valid core measurements per station and UTC day."""
    return ops.station_quality_daily(_series(spark, base_dir))


def hourly_completeness(spark, base_dir):
    """Observed against expected hours per station and month."""
    return ops.hourly_completeness(_series(spark, base_dir))


def missing_hour_gaps(spark, base_dir):
    """Runs of missing hours between a station's observations."""
    return ops.missing_hour_gaps(_series(spark, base_dir))


def approx_temperature_quantiles(spark, base_dir):
    """Approximate 5th, 50th and 95th temperature percentiles per station."""
    return ops.approx_quantiles(_series(spark, base_dir), "temperature", (0.05, 0.5, 0.95))


def approx_distinct_stations_per_day(spark, base_dir):
    """Estimated distinct reporting stations per UTC day (HyperLogLog++, 1% target error)."""
    obs = read_table(spark, base_dir, "hourly_obs")
    days = (obs.select(station_key("station_id").alias("k"), F.to_date(parse_obs_time("time")).alias("day"))
            .where(F.col("day").isNotNull()))
    return days.groupBy("day").agg(F.approx_count_distinct("k", rsd=0.01).cast("double").alias("n_stations"))


def sample_per_station(spark, base_dir):
    """Uniform random sample of up to 100 clean hours per station."""
    s = ops.sample_per_station(_series(spark, base_dir), 100)
    return s.select("station_id", "obs_time", "temperature", "precipitation", "weatherCondition")
