"""Long-run analyses of the archive: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import climate
from stratus.operators.history import observation_versions
from stratus.plans.etl import clean_hourly_series
from stratus.sources.tables import read_table


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_hourly_series(read_table(spark, base_dir, "hourly_obs"))


def temperature_extremes_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest temperature of the trailing seven days at every station hour, to watch heat stress and frost."""
    found = climate.trailing_extremes(_series(spark, base_dir))
    return found.select("station_id", "obs_time", "n_reported", F.col("highest").alias("temp_max_7d"), F.col("lowest").alias("temp_min_7d"))


def observation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every revision of each station hour with the period in which it was the latest, so that past analyses can be repeated."""
    return observation_versions(read_table(spark, base_dir, "hourly_obs"))


def station_shift_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most likely break in each station's temperature record, as a move or a new instrument leaves it."""
    return climate.temperature_breaks(climate.monthly_anomalies(_series(spark, base_dir)))


def network_temperature_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly temperature anomaly of the whole network, by area, to show warming over the years."""
    return climate.network_index(climate.monthly_anomalies(_series(spark, base_dir)), read_table(spark, base_dir, "station_meta"))
