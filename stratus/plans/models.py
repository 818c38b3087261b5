"""Model jobs over the archive tables: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.models import forecast, weather_models as wm
from stratus.plans.etl import clean_hourly_series
from stratus.sources.tables import read_table


def _series(spark, base_dir) -> DataFrame:
    return clean_hourly_series(read_table(spark, base_dir, "hourly_obs"))


def impute_missing_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated temperatures for clean hours whose temperature is missing or was blanked."""
    return wm.impute_missing_temperature(_series(spark, base_dir), read_table(spark, base_dir, "station_meta"))


def predict_weather_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted condition labels for clean hours without a condition code."""
    return wm.predict_weather_condition(_series(spark, base_dir))


def reading_anomaly_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual each clean hour is for its station, month and hour of day."""
    return wm.reading_anomaly_score(_series(spark, base_dir))


def station_climate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Climate types of stations from their monthly temperature and precipitation normals."""
    return wm.station_climate_clusters(_series(spark, base_dir))


def forecast_next_day_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperatures from 2020 on beside what was forecast for them a day ahead."""
    return forecast.forecast_next_day(_series(spark, base_dir), read_table(spark, base_dir, "station_meta"))
