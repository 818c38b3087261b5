"""Analyses of the clean series against their reference SQL."""

import pytest

from stratus.plans import analytics, analytics_sql
from tests.compare import assert_matches_sql

NAMES = [
    "daily_summary", "local_day_summary", "monthly_climatology", "degree_days", "condition_frequency",
    "wind_rose", "record_extremes", "hottest_hours_topk", "temperature_anomaly", "monthly_precipitation",
    "rolling_precip_24h", "precipitation_events", "flatline_detection", "heat_waves", "frost_spells",
    "pressure_tendency", "spike_detection", "dewpoint_above_temperature", "humidity_consistency",
    "station_quality_daily", "missing_hour_gaps", "gap_fill_linear", "hourly_completeness",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_analysis_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_matches_sql(getattr(analytics, name)(spark, base), base, getattr(analytics_sql, name.upper() + "_SQL"), name)


def test_regular_grid_matches_sql(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert_matches_sql(analytics.hourly_regular_grid(spark, base), base, analytics_sql.HOURLY_REGULAR_GRID_SQL, "grid")
