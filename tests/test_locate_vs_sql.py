"""Request and registry jobs against brute-force reference SQL."""

import pytest

from stratus.plans import locate, locate_sql
from tests.compare import assert_matches_sql

NAMES = ["trailing_window", "resolve_location", "nearest_stations_k", "stations_within_radius", "extract_hourly",
         "request_coverage", "idw_temperature_at_request", "request_validation", "station_registry_check",
         "colocated_station_groups"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_locate_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_matches_sql(getattr(locate, name)(spark, base), base, getattr(locate_sql, name.upper() + "_SQL"), name)
