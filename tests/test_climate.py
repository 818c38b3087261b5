"""Long-run analyses: against reference SQL, and on small made-up series with expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import climate
from stratus.operators.history import observation_versions
from stratus.plans import climate as plans
from stratus.plans import climate_sql, locate, locate_sql
from tests.compare import assert_matches_sql

NAMES = ["temperature_extremes_7d", "observation_history", "station_shift_detection", "network_temperature_index"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_analysis_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_matches_sql(getattr(plans, name)(spark, base), base, getattr(climate_sql, name.upper() + "_SQL"), name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetch_plan_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(locate.plan_fetch_windows(spark, base), base, locate_sql.PLAN_FETCH_WINDOWS_SQL)


def _hour(day, hour=0, minute=0):
    return dt.datetime(2020, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def test_trailing_week_leaves_out_what_is_exactly_a_week_old(spark):
    rows = [(_hour(1, 6), 30.0), (_hour(1, 7), 20.0), (_hour(4, 0), None), (_hour(5, 12), -3.0), (_hour(8, 6), 10.0), (_hour(8, 7), None), (_hour(15, 7), None)]
    series = spark.createDataFrame([("A", *r) for r in rows], "station_id string, obs_time timestamp, temperature float")
    found = {r.obs_time.astimezone(dt.timezone.utc): (r.n_reported, r.highest, r.lowest) for r in climate.trailing_extremes(series).collect()}
    assert found == {_hour(1, 6): (1, 30, 30), _hour(1, 7): (2, 30, 20), _hour(4, 0): (2, 30, 20), _hour(5, 12): (3, 30, -3),
                     _hour(8, 6): (3, 20, -3), _hour(8, 7): (2, 10, -3), _hour(15, 7): (0, None, None)}


def test_a_value_that_returns_is_a_new_version(spark):
    landed = [(1, 1, 5.0), (2, 2, 5.0), (3, 3, 6.0), (4, 3, float("nan")), (5, 4, 99.0), (6, 9, 5.0)]  # the last but one is out of range, as NaN is
    fields = "dwpt rhum prcp snow wdir wspd wpgt pres tsun coco".split()
    obs = spark.createDataFrame([(i, " a", "2020-01-01 00:00:00", t, _hour(day)) for i, day, t in landed], "rec_id long, station_id string, time string, temp double, ingested_at timestamp")
    obs = obs.withColumns({f: F.lit(None).cast("double") for f in fields})
    found = observation_versions(obs).orderBy("version").collect()
    assert [(r.station_id, r.version, r.rec_id, r.n_landings, r.temperature) for r in found] == [("A", 1, 1, 2, 5.0), ("A", 2, 3, 1, 6.0), ("A", 3, 4, 2, None), ("A", 4, 6, 1, 5.0)]
    assert [r.valid_to for r in found] == [*(r.valid_from for r in found[1:]), None]


def test_planted_shift_is_found_at_its_month_and_ties_go_to_the_earliest(spark):
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(24)]
    rows = [("moved", m, 1.0 if i >= 15 else -1.0) for i, m in enumerate(months)]
    rows += [("mirrored", m, 1.0 if 4 <= i < 8 else 0.0) for i, m in enumerate(months[:12])]  # breaks after the 4th and the 8th month weigh the same
    rows += [("short", m, float(i)) for i, m in enumerate(months[:9])] + [("flat", m, 0.5) for m in months]
    found = {r.station_id: (r.n_months, r.shift_month, round(r["shift"], 9)) for r in climate.temperature_breaks(spark.createDataFrame(rows, "station_id string, month date, anomaly double")).collect()}
    assert found == {"moved": (24, months[15], 2.0), "mirrored": (12, months[4], 0.5)}


def test_cells_of_stations_on_borders(spark):
    points = {"pole": (90.0, 3.0), "south": (-90.0, 0.0), "date line": (10.0, 180.0), "west": (12.0, -180.0), "border": (5.0, -5.0), "inside": (4.9, -5.1)}
    stations = spark.createDataFrame([(k, *p) for k, p in points.items()], "station_id string, latitude double, longitude double")
    cells = {r.station_id: (r[1], r[2]) for r in stations.select("station_id", *climate.grid_cell(F.col("latitude"), F.col("longitude"))).collect()}
    assert cells == {"pole": (17, 0), "south": (-18, 0), "date line": (2, -36), "west": (2, -36), "border": (1, -1), "inside": (0, -2)}
    month = dt.date(2020, 1, 1)
    anomalies = spark.createDataFrame([("date line", month, 1.0), ("west", month, 3.0), ("border", month, 0.0), ("unknown", month, 50.0)], "station_id string, month date, anomaly double")
    r = climate.network_index(anomalies, stations).collect()
    assert len(r) == 1 and (r[0].n_stations, r[0].n_cells) == (3, 2) and 0.98 < r[0].temperature_index < 1
