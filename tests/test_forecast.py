"""Forecasts use nothing observed less than a day before, and beat the monthly mean."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.models.forecast import forecast_next_day
from stratus.plans.models import forecast_next_day_temperature

SERIES = "station_id string, obs_time timestamp, temperature float"
STATIONS = "station_id string, latitude double, longitude double, elevation double"


def _forecasts(spark, rows):
    stations = spark.createDataFrame([("A", 50.0, 10.0, 100.0), ("NEW", -30.0, 20.0, None)], STATIONS)
    return {(r.station_id, r.obs_time): r for r in forecast_next_day(spark.createDataFrame(rows, SERIES), stations).collect()}


def test_a_changed_observation_only_moves_forecasts_from_a_day_later_on(spark):
    # made-up record: some days of 2019 and a week of 2020, and two stations that were never observed before
    first = dt.datetime(2020, 1, 3)
    past = [("A", dt.datetime(2019, m, d, h), float(m + h / 4 + d)) for m in (1, 2) for d in range(1, 9) for h in range(0, 24, 3)]
    late = [("A", first + dt.timedelta(hours=h), 5.0 + h % 7) for h in range(0, 120, 3)]
    others = [("NEW", first, 20.0), ("UNLISTED", first, None), ("UNLISTED", first + dt.timedelta(hours=1), 3.0)]
    changed_at = first + dt.timedelta(hours=48)
    before = _forecasts(spark, past + late + others)
    after = _forecasts(spark, past + [(s, t, 40.0 if t == changed_at else v) for s, t, v in late] + others)
    assert len(before) == len(late) + 2 and before.keys() == after.keys()
    moved = {t for (s, t), r in before.items() if r.forecast != pytest.approx(after[s, t].forecast, abs=1e-9)}
    assert min(moved) == changed_at + dt.timedelta(hours=24)
    assert before["A", first].climatology == pytest.approx(sum(v for _, t, v in past if t.month == 1) / 64)
    assert before["NEW", first].climatology is None and all(-50 <= r.forecast <= 60 for r in before.values())


def test_without_a_past_every_hour_still_has_a_forecast(spark):
    found = _forecasts(spark, [("A", dt.datetime(2021, 1, 1), 3.0)])
    assert [(r.climatology, r.forecast) for r in found.values()] == [(None, 15.0)]
    assert not _forecasts(spark, [("A", dt.datetime(2019, 1, 1), 3.0)])


def test_forecasts_beat_the_mean_of_the_month(spark, data_root):
    found = forecast_next_day_temperature(spark, f"{data_root}/sf0.01").where("climatology is not null")
    errors = found.agg(F.count("*").alias("n"), *[F.avg(F.abs(F.col(c) - F.col("temperature"))).alias(c) for c in ("forecast", "climatology")]).first()
    assert errors.n > 1000 and errors.forecast < 0.9 * errors.climatology, errors
