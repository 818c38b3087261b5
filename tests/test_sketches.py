"""Approximate and random analyses, checked against exact brute force on the same rows."""

from pyspark.sql import functions as F

from stratus.plans import analytics
from stratus.plans.etl import clean_hourly_series


def _series(spark, base):
    return clean_hourly_series(spark.read.parquet(f"{base}/hourly_obs.parquet"))


def test_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r["station_id"]: r for r in analytics.approx_temperature_quantiles(spark, base).collect()}
    values = {}
    for r in _series(spark, base).where("temperature IS NOT NULL").select("station_id", "temperature").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    assert set(got) == set(values)
    for sid, vs in values.items():
        n = len(vs)
        assert got[sid]["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = got[sid][col]
            assert v in vs
            below = sum(1 for x in vs if x < v)
            at_most = sum(1 for x in vs if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_distinct_stations_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.1"
    got = {r["day"]: r["n_stations"] for r in analytics.approx_distinct_stations_per_day(spark, base).collect()}
    from stratus.functions.timeparse import parse_obs_time
    from stratus.operators.clean import station_key
    obs = spark.read.parquet(f"{base}/hourly_obs.parquet")
    exact = {r[0]: r[1] for r in obs.select(F.to_date(parse_obs_time("time")).alias("d"), station_key("station_id").alias("k"))
             .where("d IS NOT NULL").groupBy("d").agg(F.count_distinct("k")).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_sample_size_and_membership(spark, data_root):
    base = f"{data_root}/sf0.01"
    sample = analytics.sample_per_station(spark, base)
    series = _series(spark, base)
    sizes = {r[0]: r[1] for r in series.groupBy("station_id").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("station_id").count().collect()}
    assert got == {k: min(100, v) for k, v in sizes.items()}
    keys = ["station_id", "obs_time"]
    assert sample.join(series, keys, "left_anti").count() == 0
    assert sample.select(*keys).distinct().count() == sample.count()


def test_landing_latency_within_rank_error(spark, data_root):
    from stratus.plans import records
    from stratus.functions.timeparse import parse_obs_time
    from stratus.operators.clean import station_key
    base = f"{data_root}/sf0.01"
    got = {(r["station_id"], r["month"]): r for r in records.landing_latency_by_station(spark, base).collect()}
    obs = spark.read.parquet(f"{base}/hourly_obs.parquet")
    t = parse_obs_time("time")
    rows = (obs.select(station_key("station_id").alias("k"), F.trunc(t, "month").alias("m"),
                       ((F.unix_micros("ingested_at") - F.unix_micros(t)) / 3.6e9).alias("d"))
            .where("m IS NOT NULL").collect())
    groups = {}
    for k, m, d in rows:
        groups.setdefault((k, m), []).append(d)
    assert set(got) == set(groups)
    for key, ds in groups.items():
        n = len(ds)
        r = got[key]
        assert r["n"] == n and abs(r["max_hours"] - max(ds)) < 1e-9
        for q, col in ((0.5, "p50_hours"), (0.95, "p95_hours")):
            v = r[col]
            assert sum(1 for x in ds if x < v) <= (q + 0.01) * n and sum(1 for x in ds if x <= v) >= (q - 0.01) * n
