"""Models checked on held-out rows and on made-up outliers."""

import datetime as dt

from pyspark.sql import functions as F

from stratus.functions.fields import WEATHER_CONDITIONS
from stratus.models import weather_models as wm
from stratus.plans.etl import clean_hourly_series


def _series(spark, base):
    return clean_hourly_series(spark.read.parquet(f"{base}/hourly_obs.parquet"))


def test_condition_classifier_beats_majority_on_held_out_rows(spark, data_root):
    s = _series(spark, f"{data_root}/sf0.01").where(F.col("weatherCondition").isin(*WEATHER_CONDITIONS))
    train, test = s.randomSplit([0.8, 0.2], seed=3)
    model, labels = wm.condition_model(train)
    pred = wm.predict_conditions(model, labels, test).join(test.select("station_id", "obs_time", "weatherCondition"),
                                                          ["station_id", "obs_time"])
    acc = pred.agg(F.avg((F.col("predicted_condition") == F.col("weatherCondition")).cast("double"))).first()[0]
    majority = test.groupBy("weatherCondition").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority


def test_imputer_beats_climatology_on_held_out_hours(spark, data_root):
    base = f"{data_root}/sf0.01"
    s = _series(spark, base)
    stations = spark.read.parquet(f"{base}/station_meta.parquet")
    held = s.where(F.col("temperature").isNotNull()).sample(fraction=0.1, seed=5).select("station_id", "obs_time")
    masked = (s.join(held.withColumn("__h", F.lit(True)), ["station_id", "obs_time"], "left")
              .withColumn("temperature", F.when(F.col("__h").isNull(), F.col("temperature"))).drop("__h"))
    est = wm.impute_missing_temperature(masked, stations).join(held, ["station_id", "obs_time"])
    truth = s.select("station_id", "obs_time", F.col("temperature").cast("double").alias("t"))
    j = est.join(truth, ["station_id", "obs_time"])
    rmse = j.agg(F.sqrt(F.avg((F.col("temperature_imputed") - F.col("t")) ** 2))).first()[0]
    clim = wm.station_climatology(wm.with_calendar(masked), "temperature", min_count=1)
    base_err = (wm.with_calendar(j.select("station_id", "obs_time", "t"))
                .join(clim, ["station_id", "month", "hour"], "left")
                .agg(F.sqrt(F.avg((F.coalesce("temperature_mean", F.lit(15.0)) - F.col("t")) ** 2))).first()[0])
    assert j.count() == held.count()
    assert rmse < base_err


def _counted_series(spark):
    """Made-up hours of one station, every tenth without temperature, and a counter of rows read."""
    read = spark.sparkContext.accumulator(0)

    def hour(i):
        read.add(1)
        return ("A", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), float(i % 24) if i % 10 else None, 5.0)
    rows = spark.sparkContext.parallelize(range(200), 2).map(hour)
    return spark.createDataFrame(rows, "station_id string, obs_time timestamp, temperature double, dewPoint double"), read


def test_imputer_reads_the_series_once(spark):
    series, read = _counted_series(spark)
    stations = spark.createDataFrame([("A", 0.0, 0.0)], "station_id string, latitude double, longitude double")
    assert wm.impute_missing_temperature(series, stations).count() == 20
    assert read.value == 200


def test_conditions_are_learned_and_given_from_one_reading(spark):
    series, read = _counted_series(spark)
    others = {c: F.lit(None).cast("double") for c in ("relativeHumidity", "precipitation", "windSpeed", "pressure")}
    label = F.when(F.col("temperature") > 11, "clear").when(F.col("temperature").isNotNull(), "fog")
    assert wm.predict_weather_condition(series.withColumns(others | {"weatherCondition": label})).count() == 20
    assert read.value == 200


def test_short_records_keep_their_own_climatology(spark):
    # made-up hours: a warm station with three days, a cool one far away with thirty
    rows = [(s, dt.datetime(2024, 7, d, 12), t, None) for s, days, t in (("warm", 3, 30.0), ("cool", 30, 10.0)) for d in range(1, days + 1)]
    series = spark.createDataFrame(rows, "station_id string, obs_time timestamp, temperature double, dewPoint double")
    stations = spark.createDataFrame([("warm", 0.0, 0.0), ("cool", 60.0, 90.0)], "station_id string, latitude double, longitude double")
    found = {r.station_id: r.x_clim for r in wm._temperature_frame(series, stations).collect()}
    assert found["warm"] > 20 and abs(found["cool"] - 10) < 1


def test_anomaly_score_ranks_a_made_up_outlier_first(spark):
    # made-up series for the test: one station, 20 days of mild hours, one absurd reading
    rows = []
    for d in range(20):
        for h in range(24):
            t = dt.datetime(2020, 5, 1 + d, h)
            temp = 10.0 + (d % 3) * 0.5 + h * 0.1
            if d == 10 and h == 12:
                temp = 45.0
            rows.append(("S1", t, temp, 5.0, 1010.0 + d % 2, 70, 10.0))
    s = spark.createDataFrame(rows, "station_id string, obs_time timestamp, temperature float, dewPoint float, "
                                    "pressure float, relativeHumidity int, windSpeed float")
    out = wm.reading_anomaly_score(s)
    assert out.count() == len(rows)
    top = out.orderBy(F.col("score").desc()).first()
    assert top["obs_time"] == dt.datetime(2020, 5, 11, 12) and top["top_variable"] == "temperature"


def test_every_station_gets_one_cluster(spark, data_root):
    s = _series(spark, f"{data_root}/sf0.01")
    out = wm.station_climate_clusters(s, k=4)
    n = s.select("station_id").distinct().count()
    assert out.count() == n and out.select("station_id").distinct().count() == n
    assert out.select("cluster").distinct().count() <= 4
