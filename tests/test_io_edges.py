"""Landing, raw batches and the sink on small inputs built here (all values made up)."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from stratus.functions.fields import RAW_FIELDS
from stratus.operators.landing_checks import column_report
from stratus.plans.etl import run_weather_etl

T0 = dt.datetime(2024, 1, 1, 12)


def _lines(spark, texts, path="landing/drop=01/station=abc /weather_2024-01-01_2024-01-02.json"):
    return spark.createDataFrame([(path, t, T0) for t in texts], "path string, line string, landed_at timestamp")


def _batch(spark, label, n, start=0):
    rows = [(label, start + i, "S1", f"2024-01-01T{i:02d}:00:00.000", *([None] * 11)) for i in range(n)]
    schema = "batch string, rec_id bigint, station_id string, time string, " + ", ".join(f"{f} double" for f in RAW_FIELDS[1:])
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("rhum", F.when(F.col("rec_id") % 2 == 0, F.lit(82.0)))


def test_empty_input_writes_nothing(spark, scratch_dir):
    obs = _batch(spark, "A", 0).drop("batch").withColumn("batch", F.lit("A"))
    stations = spark.createDataFrame([("S1", "One")], "station_id string, name string")
    out = run_weather_etl(obs, stations, f"{scratch_dir}/result", f"{scratch_dir}/sink")
    assert out.count() == 0 and not os.path.exists(f"{scratch_dir}/sink") and not os.path.exists(f"{scratch_dir}/result")
