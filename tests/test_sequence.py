"""Two-level neighbours and run ids against a plain per-station window (rows made up here)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.operators.sequence import with_neighbour, with_run_id


def _rows(spark):
    rnd = random.Random(11)
    rows = []
    for st in ("A", "B", "C"):
        t = dt.datetime(2020, 1, 1)
        for _ in range(400):
            t += dt.timedelta(hours=rnd.choice([1, 1, 1, 2, 5, 30, 24 * 9]))
            rows.append((st, t, rnd.choice([None, 0.0, 0.5, 1.0])))
    return spark.createDataFrame(rows, "station_id string, obs_time timestamp, v double")


def test_neighbours_match_a_station_window(spark):
    df = _rows(spark)
    w = Window.partitionBy("station_id").orderBy("obs_time")
    want = df.select("station_id", "obs_time", F.lag("obs_time").over(w).alias("p"), F.lead("v").over(w).alias("nv"),
                     F.lead("obs_time").over(w).alias("n"))
    got = with_neighbour(with_neighbour(df, ["v"], direction="prev"), ["v"], direction="next").select(
        "station_id", "obs_time", F.col("__prev.obs_time").alias("p"), F.col("__next.v").alias("nv"),
        F.col("__next.obs_time").alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_run_ids_match_a_running_sum(spark):
    df = _rows(spark)
    start = F.coalesce(F.col("v") > 0.4, F.lit(False))
    w = Window.partitionBy("station_id").orderBy("obs_time").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("station_id", "obs_time", F.sum(F.when(start, 1).otherwise(0)).over(w).alias("run_id"))
    got = with_run_id(df, start).select("station_id", "obs_time", "run_id")
    assert sorted(got.collect()) == sorted(want.collect())
