"""Plan properties of the cleaning chain: lazy, one shuffle, no Python, pruned scan."""

import contextlib
import io
import re

from stratus.plans.etl import clean_hourly_series, weather_etl


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_cleaning_chain_is_lazy_with_one_shuffle(spark, data_root):
    base = f"{data_root}/sf0.01"
    obs = spark.read.parquet(f"{base}/hourly_obs.parquet")
    stations = spark.read.parquet(f"{base}/station_meta.parquet")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = weather_etl(obs, stations)
    assert set(tracker.getJobIdsForGroup(None)) == before
    plan = _plan(df)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_series_scan_reads_only_needed_columns(spark, data_root):
    obs = spark.read.parquet(f"{data_root}/sf0.01/hourly_obs.parquet")
    plan = _plan(clean_hourly_series(obs).select("station_id", "obs_time", "temperature"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "ingested_at" not in schema and "batch" not in schema and "pres" not in schema
