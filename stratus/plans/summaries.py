"""Stored daily summaries, brought up to date after new landings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.timeparse import parse_obs_time
from stratus.operators.clean import station_key
from stratus.operators.series import daily_summary
from stratus.plans.etl import clean_hourly_series
from stratus.session import cut_lineage
from stratus.sources.partitions import PartTable

COLUMNS = ["station_id", "day", "n_hours", "temp_min", "temp_max", "temp_mean", "precip_total", "wind_max", "pressure_mean", "sunshine_total", "dominant_condition"]


def changed_summaries(obs: DataFrame, since: dt.datetime) -> DataFrame:
    """Summaries of the station-days that records landed after ``since`` change, with ``is_new`` where the day had none.

    A day changes if one of its hours is new, or now counts another record than before. Only
    days that new records fall on are looked at, so of all others nothing but keys and times is read.
    """
    key, time = station_key("station_id"), parse_obs_time("time")
    landed = obs.where(F.col("ingested_at") > F.lit(since)).select(key.alias("k"), F.to_date(time).alias("d")).where("d is not null").distinct()
    rows = obs.join(landed, (key == landed["k"]) & (F.to_date(time) == landed["d"]), "left_semi")
    before = F.min(F.when(F.col("ingested_at") <= F.lit(since), F.col("rec_id")))
    hours = rows.groupBy(key.alias("k"), time.alias("t")).agg(F.min("rec_id").alias("now"), before.alias("before"))
    days = (hours.groupBy("k", F.to_date("t").alias("d")).agg(F.bool_or(~F.col("now").eqNullSafe(F.col("before"))).alias("changed"), (F.count("before") == 0).alias("is_new"))
            .where("changed"))
    fresh = daily_summary(clean_hourly_series(rows)).select(*COLUMNS)
    return fresh.join(days, (fresh["station_id"] == days["k"]) & (fresh["day"] == days["d"])).select("station_id", "day", "is_new", *COLUMNS[2:])


def store_summaries(obs: DataFrame, table: PartTable) -> None:
    """Fill ``table`` with the summaries of all records."""
    table.replace(daily_summary(clean_hourly_series(obs)).select(*COLUMNS), F.trunc("day", "month"))


def refresh_summaries(obs: DataFrame, table: PartTable, since: dt.datetime) -> DataFrame:
    """Replace or add the summaries that records landed after ``since`` change; returns these.

    The table is kept by month. Months without a changed day stay as they are, and without any changed day so does the table.
    """
    changed = cut_lineage(changed_summaries(obs, since))
    months = [r.m for r in changed.select(F.trunc("day", "month").alias("m")).distinct().collect()]
    if months:
        rows, known = changed.drop("is_new"), table.read(months)
        if known is not None:
            rows = rows.unionByName(known.join(changed, ["station_id", "day"], "left_anti"))
        table.replace(rows, F.trunc("day", "month"), months)
    return changed
