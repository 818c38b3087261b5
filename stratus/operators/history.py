"""Versions of each station hour: what the archive said about it, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.fields import OUTPUT_NAMES, RAW_FIELDS
from stratus.functions.timeparse import parse_obs_time
from stratus.operators.clean import clean_measurements, rename_columns, station_key

VALUES = [OUTPUT_NAMES[f] for f in RAW_FIELDS[1:]]


def observation_versions(obs: DataFrame) -> DataFrame:
    """One row for each run of landings of a station hour that agree in all cleaned values.

    Landings are taken in order of ``ingested_at``, then ``rec_id``. A version is
    valid from its first landing until the next version's; a value that returns
    after another one is a new version. For the state of the archive at a moment, take the rows with
    ``valid_from <= moment`` whose ``valid_to`` is null or later.
    """
    landed = (obs.withColumns({"station_id": station_key("station_id"), "obs_time": parse_obs_time("time")}).where(F.col("obs_time").isNotNull())
              .select("station_id", "obs_time", "ingested_at", "rec_id", *RAW_FIELDS[1:]).transform(clean_measurements).transform(rename_columns))
    hour = Window.partitionBy("station_id", "obs_time")
    order = hour.orderBy("ingested_at", "rec_id")
    value = F.struct(*VALUES)
    firsts = (landed.withColumns({"place": F.row_number().over(order), "n": F.count("*").over(hour), "before": F.lag(value).over(order)})
              .where((F.col("place") == 1) | ~value.eqNullSafe(F.col("before"))))
    # what is left are the first landings of the versions, in the same partitions and order
    return firsts.select("station_id", "obs_time", F.row_number().over(order).cast("long").alias("version"), F.col("ingested_at").alias("valid_from"),
                         F.lead("ingested_at").over(order).alias("valid_to"), "rec_id",
                         (F.coalesce(F.lead("place").over(order), F.col("n") + 1) - F.col("place")).cast("long").alias("n_landings"), *VALUES)
