"""Temperatures forecast a day ahead, each from nothing that was observed less than a day before it.

A forecast is put together in three steps. A linear model of season, solar
time, latitude and elevation gives what is normal at a place, also where
nothing was ever observed. The station's own departures from that, for all
hours, for the month and for the month and hour of day, blend by their counts. A second
linear model then weighs these habits against the departures of the last days.
Both models and the habits are learned on the observations before ``since`` only.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.models.features import PRIOR_COUNT
from stratus.operators.climate import DAY_US
from stratus.session import cut_lineage

SINCE = dt.datetime(2020, 1, 1)
LOWEST, HIGHEST = -50.0, 60.0
EARLIER_DAYS = 3  # whole days before the latest usable one that also count


def _linear(rows: DataFrame, features: dict[str, Column], label: Column, unfitted: float) -> Column:
    """The fitted linear combination of ``features`` as a column; ``unfitted`` if there are no rows."""
    known = rows.select(label.alias("label"), *[c.alias(n) for n, c in features.items()])
    if known.isEmpty():
        return F.lit(unfitted)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(known)
    model = LinearRegression(solver="normal", regParam=1e-3).fit(vectors)
    return sum((F.lit(float(k)) * c for k, c in zip(model.coefficients, features.values())), F.lit(float(model.intercept)))


def _place_features(stations: DataFrame) -> dict[str, Column]:
    """Season and solar time as they act at a latitude; a station without a place counts as an average one."""
    usual = stations.agg(F.avg("latitude").alias("latitude"), F.avg("elevation").alias("elevation")).first()
    north = F.coalesce("latitude", F.lit(usual.latitude or 0.0)) / 90
    season = 2 * math.pi * F.dayofyear("obs_time") / 365.25
    solar = 2 * math.pi * (F.hour("obs_time") + F.coalesce("longitude", F.lit(0.0)) / 15) / 24
    return {"north": north, "polar": north * north, "high": F.coalesce("elevation", F.lit(usual.elevation or 0.0)) / 1000,
            "season_cos": F.cos(season), "season_sin": F.sin(season), "north_cos": north * F.cos(season), "north_sin": north * F.sin(season),
            "solar_cos": F.cos(solar), "solar_sin": F.sin(solar)}


def _with_habits(rows: DataFrame, since: Column) -> DataFrame:
    """Adds ``habit``, the station's usual ``departure`` at this month and hour, and ``climatology``, its mean of the month.

    A row's own value is taken out of its ``habit``, or the second model would trust habits too much.
    """
    past = (rows.where(F.col("obs_time") < since).groupBy("station_id", "month", "hour")
            .agg(F.sum("departure").alias("sum_hour"), F.count("*").alias("n_hour"), F.sum("t").alias("t_hour")))
    months = past.groupBy("station_id", "month").agg(F.sum("sum_hour").alias("sum_month"), F.sum("n_hour").alias("n_month"), F.sum("t_hour").alias("t_month"))
    stations = months.groupBy("station_id").agg(F.sum("sum_month").alias("sum_all"), F.sum("n_month").alias("n_all"))
    out = (rows.join(past.drop("t_hour"), ["station_id", "month", "hour"], "left")
           .join(months, ["station_id", "month"], "left").join(stations, "station_id", "left"))
    own = (F.col("obs_time") < since).cast("int")
    habit = F.lit(0.0)
    for level in ("all", "month", "hour"):
        total, n = (F.coalesce(f"{k}_{level}", F.lit(0)) for k in ("sum", "n"))
        habit = (total - own * F.col("departure") + PRIOR_COUNT * habit) / (n - own + PRIOR_COUNT)
    return (out.withColumns({"habit": habit, "climatology": F.col("t_month") / F.col("n_month")})
            .drop(*[f"{k}_{level}" for k in ("sum", "n") for level in ("all", "month", "hour")], "t_month"))


def _with_last_days(rows: DataFrame) -> DataFrame:
    """Adds mean departures from habit: at the same time a day ago, earlier on that day, and on the whole days before.

    Every row asks at its time less one day. It meets the observations of that day in a window
    that ends there, and sums of earlier days, so no window holds more than a station's day.
    """
    us = F.unix_micros("obs_time")
    odd = F.col("departure") - F.col("habit")
    seen = rows.select("station_id", us.alias("us"), odd.alias("odd"))
    both = rows.withColumn("us", us - DAY_US).unionByName(seen, allowMissingColumns=True).withColumn("day", F.floor(F.col("us") / F.lit(DAY_US)))
    day = Window.partitionBy("station_id", "day").orderBy("us")
    parts = {"same": day.rangeBetween(0, 0), "so_far": day.rangeBetween(Window.unboundedPreceding, 0)}
    asked = both.withColumns({f"{k}_{name}": F.coalesce(f("odd").over(w), F.lit(0)) for name, w in parts.items() for k, f in (("sum", F.sum), ("n", F.count))})
    days = (seen.groupBy("station_id", F.floor(F.col("us") / F.lit(DAY_US)).alias("day")).agg(F.sum("odd").alias("sum"), F.count("*").alias("n"))
            .withColumn("day", F.explode(F.sequence(F.col("day") + 1, F.col("day") + EARLIER_DAYS)))
            .groupBy("station_id", "day").agg(F.sum("sum").alias("sum_before"), F.sum("n").alias("n_before")))
    out = asked.where("obs_time is not null").join(days, ["station_id", "day"], "left")
    means = {name: F.coalesce(F.col(f"sum_{name}") / (F.col(f"n_{name}") + 1), F.lit(0.0)) for name in (*parts, "before")}
    return out.select(*rows.columns, *[c.alias(name) for name, c in means.items()])


def forecast_next_day(series: DataFrame, stations: DataFrame, since: dt.datetime = SINCE) -> DataFrame:
    """Forecasts beside the observed temperatures from ``since`` on.

    A forecast for time t rests on the registry, on observations before ``since`` and on
    those up to t - 24 hours. ``climatology`` is the station's mean of the
    calendar month before ``since``, null where it has none. Where there is nothing at all to
    learn from, forecasts are 15 degrees.
    """
    start = F.lit(since)
    places = stations.select("station_id", "latitude", "longitude", "elevation")
    rows = (series.where(F.col("temperature").isNotNull()).join(places, "station_id", "left")
            .select("station_id", "obs_time", "temperature", F.col("temperature").cast("double").alias("t"), F.month("obs_time").alias("month"),
                    F.hour("obs_time").alias("hour"), "latitude", "longitude", "elevation"))
    rows = cut_lineage(rows)
    normal = _linear(rows.where(F.col("obs_time") < start), _place_features(stations), F.col("t"), 15.0)
    rows = rows.withColumn("normal", normal).withColumn("departure", F.col("t") - F.col("normal")).drop("latitude", "longitude", "elevation")
    rows = cut_lineage(_with_last_days(_with_habits(rows, start)))
    features = {c: F.col(c) for c in ("habit", "same", "so_far", "before")}
    departure = _linear(rows.where(F.col("obs_time") < start), features, F.col("departure"), 0.0)
    forecast = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col("normal") + departure))
    return rows.where(F.col("obs_time") >= start).select("station_id", "obs_time", "temperature", "climatology", forecast.alias("forecast"))
