"""Feature columns shared by the models: calendar, station climatology, neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.spatial import within_radius
from stratus.session import cut_lineage

PRIOR_COUNT = 5  # the wider statistics weigh as much as so many values


def with_calendar(series: DataFrame) -> DataFrame:
    """Adds ``month`` (1-12), ``hour`` (0-23) and cyclic encodings of both."""
    two_pi = 6.283185307179586
    m, h = F.month("obs_time"), F.hour("obs_time")
    return (series.withColumn("month", m).withColumn("hour", h)
            .withColumn("month_sin", F.sin(F.lit(two_pi) * m / 12)).withColumn("month_cos", F.cos(F.lit(two_pi) * m / 12))
            .withColumn("hour_sin", F.sin(F.lit(two_pi) * h / 24)).withColumn("hour_cos", F.cos(F.lit(two_pi) * h / 24)))


def station_climatology(series: DataFrame, value: str, keys=("station_id", "month", "hour"),
                        min_count: int = 1) -> DataFrame:
    """Mean, sample standard deviation and count of ``value`` per station, month and hour of day."""
    v = F.col(value).cast("double")
    g = series.groupBy(*keys).agg(F.avg(v).alias(f"{value}_mean"), F.stddev_samp(v).alias(f"{value}_sd"),
                                  F.count(v).alias(f"{value}_n"))
    return g.withColumn(f"{value}_mean", F.when(F.col(f"{value}_n") >= min_count, F.col(f"{value}_mean")))


def blended_climatology(series: DataFrame, value: str) -> DataFrame:
    """:func:`station_climatology` whose means blend with the station's, and these with the whole archive's, by their counts.

    A station's month and hour without values has no mean. ``usual`` is the archive's mean.
    """
    mean, n = F.col(f"{value}_mean"), F.col(f"{value}_n")
    clim = cut_lineage(station_climatology(series, value))
    stations = clim.groupBy("station_id").agg(F.coalesce(F.sum(mean * n), F.lit(0.0)).alias("__sum"), F.sum(n).alias("__n"))
    usual = F.lit(clim.agg(F.sum(mean * n) / F.nullif(F.sum(n), F.lit(0))).first()[0]).cast("double")
    station = (F.col("__sum") + PRIOR_COUNT * usual) / (F.col("__n") + PRIOR_COUNT)
    return (clim.join(stations, "station_id").withColumn(f"{value}_mean", (mean * n + PRIOR_COUNT * station) / (n + PRIOR_COUNT))
            .withColumn("usual", usual).drop("__sum", "__n"))


def neighbour_mean(series: DataFrame, stations: DataFrame, value: str, radius_km: float = 150.0) -> DataFrame:
    """Per (station, obs_time): inverse-distance mean of ``value`` at other stations within ``radius_km``.

    Neighbour pairs come from the grid join; the series is joined on (station,
    obs_time), so each hour meets only the same hour of nearby stations.
    """
    st = stations.select("station_id", "latitude", "longitude")
    pts = st.select(F.col("station_id").alias("sid"), F.col("latitude").alias("la"), F.col("longitude").alias("lo"))
    pairs = (within_radius(pts, st, radius_km, "sid", "la", "lo")
             .where(F.col("sid") != F.col("station_id"))
             .select(F.col("sid").alias("target"), F.col("station_id").alias("donor"), "distance_km"))
    donors = series.where(F.col(value).isNotNull()).select(F.col("station_id").alias("donor"), "obs_time",
                                                           F.col(value).cast("double").alias("__v"))
    j = pairs.join(donors, "donor")
    near = F.greatest("distance_km", F.lit(1.0))  # stations at one site all count fully
    w = 1.0 / (near * near)
    return (j.groupBy(F.col("target").alias("station_id"), "obs_time")
            .agg((F.sum(F.col("__v") * w) / F.sum(w)).alias(f"{value}_nbr"), F.count(F.lit(1)).alias(f"{value}_nbr_n")))


def neighbour_hours(series: DataFrame, value: str, offsets=(-1, 1)) -> DataFrame:
    """The station's own ``value`` at the given hour offsets (equi-joins on the shifted instant)."""
    out = series.select("station_id", "obs_time")
    for k in offsets:
        name = f"{value}_{'prev' if k < 0 else 'next'}{abs(k)}"
        shifted = series.select("station_id", (F.col("obs_time") - F.expr(f"INTERVAL {k} HOURS")).alias("obs_time"),
                                F.col(value).cast("double").alias(name))
        out = out.join(shifted, ["station_id", "obs_time"], "left")
    return out
