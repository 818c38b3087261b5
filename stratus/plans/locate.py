"""Jobs over fetch requests and the station registry: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.fields import MEASUREMENT_FIELDS
from stratus.functions.geo import usable_point
from stratus.operators import registry
from stratus.operators import requests as rq
from stratus.operators.spatial import nearest_k, within_radius
from stratus.plans.etl import clean_hourly_series
from stratus.sources.tables import read_table

HOUR_US = 3_600_000_000


def _t(spark, base_dir, name) -> DataFrame:
    return read_table(spark, base_dir, name)


def trailing_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's trailing window and batch label."""
    return rq.trailing_window(_t(spark, base_dir, "fetch_requests")).select(
        "request_id", "window_start", "window_end", "batch")


def resolve_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's nearest registry station and its distance (NULL for unusable points)."""
    req = _t(spark, base_dir, "fetch_requests")
    usable = req.where(usable_point("lat", "lon")).select("request_id", "lat", "lon")
    near = nearest_k(usable, _t(spark, base_dir, "station_meta"), 1, "request_id", "lat", "lon")
    return req.select("request_id").join(near.select("request_id", "station_id", "distance_km"), "request_id", "left")


def nearest_stations_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest stations of each usable requested point."""
    usable = _t(spark, base_dir, "fetch_requests").where(usable_point("lat", "lon")).select("request_id", "lat", "lon")
    return nearest_k(usable, _t(spark, base_dir, "station_meta"), 3, "request_id", "lat", "lon")


def stations_within_radius(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station within 50 km of each usable requested point."""
    usable = _t(spark, base_dir, "fetch_requests").where(usable_point("lat", "lon")).select("request_id", "lat", "lon")
    return within_radius(usable, _t(spark, base_dir, "station_meta"), 50.0, "request_id", "lat", "lon")


def extract_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw archive records inside each request's window at its nearest station (no dedup)."""
    win = rq.served_windows(_t(spark, base_dir, "fetch_requests"), _t(spark, base_dir, "station_meta"))
    recs = rq.records_in_windows(win, _t(spark, base_dir, "hourly_obs"))
    return recs.select("request_id", "rec_id", "station_id", "time", *MEASUREMENT_FIELDS)


def request_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each usable request's whole window hours the nearest station's clean series holds.

    Window hours are matched to the series by (station, hour) after spreading
    each window over its UTC day buckets, as record extraction does.
    """
    win = rq.served_windows(_t(spark, base_dir, "fetch_requests"), _t(spark, base_dir, "station_meta"))
    h0 = F.ceil(F.unix_micros("window_start") / F.lit(HOUR_US))
    h1 = F.floor(F.unix_micros("window_end") / F.lit(HOUR_US))
    win = win.withColumn("expected_hours", F.greatest(h1 - h0 + 1, F.lit(0)).cast("long"))
    series = clean_hourly_series(_t(spark, base_dir, "hourly_obs"))
    on_hour = (series.where(F.unix_micros("obs_time") % F.lit(HOUR_US) == 0)
               .select(F.col("station_id").alias("__st"), F.col("obs_time").alias("__t"),
                       F.floor(F.unix_micros("obs_time") / F.lit(rq.DAY_US)).alias("__day")))
    days = win.select("request_id", "station_id", "window_start", "window_end",
                      F.explode(F.sequence(F.floor(F.unix_micros("window_start") / F.lit(rq.DAY_US)),
                                           F.floor(F.unix_micros("window_end") / F.lit(rq.DAY_US)))).alias("__day"))
    hits = (days.join(on_hour, (days["station_id"] == on_hour["__st"]) & (days["__day"] == on_hour["__day"]))
            .where(F.col("__t").between(F.col("window_start"), F.col("window_end")))
            .groupBy("request_id").agg(F.count(F.lit(1)).alias("observed_hours")))
    out = win.join(hits, "request_id", "left").fillna(0, ["observed_hours"])
    return out.select("request_id", "station_id", "distance_km", "expected_hours",
                      F.col("observed_hours").cast("long").alias("observed_hours"),
                      (F.col("observed_hours") / F.col("expected_hours")).alias("coverage"))


def idw_temperature_at_request(spark: SparkSession, base_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Inverse-distance-weighted temperature at each usable request's point and hour."""
    req = (_t(spark, base_dir, "fetch_requests").where(usable_point("lat", "lon"))
           .select("request_id", "lat", "lon", F.date_trunc("hour", "as_of").alias("hour")))
    near = within_radius(req, _t(spark, base_dir, "station_meta"), radius_km, "request_id", "lat", "lon")
    series = clean_hourly_series(_t(spark, base_dir, "hourly_obs")).where(F.col("temperature").isNotNull())
    donors = (near.join(req.select("request_id", "hour"), "request_id")
              .join(series.select("station_id", F.col("obs_time").alias("hour"),
                                  F.col("temperature").cast("double").alias("t")), ["station_id", "hour"]))
    d, t = F.col("distance_km"), F.col("t")
    at_site = d <= 0.001
    g = donors.groupBy("request_id", "hour").agg(
        F.count(F.lit(1)).alias("n_donors"),
        F.avg(F.when(at_site, t)).alias("__site"),
        (F.sum(F.when(~at_site, t / (d * d))) / F.sum(F.when(~at_site, 1 / (d * d)))).alias("__idw"),
    )
    return g.select("request_id", F.col("hour").alias("obs_time"), "n_donors",
                    F.coalesce(F.col("__site"), F.col("__idw")).alias("temperature_est"))


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that cannot be served, with the reasons."""
    req = _t(spark, base_dir, "fetch_requests")
    return req.select("request_id", rq.request_problems(req).alias("problems")).where(F.size("problems") > 0)


def station_registry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry entries that would mislabel or misplace observations."""
    return registry.registry_problems(_t(spark, base_dir, "station_meta"))


def colocated_station_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations reporting from practically the same site under different ids."""
    return registry.colocated_groups(_t(spark, base_dir, "station_meta"))


def plan_fetch_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches to fetch from each station so that every usable request is served and no hour is fetched twice."""
    return rq.merged_windows(rq.served_windows(_t(spark, base_dir, "fetch_requests"), _t(spark, base_dir, "station_meta")))
