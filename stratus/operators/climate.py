"""Long-run analyses of the clean hourly series: trailing extremes, monthly anomalies, breaks and the network index.

Hours are summed up by station and day or month first. Windows over a whole
station's record only meet such summaries, so a station with very many hours
still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def trailing_extremes(series: DataFrame, days: int = 7, value: str = "temperature") -> DataFrame:
    """For every row the count, maximum and minimum of ``value`` over (t - ``days`` days, t].

    Extremes can't be subtracted like sums, so the window is put together from
    three parts: the row's own day up to the row, the whole days before it, and the
    end of the day ``days`` days earlier. Rows of that day are copied
    into the row's own day, shifted by the length of the window, where they count if they
    come strictly after the row.
    """
    us = F.unix_micros("obs_time")
    rows = series.select("station_id", "obs_time", us.alias("us"), F.floor(us / F.lit(DAY_US)).alias("day"), F.col(value).alias("v"))
    own = rows.withColumns({"now": F.col("v"), "old": F.lit(None).cast(rows.schema["v"].dataType), "own": F.lit(True)})
    old = rows.where("v is not null").withColumns({
        "us": F.col("us") + days * DAY_US, "day": F.col("day") + days, "now": F.lit(None).cast(rows.schema["v"].dataType), "old": F.col("v"), "own": F.lit(False)})
    day = Window.partitionBy("station_id", "day").orderBy("us")
    before, after = day.rangeBetween(Window.unboundedPreceding, 0), day.rangeBetween(1, Window.unboundedFollowing)
    edges = own.unionByName(old).select(
        "station_id", "day", "obs_time", "own",
        *[f(c).over(w).alias(f"{name}_{c}") for c, w in (("now", before), ("old", after)) for name, f in (("n", F.count), ("max", F.max), ("min", F.min))]).where("own")

    daily = rows.where("v is not null").groupBy("station_id", "day").agg(F.count("v").alias("n"), F.max("v").alias("max"), F.min("v").alias("min"))
    # a day's summary serves the next days, each of which has at most days - 1 of them
    whole = (daily.withColumn("day", F.explode(F.sequence(F.col("day") + 1, F.col("day") + (days - 1)))).groupBy("station_id", "day")
             .agg(F.sum("n").alias("n_whole"), F.max("max").alias("max_whole"), F.min("min").alias("min_whole"))) if days > 1 else None
    parts = ["now", "old"]
    if whole is not None:
        edges, parts = edges.join(whole, ["station_id", "day"], "left"), [*parts, "whole"]
    return edges.select("station_id", "obs_time", sum((F.coalesce(f"n_{p}", F.lit(0)) for p in parts), F.lit(0)).cast("long").alias("n_reported"),
                        F.greatest(*[F.col(f"max_{p}") for p in parts]).alias("highest"), F.least(*[F.col(f"min_{p}") for p in parts]).alias("lowest"))


def monthly_anomalies(series: DataFrame) -> DataFrame:
    """(station_id, month, anomaly): monthly mean temperature against the station's normal for the calendar month.

    The normal is the mean of that month's means over all years. Months whose normal rests on a single year are left out.
    """
    means = (series.where(F.col("temperature").isNotNull()).groupBy("station_id", F.trunc("obs_time", "month").alias("month"))
             .agg(F.avg(F.col("temperature").cast("double")).alias("mean")))
    same = Window.partitionBy("station_id", F.month("month"))
    return (means.withColumns({"years": F.count("*").over(same), "anomaly": F.col("mean") - F.avg("mean").over(same)})
            .where("years > 1").select("station_id", "month", "anomaly"))


def temperature_breaks(anomalies: DataFrame, least_months: int = 10) -> DataFrame:
    """The most likely break in each station's monthly anomalies.

    Standardised anomalies z are cut after each month k in turn. The break is where k times the squared
    mean of z before the cut, plus the same after it, is largest; of equal values (within a relative
    1e-9) the earliest counts. Running sums give all cuts of a station in one pass. Stations with fewer
    months, or without any variation, have no row.
    """
    station = Window.partitionBy("station_id")
    up_to = station.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    a = F.col("anomaly")
    rows = (anomalies.withColumns({"n": F.count("*").over(station), "mean": F.avg(a).over(station), "deviation": F.stddev_samp(a).over(station),
                                   "total": F.sum(a).over(station), "k": F.count("*").over(up_to), "head": F.sum(a).over(up_to),
                                   "next_month": F.lead("month").over(station.orderBy("month"))})
            .where((F.col("n") >= least_months) & (F.col("deviation") >= 1e-9) & F.col("next_month").isNotNull()))
    before, after = F.col("head") / F.col("k"), (F.col("total") - F.col("head")) / (F.col("n") - F.col("k"))

    def z(mean: Column) -> Column:
        return (mean - F.col("mean")) / F.col("deviation")

    cuts = rows.select("station_id", "n", "k", "next_month", (F.col("k") * z(before) ** 2 + (F.col("n") - F.col("k")) * z(after) ** 2).alias("t"), (after - before).alias("shift"))
    best = cuts.withColumn("t_max", F.max("t").over(station)).where(F.col("t") >= F.col("t_max") * (1 - 1e-9))
    return (best.groupBy("station_id").agg(F.min_by(F.struct("n", "next_month", "t", "shift"), "k").alias("b"))
            .select("station_id", F.col("b.n").alias("n_months"), F.col("b.next_month").alias("shift_month"), F.col("b.t").alias("t_max"), F.col("b.shift").alias("shift")))


def grid_cell(latitude: Column, longitude: Column, size: int = 5) -> tuple[Column, Column]:
    """South and west border, in multiples of ``size`` degrees, of the cell a point lies in.

    A point on a border belongs to the cell north or east of it, the north pole to
    the cells south of it, and longitude 180 to the cell that starts at -180.
    """
    south = F.least(F.floor(latitude / size), F.lit(90 // size - 1))
    west = F.when(longitude >= 180, F.lit(-180 // size)).otherwise(F.floor(longitude / size))
    return south.cast("int"), west.cast("int")


def network_index(anomalies: DataFrame, stations: DataFrame, size: int = 5) -> DataFrame:
    """Mean anomaly of the network in each month, by area.

    Stations of a grid cell are averaged first, and each cell weighs as the cosine of its centre's latitude,
    so that many stations in one region count no more than a few.
    """
    south, west = grid_cell(F.col("latitude"), F.col("longitude"), size)
    placed = stations.where("latitude between -90 and 90 and longitude between -180 and 180").select("station_id", south.alias("south"), west.alias("west"))
    cells = anomalies.join(placed, "station_id").groupBy("month", "south", "west").agg(F.count("*").alias("n"), F.avg("anomaly").alias("value"))
    weight = F.cos(F.radians((F.col("south") + 0.5) * size))
    return cells.groupBy("month").agg(F.sum("n").alias("n_stations"), F.count("*").alias("n_cells"), (F.sum(F.col("value") * weight) / F.sum(weight)).alias("temperature_index"))
