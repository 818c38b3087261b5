"""Neighbouring rows and runs along each station's time axis, without one task per station.

A station's rows are split into UTC-day buckets. Inside a bucket an ordinary
window gives each row its neighbour; the first (or last) row of a bucket gets
its neighbour from a small table of per-bucket summaries, ordered per station.
That summary table holds at most one row per station and day, so no window
ever holds more than a day of one station's rows or one row per day of its
record, however many rows the station has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def _bucket(order_col: str) -> Column:
    return F.floor(F.unix_micros(order_col) / F.lit(DAY_US)).cast("long")


def with_day_bucket(df: DataFrame, order_col: str = "obs_time", name: str = "__b") -> DataFrame:
    """Adds the UTC-day bucket column the helpers below partition by.

    Adding it once before several steps lets them share one partitioning
    instead of shuffling the rows again for each step.
    """
    return df.withColumn(name, _bucket(order_col))


def with_neighbour(df: DataFrame, cols: Sequence[str], order_col: str = "obs_time", key: str = "station_id",
                   direction: str = "prev", name: str | None = None) -> DataFrame:
    """Adds a struct column holding ``order_col`` and ``cols`` of the previous (or next) row of the same key.

    The struct is NULL for the first (last) row of a key. Rows are ordered by
    ``order_col``, which must be unique per key. A ``__b`` column from
    :func:`with_day_bucket` is used and kept when present.
    """
    name = name or f"__{direction}"
    fields = [order_col, *cols]
    keep_bucket = "__b" in df.columns
    b = (df if keep_bucket else with_day_bucket(df, order_col)).withColumn("__row", F.struct(*fields))
    w_in = Window.partitionBy(key, "__b").orderBy(order_col)
    step = F.lag if direction == "prev" else F.lead
    b = b.withColumn("__local", step("__row").over(w_in))
    pick = F.max_by if direction == "prev" else F.min_by
    edge = b.groupBy(key, "__b").agg(pick("__row", order_col).alias("__edge"))
    w_days = Window.partitionBy(key).orderBy("__b")
    carried = edge.withColumn("__carry", step("__edge").over(w_days)).select(key, "__b", "__carry")
    out = b.join(carried, [key, "__b"], "left")
    out = out.withColumn(name, F.coalesce(F.col("__local"), F.col("__carry"))).drop("__row", "__local", "__carry")
    return out if keep_bucket else out.drop("__b")


def with_run_id(df: DataFrame, starts: Column, order_col: str = "obs_time", key: str = "station_id") -> DataFrame:
    """Adds ``run_id``: the running count of rows where ``starts`` holds, per key in ``order_col`` order.

    Computed as the count inside the row's day bucket plus the counts of all
    earlier buckets of the key (a running sum over per-bucket totals).
    """
    keep_bucket = "__b" in df.columns
    b = (df if keep_bucket else with_day_bucket(df, order_col)).withColumn("__s", F.when(starts, 1).otherwise(0))
    w_in = Window.partitionBy(key, "__b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("__local", F.sum("__s").over(w_in))
    totals = b.groupBy(key, "__b").agg(F.sum("__s").alias("__t"))
    w_days = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__t").over(w_days), F.lit(0))).select(key, "__b", "__off")
    out = b.join(offsets, [key, "__b"], "left")
    out = out.withColumn("run_id", F.col("__off") + F.col("__local")).drop("__s", "__local", "__off")
    return out if keep_bucket else out.drop("__b")
