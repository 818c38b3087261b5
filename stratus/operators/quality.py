"""Data-quality findings as DataFrames: guards, invalid rows, duplicates, reports.

Every report is one aggregation (partial aggregation before the shuffle) so it
shares a single scan, instead of one action per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.fields import MEASUREMENT_FIELDS, RANGE_RULES
from stratus.functions.timeparse import parse_obs_time
from stratus.operators.clean import failed_rules, in_range, station_key


def has_rows(df: DataFrame | None) -> DataFrame:
    """One-row frame ``has_rows``: False for a missing (None) or empty input.

    Planned as ``limit(1)`` then a count, so it stops after the first row.
    """
    if df is None:
        raise ValueError("use has_rows_report for inputs that may be missing")
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))


def has_rows_report(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per named input: ``table_name`` (lower case) and ``has_rows``."""
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.range(1).select(F.lit(name.lower()).alias("table_name"),
                                               F.lit(False).alias("has_rows")))
        else:
            parts.append(has_rows(df).select(F.lit(name.lower()).alias("table_name"), "has_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_rows(cast_df: DataFrame, id_cols: Sequence[str] = ("rec_id",),
                 rules: Mapping[str, tuple] = RANGE_RULES) -> DataFrame:
    """Rows of a cast frame failing any range rule, with the NULL and out-of-range field lists."""
    nulls, bad = failed_rules(rules, cast_df.columns)
    return (cast_df.select(*id_cols, nulls.alias("null_columns"), bad.alias("out_of_range_columns"))
            .where((F.size("null_columns") > 0) | (F.size("out_of_range_columns") > 0)))


def range_report(cast_df: DataFrame, rules: Mapping[str, tuple] = RANGE_RULES) -> DataFrame:
    """Per checked column: NULL count, out-of-range count (NaN and infinity included), their sum.

    One aggregate over the frame, then the counts are unpivoted into rows.
    """
    present = [n for n in rules if n in cast_df.columns]
    aggs = []
    for n in present:
        c = F.col(n)
        aggs.append(F.count_if(c.isNull()).alias(f"{n}__null"))
        aggs.append(F.count_if(c.isNotNull() & ~in_range(c, *rules[n])).alias(f"{n}__bad"))
    wide = cast_df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__null").alias("n_null"),
                 F.col(f"{n}__bad").alias("n_out_of_range"))
        for n in present
    ])
    return (wide.select(F.inline(rows))
            .withColumn("n_invalid", F.col("n_null") + F.col("n_out_of_range")))


def duplicate_conflicts(keyed: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASUREMENT_FIELDS) -> DataFrame:
    """Keys held by several rows whose measurement tuples disagree, naming the differing fields.

    Two aggregations: first by (key, tuple), collapsing identical copies on
    the map side (NaN equals NaN, NULL equals NULL as grouping keys); then by
    key over the distinct versions. A field differs when its versions hold
    more than one value, a NULL against a value counting as a difference.
    """
    versions = keyed.groupBy(*keys, *measures).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [F.sum("__n").alias("n"), F.count(F.lit(1)).alias("n_versions")]
    for m in measures:
        c = F.col(m)
        aggs += [F.min(c).alias(f"{m}__lo"), F.max(c).alias(f"{m}__hi"),
                 F.count(c).alias(f"{m}__nn")]
    per_key = versions.groupBy(*keys).agg(*aggs).where((F.col("n") > 1) & (F.col("n_versions") > 1))
    differs = [
        F.when((F.col(f"{m}__lo") != F.col(f"{m}__hi"))
               | ((F.col(f"{m}__nn") > 0) & (F.col(f"{m}__nn") < F.col("n_versions"))), F.lit(m))
        for m in measures
    ]
    return per_key.select(*keys, "n", "n_versions", F.array_compact(F.array(*differs)).alias("differing_columns"))


def same_instant_duplicates(obs: DataFrame) -> DataFrame:
    """(station, instant) pairs landed under two or more time spellings."""
    keyed = (obs.select(station_key("station_id").alias("station_id"), "time",
                        parse_obs_time("time").alias("obs_time"))
             .where(F.col("obs_time").isNotNull()))
    return (keyed.groupBy("station_id", "obs_time")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("time")).alias("spellings"))
            .where(F.size("spellings") >= 2))


def late_arrivals(obs: DataFrame, max_delay_hours: float = 48.0) -> DataFrame:
    """Records landed more than ``max_delay_hours`` after the hour they describe."""
    t = parse_obs_time("time")
    delay = (F.unix_micros("ingested_at") - F.unix_micros(t)) / F.lit(3_600_000_000.0)
    return (obs.select("rec_id", station_key("station_id").alias("station_id"), t.alias("obs_time"),
                       "ingested_at", delay.alias("delay_hours"))
            .where(F.col("obs_time").isNotNull() & (F.col("delay_hours") > max_delay_hours)))


def batch_manifest(obs: DataFrame) -> DataFrame:
    """Per landed batch and station: size, distinct times, covered instants and landing times."""
    t = parse_obs_time("time")
    return (obs.select("batch", station_key("station_id").alias("station_id"), "time",
                       t.alias("obs_time"), "ingested_at")
            .groupBy("batch", "station_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("time").alias("n_distinct_times"),
                 F.min("obs_time").alias("first_obs"), F.max("obs_time").alias("last_obs"),
                 F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"),
                 F.count_distinct(F.date_trunc("minute", "ingested_at")).alias("n_landings")))


def station_id_mismatches(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Station id spellings that are not registry ids, and the id they resolve to after trim/upper.

    Records are aggregated to one row per spelling before any join, so the
    joins see only distinct spellings.
    """
    spellings = obs.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    reg = stations.select(F.col("station_id").alias("reg_id"))
    unknown = spellings.join(reg, spellings["station_id"] == reg["reg_id"], "left_anti")
    return (unknown.join(reg, station_key(unknown["station_id"]) == reg["reg_id"], "left")
            .select("station_id", "n_rows", F.col("reg_id").alias("resolved_station_id")))


def landing_latency(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station key and UTC month of observation: delay from observation to landing, in hours.

    ``n`` records with a readable time, ``p50_hours`` and ``p95_hours``
    approximate percentiles (rank error about 1/accuracy), ``max_hours`` the
    largest delay. Sizes the look-back of time-bounded incremental loads.
    """
    t = parse_obs_time("time")
    delay = (F.unix_micros("ingested_at") - F.unix_micros(t)) / F.lit(3_600_000_000.0)
    rows = (obs.select(station_key("station_id").alias("station_id"), F.trunc(t, "month").alias("month"),
                       delay.alias("delay_hours"))
            .where(F.col("month").isNotNull()))
    q = F.percentile_approx("delay_hours", [0.5, 0.95], accuracy)
    return (rows.groupBy("station_id", "month")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"), F.max("delay_hours").alias("max_hours"))
            .select("station_id", "month", "n", F.col("__q")[0].alias("p50_hours"), F.col("__q")[1].alias("p95_hours"),
                    "max_hours"))
