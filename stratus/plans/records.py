"""Jobs over the landed records table (``hourly_obs``): each takes (spark, base_dir).

These expose each cleaning operator and quality check on its own, over the
whole table, so a data team can inspect any single stage of the ETL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.fields import CHECKED_FIELDS, MEASUREMENT_FIELDS, RAW_FIELDS
from stratus.functions.timeparse import parse_obs_time
from stratus.operators import quality
from stratus.operators.clean import (
    cast_columns,
    decode_code_expr,
    deduplicate,
    duplicate_key_counts,
    nullify_out_of_range,
    rename_columns,
    station_key,
    tag_from_registry,
)
from stratus.sources.tables import ARCHIVE_TABLES, read_table, read_table_or_none


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hourly_obs")


def normalize_observation_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's time text read as one UTC instant (NULL when unreadable)."""
    return _obs(spark, base_dir).select("rec_id", "time", parse_obs_time("time").alias("obs_time"))


def deduplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-landed record per (station key, time text), all columns as stored."""
    obs = _obs(spark, base_dir)
    return deduplicate(obs, [station_key("station_id"), F.col("time")], ["rec_id"]).select(*obs.columns)


def cast_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve raw fields cast to their output types; bad values become NULL."""
    obs = _obs(spark, base_dir).select("rec_id", "station_id", *RAW_FIELDS)
    return cast_columns(obs)


def nullify_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cast records with implausible checked values blanked; every row kept."""
    return cast_records(spark, base_dir).transform(nullify_out_of_range)


def decode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's condition code and its label (unknown codes as text)."""
    obs = _obs(spark, base_dir)
    return obs.select("rec_id", "coco", decode_code_expr(F.col("coco").cast("string")).alias("weatherCondition"))


def tag_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with the registry name of its station (NULL for unknown ids)."""
    obs = _obs(spark, base_dir).select("rec_id", "station_id")
    return tag_from_registry(obs, read_table(spark, base_dir, "station_meta"))


def rename_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with readable field names, values and types unchanged."""
    return rename_columns(_obs(spark, base_dir))


def invalid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records failing any range rule after the cast, with the failing fields named."""
    return quality.invalid_rows(cast_records(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(station key, time text) keys held by two or more records, with their counts."""
    obs = _obs(spark, base_dir).select(station_key("station_id").alias("station_id"), "time")
    return duplicate_key_counts(obs, ["station_id", "time"])


def range_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and out-of-range counts per checked field, after dedup and cast."""
    obs = _obs(spark, base_dir)
    kept = deduplicate(obs.select("rec_id", "station_id", *RAW_FIELDS),
                       [station_key("station_id"), F.col("time")], ["rec_id"])
    return quality.range_report(cast_columns(kept.select(*CHECKED_FIELDS)))


def has_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each archive table holds at least one row (missing path: False)."""
    return quality.has_rows_report(spark, {t: read_table_or_none(spark, base_dir, t) for t in ARCHIVE_TABLES})


def duplicate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys whose copies disagree, with the measurement fields that differ."""
    obs = _obs(spark, base_dir).select(station_key("station_id").alias("station_id"), "time", *MEASUREMENT_FIELDS)
    return quality.duplicate_conflicts(obs, ["station_id", "time"])


def same_instant_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station instants landed under more than one time spelling."""
    return quality.same_instant_duplicates(_obs(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records landed more than 48 hours after their observation time."""
    return quality.late_arrivals(_obs(spark, base_dir))


def batch_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and station: records, distinct times, instants covered, landings."""
    return quality.batch_manifest(_obs(spark, base_dir))


def station_id_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed station ids that are not registry ids, and what they resolve to."""
    return quality.station_id_mismatches(_obs(spark, base_dir), read_table(spark, base_dir, "station_meta"))


def landing_latency_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 95th-percentile landing delay per station and month of observation."""
    return quality.landing_latency(_obs(spark, base_dir))
