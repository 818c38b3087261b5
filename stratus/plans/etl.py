"""The hourly ETL: landed records to clean, labelled documents.

``weather_etl`` is the whole cleaning chain as one lazy plan:

    key -> dedup (one shuffle) -> cast -> range check -> decode -> rename -> registry label

and ``run_weather_etl`` checks the input once, materialises the result once and
appends it to the document sink from the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.fields import OUTPUT_NAMES, RAW_FIELDS
from stratus.functions.timeparse import parse_obs_time
from stratus.operators.clean import (
    clean_measurements,
    deduplicate,
    rename_columns,
    station_key,
    tag_from_registry,
)
from stratus.sources.sink import append_documents, as_documents
from stratus.sources.tables import read_table
from stratus.session import work_dir

# Output columns of a cleaned document row keyed by station.
ETL_COLUMNS: tuple[str, ...] = ("station_id",) + tuple(OUTPUT_NAMES[f] for f in RAW_FIELDS) + ("climateStation",)
# Cleaned measurement columns of the hourly series.
SERIES_VALUE_COLUMNS: tuple[str, ...] = tuple(OUTPUT_NAMES[f] for f in RAW_FIELDS[1:])


def keyed_records(obs: DataFrame) -> DataFrame:
    """Raw records with ``station_id`` replaced by the registry key (trimmed, upper case)."""
    return obs.withColumn("station_id", station_key("station_id"))


def weather_etl(obs: DataFrame, stations: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean, labelled documents: one row per (station key, time text), first landed wins.

    ``carry`` names record columns (such as ``batch``) to keep from the
    surviving record, after the document columns.
    """
    recs = keyed_records(obs).select("station_id", "rec_id", *carry, *[f for f in RAW_FIELDS if f in obs.columns])
    kept = deduplicate(recs, ["station_id", "time"], ["rec_id"]).drop("rec_id")
    cleaned = kept.transform(clean_measurements).transform(rename_columns)
    return tag_from_registry(cleaned, stations, keyed=True).select(*ETL_COLUMNS, *carry)


def clean_hourly_series(obs: DataFrame) -> DataFrame:
    """One clean row per station and UTC instant: the base series of every analysis.

    Different spellings of one instant collapse; the survivor is the smallest
    ``rec_id``. Records whose time cannot be read are left out.
    """
    recs = (keyed_records(obs)
            .withColumn("obs_time", parse_obs_time("time"))
            .where(F.col("obs_time").isNotNull())
            .select("station_id", "obs_time", "rec_id", *RAW_FIELDS[1:]))
    kept = deduplicate(recs, ["station_id", "obs_time"], ["rec_id"])
    return kept.transform(clean_measurements).transform(rename_columns)


def run_weather_etl(obs: DataFrame, stations: DataFrame, result_path: str, sink_path: str | None,
                    sink_format: str = "parquet", **sink_options) -> DataFrame:
    """Run the ETL end to end and return the written result.

    One emptiness probe on the input; when empty, nothing is written and an
    empty frame with the output schema comes back. Otherwise the result is
    computed once into ``result_path`` and its documents are appended to the
    sink from that copy (a plain append: a rerun appends again).
    """
    out = weather_etl(obs, stations)
    if obs.isEmpty():
        return out.limit(0)
    out.write.mode("overwrite").parquet(result_path)
    written = out.sparkSession.read.parquet(result_path)
    if sink_path is not None or sink_format not in ("parquet", "json"):
        append_documents(as_documents(written), sink_path, sink_format, check_empty=False, **sink_options)
    return written


def weather_etl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ETL over the archive tables in ``base_dir``, appending to a fresh sink folder."""
    root = work_dir(spark, "weather_etl")
    return run_weather_etl(read_table(spark, base_dir, "hourly_obs"), read_table(spark, base_dir, "station_meta"),
                           f"{root}/result", f"{root}/sink")


def clean_hourly_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_hourly_series(read_table(spark, base_dir, "hourly_obs"))
