"""Jobs over landed JSON Lines and raw batch files: each takes (spark, base_dir).

``landed_lines`` holds the landing as one row per physical line (path, line,
landed_at). The same functions apply to files on storage through
:func:`stratus.sources.landing.read_landing_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stratus.functions.fields import RAW_FIELDS
from stratus.operators.clean import clean_measurements, deduplicate, rename_columns, tag_from_registry
from stratus.operators.landing_checks import column_report as _column_report
from stratus.operators.landing_checks import schema_drift
from stratus.plans.etl import ETL_COLUMNS, run_weather_etl
from stratus.session import cut_lineage, work_dir
from stratus.sources import landing
from stratus.sources.sink import append_documents, as_documents
from stratus.sources.tables import read_table

RAW_BATCH_FIELDS = ["rec_id", "station_id", *RAW_FIELDS]
RAW_BATCH_SCHEMA = T.StructType(
    [T.StructField("rec_id", T.LongType()), T.StructField("station_id", T.StringType()),
     T.StructField("time", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in RAW_FIELDS[1:]]
    + [T.StructField("batch", T.StringType())]
)


def _lines(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "landed_lines")


def read_raw_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed lines read as raw records (fields as text), damaged lines kept as corrupt records."""
    return landing.read_raw_json(_lines(spark, base_dir), keep=["path"]).select(
        "path", *RAW_FIELDS, "corrupt_record")


def quarantine(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the damaged lines (path, line, landed_at) to ``quarantine_path`` and return them as written."""
    bad = landing.damaged_lines(lines).select("path", "line", "landed_at")
    bad.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(quarantine_path)


def load_and_quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Write readable records to ``folder``/records and damaged lines to ``folder``/damaged; returns the latter."""
    landing.records_of_lines(lines, keep=["path", "landed_at"]).write.mode("overwrite").parquet(f"{folder}/records")
    return quarantine(lines, f"{folder}/damaged")


def quarantine_corrupt_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Damaged landed lines, written to a quarantine folder and read back; the records of all other lines are loaded."""
    return load_and_quarantine(_lines(spark, base_dir), work_dir(spark, "quarantine"))


def schema_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: missing expected fields and unexpected fields."""
    return schema_drift(_lines(spark, base_dir))


def column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence and fill of each expected raw field across all landed records."""
    return _column_report(_lines(spark, base_dir))


def landed_documents(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean documents from landed lines: one per (station from path, time text), first arrival wins.

    First arrival = earliest ``landed_at``, then smallest path, then smallest
    line text, then position in the line.
    """
    recs = (landing.records_of_lines(lines, keep=["path", "line", "landed_at"], with_position=True)
            .withColumn("station_id", landing.station_from_path("path")))
    kept = deduplicate(recs, ["station_id", "time"], ["landed_at", "path", "line", "element"])
    cleaned = kept.select("station_id", *RAW_FIELDS).transform(clean_measurements).transform(rename_columns)
    return tag_from_registry(cleaned, stations, keyed=True).select(*ETL_COLUMNS)


def run_ingest(lines: DataFrame, stations: DataFrame, quarantine_path: str, result_path: str,
               sink_path: str | None, sink_format: str = "parquet", **sink_options) -> DataFrame:
    """Quarantine damaged lines, build documents from the readable ones, append them to the sink.

    Nothing is appended when no record parses.
    """
    quarantine(lines, quarantine_path)
    docs = landed_documents(lines, stations)
    docs.write.mode("overwrite").parquet(result_path)
    written = lines.sparkSession.read.parquet(result_path)
    append_documents(as_documents(written), sink_path, sink_format, **sink_options)
    return written


def ingest_array_files(spark: SparkSession, paths: list[str], stations: DataFrame, folder: str, sink_path: str | None = None) -> DataFrame:
    """Clean documents from files that each hold one JSON array over many lines, appended to the sink.

    Files that can't be read are set aside in ``folder``/damaged. Absent paths and empty files are no data; without any record nothing is written.
    """
    found = cut_lineage(landing.read_array_files(spark, paths))  # so that files are parsed once
    damaged = found.where("corrupt_record is not null").select("corrupt_record")
    if not damaged.isEmpty():
        damaged.write.mode("append").parquet(f"{folder}/damaged")
    return run_weather_etl(found.where("corrupt_record is null").drop("corrupt_record"), stations, f"{folder}/result", sink_path or f"{folder}/sink")


def ingest_landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing turned into clean documents, appended to a fresh sink folder."""
    root = work_dir(spark, "ingest")
    return run_ingest(_lines(spark, base_dir), read_table(spark, base_dir, "station_meta"),
                      f"{root}/quarantine", f"{root}/result", f"{root}/sink")


def write_raw_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every archive record as JSON Lines under its batch folder, and read the landing back."""
    root = f"{work_dir(spark, 'raw')}/landing"
    landing.write_raw_batches(read_table(spark, base_dir, "hourly_obs"), root, ["batch"], RAW_BATCH_FIELDS,
                              spread_by=["rec_id"])
    back = landing.read_raw_batches(spark, root, RAW_BATCH_SCHEMA)
    return back.select("batch", *RAW_BATCH_FIELDS)
