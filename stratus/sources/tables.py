"""Reading the archive's tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

# The tables a weather archive holds.
ARCHIVE_TABLES: tuple[str, ...] = ("station_meta", "fetch_requests", "hourly_obs", "landed_lines", "weather_docs")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def require_utc(spark: SparkSession) -> None:
    """Days, months and hours in every job are UTC: pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; filters and projections reach the Parquet reader.

    The session time zone is pinned to UTC first (see :func:`require_utc`).
    """
    require_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_table_or_none(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table, or None when its path does not exist."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
