"""Record-level jobs against their reference SQL on the sample tables and the odd tables."""

import pytest

from stratus.plans import etl, etl_sql, records, records_sql
from tests.compare import assert_matches_sql

CASES = [
    (records.normalize_observation_time, records_sql.NORMALIZE_OBSERVATION_TIME_SQL),
    (records.deduplicate_records, records_sql.DEDUPLICATED_RECORDS_SQL),
    (records.cast_records, records_sql.CAST_RECORDS_SQL),
    (records.nullify_records, records_sql.NULLIFIED_RECORDS_SQL),
    (records.decode_records, records_sql.DECODED_CONDITIONS_SQL),
    (records.tag_records, records_sql.TAGGED_RECORDS_SQL),
    (records.rename_records, records_sql.RENAMED_RECORDS_SQL),
    (records.invalid_records, records_sql.INVALID_RECORDS_SQL),
    (records.duplicate_keys, records_sql.DUPLICATE_KEYS_SQL),
    (records.range_report, records_sql.RANGE_REPORT_SQL),
    (records.has_rows, records_sql.HAS_ROWS_SQL),
    (records.duplicate_conflicts, records_sql.DUPLICATE_CONFLICTS_SQL),
    (records.same_instant_duplicates, records_sql.SAME_INSTANT_DUPLICATES_SQL),
    (records.late_arrivals, records_sql.LATE_ARRIVALS_SQL),
    (records.batch_manifest, records_sql.BATCH_MANIFEST_SQL),
    (records.station_id_mismatches, records_sql.STATION_ID_MISMATCHES_SQL),
    (etl.clean_hourly_series_job, etl_sql.CLEAN_HOURLY_SERIES_SQL),
    (lambda s, d: etl.weather_etl(*[s.read.parquet(f"{d}/{t}.parquet") for t in ("hourly_obs", "station_meta")]),
     etl_sql.WEATHER_ETL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[1][:0] + (getattr(c[0], "__name__", "etl")) for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql, getattr(job, "__name__", "job"))
