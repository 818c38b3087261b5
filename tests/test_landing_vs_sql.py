"""Landed-line jobs against their reference SQL."""

import pytest

from stratus.plans import landing, landing_sql
from tests.compare import assert_matches_sql

NAMES = ["read_raw_json", "quarantine_corrupt_lines", "schema_drift_report", "column_report", "ingest_landed_lines",
         "write_raw_jsonl"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_landing_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    assert_matches_sql(getattr(landing, name)(spark, base), base, getattr(landing_sql, name.upper() + "_SQL"), name)
