"""Jobs whose input lacks parts: months without observations, landed lines that are damaged."""

import pytest

from stratus.models.weather_models import PRECIPITATION, TEMPERATURES, fill_missing_months
from stratus.plans.landing import load_and_quarantine


def test_missing_months_follow_the_seasonal_shape(spark):
    warm = [float(m) for m in range(12)]
    wet = [10.0 * (m % 3 + 1) for m in range(12)]
    half = [x + 4 if m < 6 else None for m, x in enumerate(warm)]
    rows = [("FULL", *warm, *wet), ("HALF", *half, *[2 * x if m < 6 else None for m, x in enumerate(wet)]), ("NONE", *[None] * 24)]
    columns = ", ".join(f"{c} double" for c in TEMPERATURES + PRECIPITATION)
    found = {r.station_id: r for r in fill_missing_months(spark.createDataFrame(rows, f"station_id string, {columns}")).collect()}
    assert {s: r.n_months for s, r in found.items()} == {"FULL": 12, "HALF": 6, "NONE": 0}
    usual = [(x + y) / 2 if y is not None else x for x, y in zip(warm, half)]
    assert [found["NONE"][c] for c in TEMPERATURES] == pytest.approx(usual)
    assert [found["FULL"][c] for c in TEMPERATURES + PRECIPITATION] == warm + wet
    # the usual first half lies between both stations, 2 degrees and a third of the rain below this one
    assert [found["HALF"][c] for c in TEMPERATURES[6:]] == pytest.approx([x + 2 for x in warm[6:]])
    assert [found["HALF"][c] for c in PRECIPITATION[6:]] == pytest.approx([x * 4 / 3 for x in wet[6:]])


def test_readable_lines_load_beside_damaged_ones(spark, scratch_dir):
    # made-up lines, one cut off on purpose
    lines = ['{"time": "a", "temp": 1}', '[{"time": "b"}, {"time": "c"}]', '{"time": "d", "te', ""]
    rows = spark.createDataFrame([("station=X/1", x) for x in lines], "path string, line string").selectExpr("*", "timestamp '2024-01-01' as landed_at")
    assert [r.line for r in load_and_quarantine(rows, f"{scratch_dir}/load").collect()] == [lines[2]]
    assert sorted(r.time for r in spark.read.parquet(f"{scratch_dir}/load/records").collect()) == ["a", "b", "c"]
