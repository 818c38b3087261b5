"""Edge cases of the cleaning operators, on small rows built here.

All station ids, times and values below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratus.functions.fields import RAW_FIELDS
from stratus.functions.timeparse import parse_obs_time
from stratus.operators import clean, quality
from stratus.plans.etl import weather_etl

RAW_DDL = "rec_id bigint, station_id string, " + ", ".join(
    ["time string"] + [f"{f} double" for f in RAW_FIELDS[1:]])


def _raw(spark, rows):
    """Rows given as dicts of the raw fields; missing fields are NULL."""
    full = [tuple(r.get(k) for k in ["rec_id", "station_id", *RAW_FIELDS]) for r in rows]
    return spark.createDataFrame(full, RAW_DDL)


def _col(df, name):
    return [r[0] for r in df.orderBy("rec_id").select(name).collect()]


def test_bounds_are_inclusive_and_rows_kept(spark):
    vals = [-50.1, -50.0, 60.0, 60.1]
    df = _raw(spark, [{"rec_id": i, "station_id": "A", "time": "t", "temp": v, "dwpt": v} for i, v in enumerate(vals)])
    out = df.transform(clean.cast_columns).transform(clean.nullify_out_of_range)
    assert _col(out, "temp") == [None, -50.0, 60.0, None]
    assert _col(out, "dwpt") == [None, -50.0, 60.0, None]
    pres = _raw(spark, [{"rec_id": i, "pres": v} for i, v in enumerate([869.9, 870.0, 1085.0, 1085.1])])
    got = _col(pres.transform(clean.cast_columns).transform(clean.nullify_out_of_range), "pres")
    assert [None if g is None else round(g, 1) for g in got] == [None, 870.0, 1085.0, None]
    lower_only = _raw(spark, [{"rec_id": i, "prcp": v, "snow": v, "wspd": v} for i, v in enumerate([-1.0, 0.0, 9999.0])])
    out = lower_only.transform(clean.cast_columns).transform(clean.nullify_out_of_range)
    assert _col(out, "prcp") == [None, 0.0, 9999.0] and _col(out, "snow") == [None, 0, 9999]


def test_humidity_truncates_toward_zero_before_the_check(spark):
    df = _raw(spark, [{"rec_id": i, "rhum": v} for i, v in enumerate([-1.0, -0.5, 82.9, 100.9, 101.0])])
    assert _col(df.transform(clean.cast_columns).transform(clean.nullify_out_of_range), "rhum") == [None, 0, 82, 100, None]


def test_junk_and_overflow_become_null_without_error(spark):
    df = spark.createDataFrame([(1, "x"), (2, "82.0"), (3, "3e10"), (4, None)], "rec_id bigint, wdir string")
    assert _col(clean.cast_columns(df), "wdir") == [None, 82, None, None]


def test_non_finite_values_fail_every_rule(spark):
    df = _raw(spark, [{"rec_id": 1, "prcp": float("nan"), "wspd": float("inf")},
                      {"rec_id": 2, "prcp": float("inf"), "wspd": float("nan")}])
    cast = clean.cast_columns(df)
    assert math.isnan(_col(cast, "prcp")[0])  # the cast keeps NaN
    out = clean.nullify_out_of_range(cast)
    assert _col(out, "prcp") == [None, None] and _col(out, "wspd") == [None, None]
    assert clean.nullify_out_of_range(out).collect() == out.collect()  # idempotent


def test_codes_decode_by_number(spark):
    df = spark.createDataFrame([(1, "3.0"), (2, "3"), (3, "27.0"), (4, "28.0"), (5, "3.5"), (6, None)],
                               "rec_id bigint, coco string")
    assert _col(clean.decode_weather_code(df), "coco") == ["cloudy", "cloudy", "storm", "28.0", "3.5", None]
    nums = _raw(spark, [{"rec_id": 1, "coco": 3.0}, {"rec_id": 2, "coco": 0.0}, {"rec_id": 3, "coco": 99.0}])
    assert _col(clean.decode_weather_code(clean.cast_columns(nums)), "coco") == ["cloudy", "0.0", "99.0"]


def test_unchecked_fields_pass_through(spark):
    df = _raw(spark, [{"rec_id": 1, "wdir": 380.0, "wpgt": -1.0, "tsun": 70.0}])
    row = clean.nullify_out_of_range(clean.cast_columns(df)).first()
    assert (row["wdir"], row["wpgt"], row["tsun"]) == (380, -1.0, 70)


def test_time_text_is_kept_and_parsed(spark):
    df = spark.createDataFrame([("2025-08-04T00:00:00Z",), ("2024-03-01T14:00:00+09:00",), ("2024-03-01 05:00:00",),
                                ("2024-02-30T00:00:00",), ("n/a",), (" 2024-03-01T05:00:00",), (None,),
                                ("2024-03-01T05:00:00.5",)], "time string")
    got = [r[0] for r in df.select(parse_obs_time("time")).collect()]
    assert got == [dt.datetime(2025, 8, 4), dt.datetime(2024, 3, 1, 5), dt.datetime(2024, 3, 1, 5), None, None, None,
                   None, dt.datetime(2024, 3, 1, 5, 0, 0, 500000)]


def test_dedup_keys_and_order(spark):
    stations = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "station_id string, name string")
    df = _raw(spark, [
        {"rec_id": 1, "station_id": "A", "time": "2024-01-01T00:00:00.000", "temp": 99.0},
        {"rec_id": 2, "station_id": "A", "time": "2024-01-01T00:00:00.000", "temp": 20.0},
        {"rec_id": 3, "station_id": "B", "time": "2024-01-01T00:00:00.000", "temp": 5.0},
        {"rec_id": 4, "station_id": " a", "time": None},
        {"rec_id": 5, "station_id": "A", "time": None},
        {"rec_id": 6, "station_id": "A", "time": "2024-01-01T02:00:00+02:00"},
    ])
    out = {(r["station_id"], r["timestamp"]): r for r in weather_etl(df, stations).collect()}
    assert len(out) == 4
    first = out[("A", "2024-01-01T00:00:00.000")]
    assert first["temperature"] is None and first["climateStation"] == "Alpha"  # rec 1 wins though invalid
    assert ("B", "2024-01-01T00:00:00.000") in out and ("A", None) in out and ("A", "2024-01-01T02:00:00+02:00") in out


def test_duplicate_law(spark, data_root):
    obs = spark.read.parquet(f"{data_root}/sf0.01/hourly_obs.parquet")
    keyed = obs.select(clean.station_key("station_id").alias("k"), "time", "rec_id")
    dups = clean.duplicate_key_counts(keyed, ["k", "time"])
    removed = obs.count() - clean.deduplicate(keyed, ["k", "time"], ["rec_id"]).count()
    assert removed == dups.agg(F.sum(F.col("n") - 1)).first()[0]


def test_range_report_counts_nulls_and_failures(spark):
    df = _raw(spark, [{"rec_id": 1, "temp": None}, {"rec_id": 2, "temp": 99.0}, {"rec_id": 3, "temp": 20.0}])
    rep = {r["column_name"]: r for r in quality.range_report(clean.cast_columns(df)).collect()}
    assert (rep["temp"]["n_null"], rep["temp"]["n_out_of_range"], rep["temp"]["n_invalid"]) == (1, 1, 2)


def test_rename_refuses_collisions_and_skips_absent(spark):
    df = spark.createDataFrame([(1, 2.0)], "time bigint, temp double")
    assert clean.rename_columns(df).columns == ["timestamp", "temperature"]
    with pytest.raises(ValueError):
        clean.rename_columns(spark.createDataFrame([(1, 2)], "time int, timestamp int"))


def test_dedup_is_idempotent_and_keeps_input_rows(spark, data_root):
    from stratus.plans import records
    base = f"{data_root}/odd"
    out = records.deduplicate_records(spark, base)
    again = clean.deduplicate(out, [clean.station_key("station_id"), F.col("time")], ["rec_id"]).select(*out.columns)
    assert sorted(r[0] for r in again.select("rec_id").collect()) == sorted(r[0] for r in out.select("rec_id").collect())
    obs = spark.read.parquet(f"{base}/hourly_obs.parquet")
    assert out.join(obs.select("rec_id"), "rec_id", "left_anti").count() == 0
    keys = out.select(clean.station_key("station_id").alias("k"), "time")
    assert keys.distinct().count() == out.count()
