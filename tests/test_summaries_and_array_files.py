"""Refreshing stored summaries, and reading files of JSON arrays. All records are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stratus.functions.fields import RAW_FIELDS
from stratus.plans import summaries
from stratus.plans.landing import ingest_array_files


def _obs(spark, rows):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    obs = spark.createDataFrame([(i, s, f"{t}:00:00", x, at + dt.timedelta(days=landed)) for i, s, t, x, landed in rows], "rec_id long, station_id string, time string, temp double, ingested_at timestamp")
    return obs.withColumns({f: F.lit(None).cast("double") for f in RAW_FIELDS if f not in obs.columns})


def test_array_files_over_many_lines(spark, scratch_dir):
    texts = {"a.json": '[\n {\n  "rec_id": 2, "station_id": "a",\n  "time": "t1", "temp": 1.5,\n  "coco": 3\n },\n\n {"rec_id":3,"station_id":"A","time":"t2","temp":null}]',
             "b.json": '[{"rec_id":1,"station_id":"A ","time":"t1","temp":"7.0"}]', "empty.json": "", "none.json": "[]", "damaged.json": '[{"rec_id":9,'}
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    stations = spark.createDataFrame([("A", "Town")], "station_id string, name string")
    found = ingest_array_files(spark, [f"{scratch_dir}/*.json", f"{scratch_dir}/absent"], stations, f"{scratch_dir}/out").collect()
    assert {(r.station_id, r.timestamp, r.temperature, r.weatherCondition, r.climateStation) for r in found} == {("A", "t1", 7.0, None, "Town"), ("A", "t2", None, None, "Town")}
    assert spark.read.parquet(f"{scratch_dir}/out/damaged").count() == 1
    nothing = ingest_array_files(spark, [f"{scratch_dir}/empty.json", f"{scratch_dir}/absent"], stations, f"{scratch_dir}/nothing")
    assert nothing.isEmpty() and not os.path.exists(f"{scratch_dir}/nothing")
    assert ingest_array_files(spark, [f"{scratch_dir}/absent"], stations, f"{scratch_dir}/nothing").isEmpty()
