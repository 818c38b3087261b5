"""Laws of the range rules over generated values (NaN, infinities and extremes included)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions.fields import CHECKED_FIELDS, RAW_FIELDS
from stratus.operators import clean, quality
from tests.compare import rows_of_spark

values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
                   st.sampled_from([-50.0, 60.0, 0.0, -0.5, 100.9, 870.0, 1085.0, 3e10, -1e300]))
rows = st.lists(st.tuples(*[values for _ in RAW_FIELDS[1:]]), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_range_rule_laws(spark, data):
    schema = ", ".join(["rec_id bigint", "time string"] + [f"{f} double" for f in RAW_FIELDS[1:]])
    df = spark.createDataFrame([(i, "t", *r) for i, r in enumerate(data)], schema)
    cast = clean.cast_columns(df)
    once = clean.nullify_out_of_range(cast)
    twice = clean.nullify_out_of_range(once)
    assert once.count() == len(data)
    assert sorted(rows_of_spark(once), key=repr) == sorted(rows_of_spark(twice), key=repr)
    report = {r["column_name"]: r["n_invalid"] for r in quality.range_report(cast).collect()}
    nulls = once.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CHECKED_FIELDS]).first()
    assert all(report[c] == nulls[c] for c in CHECKED_FIELDS)
    decoded = clean.decode_weather_code(once)
    again = clean.decode_weather_code(decoded)
    assert sorted(rows_of_spark(again), key=repr) == sorted(rows_of_spark(decoded), key=repr)
