"""Checks on landed JSON Lines: field presence, per-file schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.fields import RAW_FIELDS
from stratus.sources.landing import line_records, records_of_lines


def column_report(lines: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Per expected field: present as a key in any record, records holding a value, all records."""
    recs = records_of_lines(lines, with_keys=True)
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for f in fields:
        aggs += [F.count_if(F.array_contains("keys", f)).alias(f"{f}__keyed"), F.count(f).alias(f"{f}__nn")]
    wide = recs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("column_name"), (F.col(f"{f}__keyed") > 0).alias("present"),
                              F.col(f"{f}__nn").alias("n_non_null"), F.col("n_records").alias("n_records"))
                     for f in fields])
    return wide.select(F.inline(rows))


def schema_drift(lines: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Per landed file: records, damaged lines, expected fields never keyed, unexpected keys.

    Keys are reduced to distinct (path, key) pairs before they are gathered per
    file, so the per-file lists hold at most the distinct key names.
    """
    sized = lines.select("path", "line", F.size(line_records(F.col("line"))).alias("n"))
    per_line = sized.groupBy("path").agg(
        F.count_if((F.col("line") != "") & F.coalesce(F.col("n") < 0, F.lit(True))).alias("n_damaged"),
        F.sum(F.greatest(F.coalesce("n", F.lit(0)), F.lit(0))).cast("long").alias("n_records"))
    keys = (records_of_lines(lines, keep=["path"], with_keys=True)
            .select("path", F.explode("keys").alias("key")).distinct()
            .groupBy("path").agg(F.collect_set("key").alias("keys")))
    expected = F.array(*[F.lit(f) for f in fields])
    j = per_line.join(keys, "path", "left").withColumn("keys", F.coalesce("keys", F.array().cast("array<string>")))
    return j.select("path", "n_records", "n_damaged",
                    F.filter(expected, lambda f: ~F.array_contains(F.col("keys"), f)).alias("missing_fields"),
                    F.array_sort(F.array_except(F.col("keys"), expected)).alias("extra_fields"))
