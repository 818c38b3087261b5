"""Cleaning operators for hourly records: dedup, cast, range check, decode, tag, rename.

Each operator is a lazy ``DataFrame -> DataFrame`` step that composes with
``DataFrame.transform``. Each one adds a single projection (dedup adds one
shuffle, tagging one join), so a whole chain stays inside one whole-stage
codegen span per shuffle stage. Rules are arguments with the weather rules as
defaults.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.fields import (
    OUTPUT_NAMES,
    OUTPUT_TYPES,
    RANGE_RULES,
    WEATHER_CONDITIONS,
)

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def station_key(col: Column | str) -> Column:
    """Registry form of a station id: blanks trimmed, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# ---------------------------------------------------------------- dedup

def deduplicate(df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of every key under ``order_by``; NULL keys group together.

    Planned as a top-1 window: Spark inserts a partial ``WindowGroupLimit``
    before the shuffle, so repeated copies of a key collapse on the map side
    and a hot key costs one row per input partition, not one row per copy.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*key_cols).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def duplicate_key_counts(df: DataFrame, keys: Sequence[Column | str], n_name: str = "n") -> DataFrame:
    """Every key held by two or more rows, with its count (partial aggregation first)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n_name)).where(F.col(n_name) > 1)


# ---------------------------------------------------------------- cast

_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _as_double(c: Column, dtype: str) -> Column:
    """Numeric view of a raw value: numbers as they are, text only if all of it writes a decimal number."""
    if dtype != "string":
        return c.cast("double")
    return F.when(c.rlike(_NUMBER_TEXT), c.try_cast("double"))


def cast_expr(name: str, dtype: str, target: str) -> Column:
    """Cast one raw column to its output type; values that cannot be cast become NULL.

    Floats keep NaN and infinity. Integers truncate toward zero and are NULL
    when the value is non-finite or outside the INT range. Text (the condition
    code) is the shortest decimal text of the number, such as ``3.0``.
    """
    c = F.col(name)
    if target == "string" and name == "time":
        return c.cast("string")
    d = _as_double(c, dtype)
    if target == "float":
        return d.cast("float")
    if target == "int":
        ok = is_finite(d) & (d > F.lit(_INT_MIN - 1.0)) & (d < F.lit(_INT_MAX + 1.0))
        return F.when(ok, d.cast("long").cast("int"))
    if target == "string":
        return d.cast("string")
    return d.cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, str] = OUTPUT_TYPES) -> DataFrame:
    """Cast every present raw field to its output type in one projection.

    Absent fields are skipped; other columns pass through unchanged.
    """
    dtypes = dict(df.dtypes)
    exprs = {n: cast_expr(n, dtypes[n], t) for n, t in types.items() if n in dtypes}
    return df.withColumns(exprs) if exprs else df


# ---------------------------------------------------------------- range rules

def in_range(c: Column, lo: float | None, hi: float | None) -> Column:
    """True when ``c`` is finite and inside its inclusive bounds (NULL gives False)."""
    cond = is_finite(c.cast("double"))
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def nullify_out_of_range(df: DataFrame, rules: Mapping[str, tuple] = RANGE_RULES) -> DataFrame:
    """Set each checked value outside its bounds (or NaN, infinite) to NULL; keep every row."""
    present = set(df.columns)
    exprs = {n: F.when(in_range(F.col(n), lo, hi), F.col(n)) for n, (lo, hi) in rules.items() if n in present}
    return df.withColumns(exprs) if exprs else df


def failed_rules(rules: Mapping[str, tuple] = RANGE_RULES, present: Iterable[str] | None = None) -> tuple[Column, Column]:
    """Two array columns naming, in rule order, the NULL and the out-of-range checked fields."""
    names = [n for n in rules if present is None or n in set(present)]
    nulls = F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names]))
    bad = F.array_compact(F.array(*[
        F.when(F.col(n).isNotNull() & ~in_range(F.col(n), *rules[n]), F.lit(n)) for n in names
    ]))
    return nulls, bad


# ---------------------------------------------------------------- weather codes

def condition_label(code: Column, labels: Sequence[str] = WEATHER_CONDITIONS) -> Column:
    """Label of a numeric condition code (1-based whole number), else NULL."""
    d = code.cast("double")
    whole = d.isNotNull() & (d == F.floor(d)) & d.between(1, len(labels))
    return F.when(whole, F.element_at(F.array(*[F.lit(x) for x in labels]), d.cast("int")))


def decode_code_expr(code_text: Column, labels: Sequence[str] = WEATHER_CONDITIONS) -> Column:
    """Label when the text reads as a known whole code, else the text unchanged."""
    return F.coalesce(condition_label(code_text.try_cast("double"), labels), code_text)


def decode_weather_code(df: DataFrame, column: str = "coco", labels: Sequence[str] = WEATHER_CONDITIONS) -> DataFrame:
    """Replace a condition code column with its label; unknown codes pass through as text."""
    c = F.col(column)
    if dict(df.dtypes)[column] != "string":
        c = c.cast("double").cast("string")
    return df.withColumn(column, decode_code_expr(c, labels))


# ---------------------------------------------------------------- tag and rename

def tag_station(df: DataFrame, label: Column | str, name: str = "climateStation") -> DataFrame:
    """Add or overwrite the station label column with a literal or a column."""
    value = F.lit(label) if isinstance(label, str) else label
    return df.withColumn(name, value)


def tag_from_registry(df: DataFrame, stations: DataFrame, id_col: str = "station_id",
                      name: str = "climateStation", keyed: bool = False) -> DataFrame:
    """Label each row with the registry name of its station; unknown stations get NULL.

    The record's id is trimmed and upper-cased before the lookup; rows are
    never dropped. The registry side is small and bounded (one row per
    station), so Spark's size-checked broadcast threshold normally plans this
    as a broadcast hash join with no shuffle of the records. ``keyed`` says
    the id column already holds the registry key.
    """
    reg = stations.select(F.col("station_id").alias("__reg_id"), F.col("name").alias("__reg_name"))
    out = df.drop(name) if name in df.columns else df
    key = F.col(id_col) if keyed else station_key(F.col(id_col))
    joined = out.join(reg, key == F.col("__reg_id"), "left")
    return joined.withColumn(name, F.col("__reg_name")).drop("__reg_id", "__reg_name")


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = OUTPUT_NAMES) -> DataFrame:
    """Rename columns by exact name; absent names are skipped; collisions are refused."""
    cols = df.columns
    todo = {old: new for old, new in mapping.items() if old in cols}
    final = [todo.get(c, c) for c in cols]
    if len(set(final)) != len(final):
        dup = sorted({c for c in final if final.count(c) > 1})
        raise ValueError(f"rename would give duplicate column names: {dup}")
    return df.select(*[F.col(f"`{c}`").alias(todo[c]) if c in todo else F.col(f"`{c}`") for c in cols])


def clean_measurements(df: DataFrame) -> DataFrame:
    """Cast, range-check and decode the raw fields (names stay raw)."""
    return df.transform(cast_columns).transform(nullify_out_of_range).transform(decode_weather_code)
