"""Analyses of the clean hourly series (one row per station and instant).

Inputs carry ``station_id``, ``obs_time`` and the cleaned measurement columns.
Aggregations group by station and a calendar unit, so partial aggregation
collapses a busy station's rows before the shuffle. Operators that need a
row's neighbour in time use an equi-join on the exact offset instant when the
rule names a fixed offset (spikes, tendency, short gaps), a day-bucketed
window with a one-day halo for trailing sums, and the two-level scheme of
:mod:`stratus.operators.sequence` for runs and gaps of any length, so no task
ever holds a whole station's record. Windows over a whole station appear only
on per-day or pre-aggregated rows, or as top-k filters that Spark limits
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.timeparse import epoch_hours, hours_to_timestamp
from stratus.operators.sequence import with_day_bucket, with_neighbour, with_run_id

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _utc_day(c: str = "obs_time") -> Column:
    return F.to_date(F.col(c))


def _month_start(c: str = "obs_time") -> Column:
    return F.trunc(F.col(c), "month")


# ---------------------------------------------------------------- daily and monthly rollups

def daily_summary(series: DataFrame) -> DataFrame:
    """One summary per station and UTC day.

    Two aggregations with no join: first per (station, day, condition), then
    per (station, day), where the partial statistics combine and the most
    frequent condition is picked by ``min_by`` over (-count, text).
    """
    s = series.withColumn("day", _utc_day())
    by_cond = s.groupBy("station_id", "day", "weatherCondition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(_d("temperature")).alias("tmin"), F.max(_d("temperature")).alias("tmax"),
        F.sum(_d("temperature")).alias("tsum"), F.count("temperature").alias("tcnt"),
        F.sum(_d("precipitation")).alias("psum"), F.max(_d("windSpeed")).alias("wmax"),
        F.sum(_d("pressure")).alias("prsum"), F.count("pressure").alias("prcnt"),
        F.sum(F.col("sunshine").cast("long")).alias("ssum"),
    )
    order = F.when(F.col("weatherCondition").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("weatherCondition")))
    return by_cond.groupBy("station_id", "day").agg(
        F.sum("n").alias("n_hours"),
        F.min("tmin").alias("temp_min"), F.max("tmax").alias("temp_max"),
        (F.sum("tsum") / F.sum("tcnt")).alias("temp_mean"),
        F.sum("psum").alias("precip_total"), F.max("wmax").alias("wind_max"),
        (F.sum("prsum") / F.sum("prcnt")).alias("pressure_mean"),
        F.sum("ssum").alias("sunshine_total"),
        F.min_by("weatherCondition", order).alias("dominant_condition"),
    )


def local_day_summary(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and local calendar day (IANA zone of the station, UTC when unknown)."""
    zones = stations.select(F.col("station_id").alias("__sid"), F.col("timezone").alias("__tz"))
    s = (series.join(zones, series["station_id"] == zones["__sid"], "left")
         .withColumn("zone", F.coalesce(F.col("__tz"), F.lit("UTC")))
         .withColumn("local_day", F.to_date(F.from_utc_timestamp("obs_time", F.col("zone")))))
    return s.groupBy("station_id", "local_day", "zone").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.min(_d("temperature")).alias("temp_min"), F.max(_d("temperature")).alias("temp_max"),
        F.sum(_d("precipitation")).alias("precip_total"),
    ).select("station_id", "local_day", "zone", "n_hours", "temp_min", "temp_max", "precip_total")


def monthly_climatology(series: DataFrame) -> DataFrame:
    """Normals per station and calendar month over all years (two-level aggregation)."""
    yearly = (series.withColumn("year", F.year("obs_time")).withColumn("month", F.month("obs_time"))
              .groupBy("station_id", "month", "year").agg(
                  F.sum(_d("temperature")).alias("tsum"), F.count("temperature").alias("tcnt"),
                  F.min(_d("temperature")).alias("tmin"), F.max(_d("temperature")).alias("tmax"),
                  F.coalesce(F.sum(_d("precipitation")), F.lit(0.0)).alias("ptot")))
    return yearly.groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("n_years"),
        (F.sum("tsum") / F.sum("tcnt")).alias("temp_mean"),
        F.min("tmin").alias("temp_min"), F.max("tmax").alias("temp_max"),
        F.avg("ptot").alias("precip_mean_total"),
    )


def degree_days(series: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per station and day from the daily extremes."""
    daily = (series.where(F.col("temperature").isNotNull()).withColumn("day", _utc_day())
             .groupBy("station_id", "day")
             .agg(((F.min(_d("temperature")) + F.max(_d("temperature"))) / 2).alias("mean_temp")))
    return daily.select("station_id", "day", "mean_temp",
                        F.greatest(F.lit(0.0), F.lit(base) - F.col("mean_temp")).alias("hdd"),
                        F.greatest(F.lit(0.0), F.col("mean_temp") - F.lit(base)).alias("cdd"))


def condition_frequency(series: DataFrame) -> DataFrame:
    """Hours per condition per station and month, with its share of the month's coded hours."""
    counts = (series.where(F.col("weatherCondition").isNotNull()).withColumn("month", _month_start())
              .groupBy("station_id", "month", "weatherCondition").agg(F.count(F.lit(1)).alias("n_hours")))
    w = Window.partitionBy("station_id", "month")
    return counts.withColumn("share", F.col("n_hours") / F.sum("n_hours").over(w))


def wind_rose(series: DataFrame) -> DataFrame:
    """Hours per 16-point compass sector and speed class per station, with shares."""
    d, v = F.col("windDirection"), F.col("windSpeed")
    sector = (F.floor(((d % 360) + F.lit(11.25)) / F.lit(22.5)) % 16).cast("int")
    klass = (F.when(v < 5, "calm").when(v < 20, "light").when(v < 40, "moderate").otherwise("strong"))
    counts = (series.where(d.between(0, 360) & v.isNotNull())
              .groupBy("station_id", sector.alias("sector"), klass.alias("speed_class"))
              .agg(F.count(F.lit(1)).alias("n_hours")))
    return counts.withColumn("share", F.col("n_hours") / F.sum("n_hours").over(Window.partitionBy("station_id")))


def _extreme(value: str, largest: bool):
    v = F.col(value)
    ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    key = F.when(ok, F.struct((-v if largest else v).alias("k"), F.col("obs_time").alias("t")))
    return (F.max(F.when(ok, v)) if largest else F.min(F.when(ok, v))), F.min_by("obs_time", key)


def record_extremes(series: DataFrame) -> DataFrame:
    """All-time highest/lowest temperature, wettest hour and strongest gust, with earliest times."""
    aggs = []
    for name, col, largest in (("temp_max", "temperature", True), ("temp_min", "temperature", False),
                               ("precip_max", "precipitation", True), ("gust_max", "peakWindGust", True)):
        val, when = _extreme(col, largest)
        aggs += [val.alias(name), when.alias(f"{name}_time")]
    return series.groupBy("station_id").agg(*aggs)


def top_hours(series: DataFrame, k: int = 5, value: str = "temperature") -> DataFrame:
    """The ``k`` largest values per station, ties to the earlier hour (a top-k report).

    A row_number filter: Spark keeps at most ``k`` rows per station in each
    partition before the shuffle (partial window group limit).
    """
    w = Window.partitionBy("station_id").orderBy(F.col(value).desc(), F.col("obs_time").asc())
    return (series.where(F.col(value).isNotNull())
            .select("station_id", F.row_number().over(w).alias("rank"), "obs_time", value)
            .where(F.col("rank") <= k))


def temperature_anomaly(series: DataFrame) -> DataFrame:
    """Daily mean temperature against the station's normal for the calendar month."""
    daily = (series.where(F.col("temperature").isNotNull()).withColumn("day", _utc_day())
             .groupBy("station_id", "day").agg(F.avg(_d("temperature")).alias("daily_mean"))
             .withColumn("cal_month", F.month("day")))
    normals = daily.groupBy("station_id", "cal_month").agg(
        F.avg("daily_mean").alias("normal"), F.stddev_samp("daily_mean").alias("sd"))
    j = daily.join(normals, ["station_id", "cal_month"])
    anomaly = F.col("daily_mean") - F.col("normal")
    return j.select("station_id", "day", "daily_mean", "normal", anomaly.alias("anomaly"),
                    F.when(F.col("sd").isNotNull() & (F.col("sd") != 0), anomaly / F.col("sd")).alias("z"))


def monthly_precipitation(series: DataFrame) -> DataFrame:
    """Monthly precipitation totals, wet hours and wettest hour per station."""
    p = _d("precipitation")
    return (series.withColumn("month", _month_start()).groupBy("station_id", "month").agg(
        F.count(p).alias("n_reported"), F.sum(p).alias("precip_total"),
        F.count_if(p > 0).alias("wet_hours"), F.max(p).alias("max_hourly")))


def station_quality_daily(series: DataFrame) -> DataFrame:
    """Hours present and valid core measurements per station and UTC day."""
    return (series.withColumn("obs_date", _utc_day()).groupBy("station_id", "obs_date").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count("temperature").alias("n_temperature"), F.count("precipitation").alias("n_precipitation"),
        F.count("pressure").alias("n_pressure"), F.count("windSpeed").alias("n_wind_speed"),
        F.count("weatherCondition").alias("n_condition"))
        .withColumn("completeness", F.col("n_hours") / F.lit(24.0)))


# ---------------------------------------------------------------- neighbours in time

def rolling_sum(series: DataFrame, value: str = "precipitation", span_us: int = DAY_US) -> DataFrame:
    """Trailing sum and count of non-null ``value`` over (t - span, t] for every row.

    Rows are bucketed by UTC day; each row is also copied into the next day's
    bucket as a contributor only, so the window of any row lies inside its own
    bucket. Partitions stay one to two days of one station, however long the
    record or busy the station.
    """
    if span_us > DAY_US:
        raise ValueError("span longer than the one-day bucket halo")
    us = F.unix_micros("obs_time")
    day = F.floor(us / F.lit(DAY_US)).cast("long")
    base = series.select("station_id", "obs_time", us.alias("us"), day.alias("bucket"),
                         F.col(value).cast("double").alias("v"))
    own = base.withColumn("target", F.lit(True))
    halo = base.withColumn("bucket", F.col("bucket") + 1).withColumn("target", F.lit(False))
    w = Window.partitionBy("station_id", "bucket").orderBy("us").rangeBetween(-(span_us - 1), 0)
    both = own.unionByName(halo)
    return (both.select("station_id", "obs_time", "target",
                        F.count("v").over(w).alias("n_reported"), F.sum("v").over(w).alias("total"))
            .where("target").drop("target"))


def rolling_precip_24h(series: DataFrame) -> DataFrame:
    r = rolling_sum(series, "precipitation", DAY_US)
    return r.select("station_id", "obs_time", "n_reported",
                    F.when(F.col("n_reported") > 0, F.col("total")).alias("precip_24h"))


def _at_offset(series: DataFrame, value: str, hours: int) -> DataFrame:
    """Each row joined to the same station's row exactly ``hours`` earlier (equi-join)."""
    now = series.select("station_id", "obs_time", F.col(value).alias("v_now")).where(F.col(value).isNotNull())
    before = series.select(F.col("station_id").alias("b_sid"),
                           (F.col("obs_time") + F.expr(f"INTERVAL {hours} HOURS")).alias("b_time"),
                           F.col(value).alias("v_before")).where(F.col(value).isNotNull())
    return now.join(before, (now["station_id"] == before["b_sid"]) & (now["obs_time"] == before["b_time"]))


def pressure_tendency(series: DataFrame, hours: int = 3, threshold: float = 1.0) -> DataFrame:
    """Pressure change over the last ``hours`` at each station hour, and its trend word."""
    j = _at_offset(series, "pressure", hours)
    tend = F.col("v_now").cast("double") - F.col("v_before").cast("double")
    return j.select("station_id", "obs_time", tend.alias("tendency")).withColumn(
        "trend", F.when(F.col("tendency") > threshold, "rising")
        .when(F.col("tendency") < -threshold, "falling").otherwise("steady"))


def spike_detection(series: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Temperature jumps larger than ``threshold`` from the row exactly one hour earlier."""
    j = _at_offset(series, "temperature", 1)
    delta = F.col("v_now").cast("double") - F.col("v_before").cast("double")
    return (j.select("station_id", "obs_time", F.col("v_now").alias("temperature"),
                     F.col("v_before").alias("prev_temperature"), delta.alias("delta"))
            .where(F.abs("delta") > threshold))


def dewpoint_above_temperature(series: DataFrame) -> DataFrame:
    t, d = F.col("temperature"), F.col("dewPoint")
    return (series.where(t.isNotNull() & d.isNotNull() & (d > t))
            .select("station_id", "obs_time", "temperature", "dewPoint", (_d("dewPoint") - _d("temperature")).alias("excess")))


def humidity_consistency(series: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Reported humidity against the Magnus-formula value from temperature and dew point."""
    t, d = _d("temperature"), _d("dewPoint")
    derived = F.lit(100.0) * F.exp(F.lit(17.625) * d / (F.lit(243.04) + d)) / F.exp(F.lit(17.625) * t / (F.lit(243.04) + t))
    s = (series.where(F.col("temperature").isNotNull() & F.col("dewPoint").isNotNull()
                      & F.col("relativeHumidity").isNotNull())
         .select("station_id", "obs_time", "relativeHumidity", derived.alias("derived_rh")))
    return (s.withColumn("diff", F.col("relativeHumidity").cast("double") - F.col("derived_rh"))
            .where(F.abs("diff") > tolerance))


# ---------------------------------------------------------------- runs and gaps

def _runs(rows: DataFrame, same, order_col: str = "obs_time") -> DataFrame:
    """Label maximal runs of consecutive rows per station.

    A row continues the run of the previous row of its station when it is
    exactly one hour later and ``same(prev)`` holds, ``prev`` being the
    previous row as a struct. Adds ``run_id``, the running count of run starts
    within the station (see :mod:`stratus.operators.sequence`).
    """
    cols = [c for c in rows.columns if c not in ("station_id", order_col)]
    r = with_neighbour(with_day_bucket(rows, order_col), cols, order_col, direction="prev", name="__prev")
    step = F.col(order_col) == F.col(f"__prev.{order_col}") + F.expr("INTERVAL 1 HOUR")
    cont = F.coalesce(F.col("__prev").isNotNull() & step & same(F.col("__prev")), F.lit(False))
    return with_run_id(r, ~cont, order_col).drop("__prev", "__b")


def precipitation_events(series: DataFrame) -> DataFrame:
    """Runs of consecutive wet hours (precipitation > 0) per station."""
    rows = series.select("station_id", "obs_time", F.col("precipitation").cast("double").alias("p"))
    wet = F.col("p") > 0
    r = _runs(rows.withColumn("wet", F.coalesce(wet, F.lit(False))), lambda prev: F.col("wet") & prev["wet"])
    return (r.where("wet").groupBy("station_id", "run_id").agg(
        F.min("obs_time").alias("event_start"), F.max("obs_time").alias("event_end"),
        F.count(F.lit(1)).alias("n_hours"), F.sum("p").alias("total"), F.max("p").alias("peak"))
        .drop("run_id"))


def flatline_detection(series: DataFrame, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours with the same non-null temperature."""
    rows = series.select("station_id", "obs_time", "temperature")
    r = _runs(rows, lambda prev: F.col("temperature").isNotNull() & (F.col("temperature") == prev["temperature"]))
    return (r.where(F.col("temperature").isNotNull()).groupBy("station_id", "run_id").agg(
        F.min("obs_time").alias("run_start"), F.max("obs_time").alias("run_end"),
        F.count(F.lit(1)).alias("n_hours"), F.first("temperature").alias("temperature"))
        .where(F.col("n_hours") >= min_hours).drop("run_id"))


def day_runs(daily: DataFrame, flag: Column, value: str, agg, min_days: int = 3) -> DataFrame:
    """Maximal runs of flagged days on consecutive dates per station (gaps and islands)."""
    days = daily.where(flag)
    w = Window.partitionBy("station_id").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    return (days.withColumn("island", island).groupBy("station_id", "island").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.count(F.lit(1)).alias("n_days"), agg(F.col(value)).alias(value))
        .where(F.col("n_days") >= min_days).drop("island"))


def heat_waves(series: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    daily = (series.where(F.col("temperature").isNotNull()).withColumn("day", _utc_day())
             .groupBy("station_id", "day").agg(F.max(_d("temperature")).alias("peak")))
    return day_runs(daily, F.col("peak") >= threshold, "peak", F.max, min_days)


def frost_spells(series: DataFrame, threshold: float = 0.0, min_days: int = 3) -> DataFrame:
    daily = (series.where(F.col("temperature").isNotNull()).withColumn("day", _utc_day())
             .groupBy("station_id", "day").agg(F.min(_d("temperature")).alias("lowest")))
    return day_runs(daily, F.col("lowest") < threshold, "lowest", F.min, min_days)


def station_hours(series: DataFrame) -> DataFrame:
    """Distinct observed whole hours per station, as epoch hours ``h``."""
    return series.select("station_id", epoch_hours("obs_time").alias("h")).distinct()


def missing_hour_gaps(series: DataFrame) -> DataFrame:
    """Runs of missing whole hours between a station's observed hours."""
    hours = station_hours(series).withColumn("__t", hours_to_timestamp("h"))
    g = (with_neighbour(hours, ["h"], "__t", direction="next", name="__next")
         .withColumn("next_h", F.col("__next.h")).where(F.col("next_h") - F.col("h") > 1))
    return g.select("station_id", hours_to_timestamp(F.col("h") + 1).alias("gap_start"),
                    hours_to_timestamp(F.col("next_h") - 1).alias("gap_end"),
                    (F.col("next_h") - F.col("h") - 1).alias("n_missing"))


def gap_fill_linear(series: DataFrame, max_step_hours: int = 4) -> DataFrame:
    """Straight-line temperatures for holes of up to ``max_step_hours - 1`` hours.

    The next known hour within ``max_step_hours`` is found with equi-joins on
    the shifted hour (offsets 1 to ``max_step_hours``), taking the nearest.
    """
    known = (series.where(F.col("temperature").isNotNull())
             .select("station_id", epoch_hours("obs_time").alias("h"), F.col("obs_time"),
                     F.col("temperature").cast("double").alias("t")))
    # one known value per whole hour: the earliest instant in it
    known = known.groupBy("station_id", "h").agg(F.min_by("t", "obs_time").alias("t"))
    ahead = known.select("station_id", "h", "t", F.explode(F.sequence(F.lit(1), F.lit(max_step_hours))).alias("k"))
    later = known.select("station_id", F.col("h").alias("h2"), F.col("t").alias("t2"))
    pairs = (ahead.join(later, (ahead["station_id"] == later["station_id"]) & (ahead["h"] + ahead["k"] == later["h2"]))
             .groupBy(ahead["station_id"], "h", "t").agg(F.min_by(F.struct("h2", "t2"), "h2").alias("n"))
             .select("station_id", "h", "t", F.col("n.h2").alias("h2"), F.col("n.t2").alias("t2"))
             .where(F.col("h2") - F.col("h") >= 2))
    filled = pairs.withColumn("hh", F.explode(F.sequence(F.col("h") + 1, F.col("h2") - 1)))
    temp = F.col("t") + (F.col("t2") - F.col("t")) * (F.col("hh") - F.col("h")) / (F.col("h2") - F.col("h"))
    return filled.select("station_id", hours_to_timestamp("hh").alias("obs_time"), temp.alias("temperature"))


def _station_span(series: DataFrame) -> DataFrame:
    return series.groupBy("station_id").agg(F.min(epoch_hours("obs_time")).alias("h0"),
                                            F.max(epoch_hours("obs_time")).alias("h1"))


def hourly_regular_grid(series: DataFrame) -> DataFrame:
    """Every whole hour of each station's span, marking which ones the series holds.

    Built from the observed hours themselves: each observed hour emits its own
    row and the missing hours up to the next observed one, so the grid needs
    no join and no shuffle of the generated rows. Several instants in one hour
    count once, with the earliest instant's values.
    """
    obs = (series.select("station_id", epoch_hours("obs_time").alias("h"), "obs_time",
                         "temperature", "precipitation", "pressure")
           .groupBy("station_id", "h").agg(F.min_by(F.struct("temperature", "precipitation", "pressure"),
                                                    "obs_time").alias("v")))
    nxt = (with_neighbour(obs.withColumn("__t", hours_to_timestamp("h")), ["h"], "__t", direction="next",
                          name="__next")
           .withColumn("next_h", F.coalesce(F.col("__next.h"), F.col("h") + 1)))
    grid = nxt.select("station_id", "h", "v", F.explode(F.sequence(F.col("h"), F.col("next_h") - 1)).alias("g"))
    here = F.col("g") == F.col("h")
    return grid.select("station_id", hours_to_timestamp("g").alias("obs_time"), here.alias("present"),
                       F.when(here, F.col("v.temperature")).alias("temperature"),
                       F.when(here, F.col("v.precipitation")).alias("precipitation"),
                       F.when(here, F.col("v.pressure")).alias("pressure"))


def hourly_completeness(series: DataFrame) -> DataFrame:
    """Observed against expected hours per station and calendar month inside the station's span."""
    span = _station_span(series).withColumn("t0", hours_to_timestamp("h0")).withColumn("t1", hours_to_timestamp("h1"))
    months = span.select("station_id", "h0", "h1", F.explode(F.sequence(
        F.trunc("t0", "month"), F.trunc("t1", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m_start = epoch_hours(F.col("month").cast("timestamp"))
    m_end = epoch_hours(F.add_months(F.col("month"), 1).cast("timestamp")) - 1
    expected = months.select("station_id", "month",
                             (F.least(m_end, F.col("h1")) - F.greatest(m_start, F.col("h0")) + 1).alias("expected_hours"))
    observed = (station_hours(series).withColumn("month", F.trunc(hours_to_timestamp("h"), "month"))
                .groupBy("station_id", "month").agg(F.count(F.lit(1)).alias("observed_hours")))
    j = expected.join(observed, ["station_id", "month"], "left").fillna(0, ["observed_hours"])
    return j.withColumn("ratio", F.col("observed_hours") / F.col("expected_hours"))


# ---------------------------------------------------------------- sketches and samples

def approx_quantiles(series: DataFrame, value: str = "temperature", probs=(0.05, 0.5, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per station (Greenwald-Khanna; rank error 1/accuracy)."""
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    return (series.where(F.col(value).isNotNull()).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("station_id", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]))


def sample_per_station(series: DataFrame, k: int = 100, seed: int | None = None) -> DataFrame:
    """Uniform sample of ``min(k, n)`` rows per station (random keys, top-k per station)."""
    w = Window.partitionBy("station_id").orderBy("__r")
    return (series.withColumn("__r", F.rand(seed)).withColumn("__i", F.row_number().over(w))
            .where(F.col("__i") <= k).drop("__r", "__i"))
