"""Four models of the archive: condition classifier, temperature imputer, anomaly scores, climate clusters."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.fields import WEATHER_CONDITIONS
from stratus.models.features import PRIOR_COUNT, blended_climatology, neighbour_hours, neighbour_mean, station_climatology, with_calendar
from stratus.operators.clean import is_finite
from stratus.operators.series import monthly_climatology
from stratus.session import cut_lineage

# ---------------------------------------------------------------- weather condition from measurements

CONDITION_FEATURES = ("temperature", "dewPoint", "relativeHumidity", "precipitation", "windSpeed", "pressure")


def _condition_frame(series: DataFrame) -> DataFrame:
    s = with_calendar(series)
    cols = []
    for c in CONDITION_FEATURES:
        cols += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}"),
                 F.col(c).isNull().cast("double").alias(f"m_{c}")]
    return s.select("station_id", "obs_time", "weatherCondition", *cols, "month_sin", "month_cos", "hour_sin", "hour_cos")


def condition_model(series: DataFrame, num_trees: int = 30, max_depth: int = 8, seed: int = 7):
    """Random forest from measurements (missing values flagged) and calendar to the condition label.

    Trained on every clean hour whose condition is one of the 27 labels; the
    feature frame is checkpointed once, since training passes over it many times.
    """
    return _fit_conditions(cut_lineage(_condition_frame(series).where(F.col("weatherCondition").isin(*WEATHER_CONDITIONS))), num_trees, max_depth, seed)


def _fit_conditions(frame: DataFrame, num_trees: int = 30, max_depth: int = 8, seed: int = 7):
    feats = [c for c in frame.columns if c.startswith(("f_", "m_"))] + ["month_sin", "month_cos", "hour_sin", "hour_cos"]
    indexer = StringIndexer(inputCol="weatherCondition", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    forest = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed, featuresCol="features",
                                    labelCol="label")
    model = Pipeline(stages=[indexer, assembler, forest]).fit(frame)
    labels = model.stages[0].labels
    return model, labels


def predict_conditions(model, labels, rows: DataFrame) -> DataFrame:
    """Predicted label and its probability for ``rows`` of the clean series."""
    return _label_frame(model, labels, _condition_frame(rows))


def _label_frame(model, labels, frame: DataFrame) -> DataFrame:
    scored = model.transform(frame.withColumn("weatherCondition", F.lit(labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted_condition", labels=labels).transform(scored)
    return back.select("station_id", "obs_time", "predicted_condition",
                       F.array_max(vector_to_array("probability")).alias("probability"))


def predict_weather_condition(series: DataFrame) -> DataFrame:
    """A condition label for every clean hour whose condition is missing.

    Hours to learn from and hours to label are stored together, so the series is computed once.
    """
    condition = F.col("weatherCondition")
    frame = cut_lineage(_condition_frame(series).where(condition.isin(*WEATHER_CONDITIONS) | condition.isNull()))
    model, labels = _fit_conditions(frame.where(condition.isNotNull()))
    return _label_frame(model, labels, frame.where(condition.isNull()))


# ---------------------------------------------------------------- missing temperatures

def _temperature_frame(series: DataFrame, stations: DataFrame) -> DataFrame:
    s = with_calendar(series)
    clim = blended_climatology(s, "temperature")
    own = neighbour_hours(s, "temperature", (-1, 1))
    nbr = neighbour_mean(s, stations, "temperature")
    j = (s.join(clim, ["station_id", "month", "hour"], "left").join(own, ["station_id", "obs_time"], "left")
         .join(nbr, ["station_id", "obs_time"], "left"))
    base = F.coalesce(F.col("temperature_mean"), F.col("temperature_nbr"), F.col("usual"), F.lit(15.0))
    feats = {
        "x_clim": base,
        "x_prev": F.coalesce(F.col("temperature_prev1"), base),
        "x_next": F.coalesce(F.col("temperature_next1"), base),
        "x_nbr": F.coalesce(F.col("temperature_nbr"), base),
        "x_dew": F.coalesce(F.col("dewPoint").cast("double"), base),
        "x_has_prev": F.col("temperature_prev1").isNotNull().cast("double"),
        "x_has_next": F.col("temperature_next1").isNotNull().cast("double"),
        "x_has_nbr": F.col("temperature_nbr").isNotNull().cast("double"),
        "x_has_dew": F.col("dewPoint").isNotNull().cast("double"),
    }
    return j.select("station_id", "obs_time", F.col("temperature").cast("double").alias("temperature"),
                    *[v.alias(k) for k, v in feats.items()], "month_sin", "month_cos", "hour_sin", "hour_cos")


def temperature_model(frame: DataFrame, seed: int = 7):
    """Gradient-boosted trees from the ``x_*`` features and calendar to the temperature."""
    feats = [c for c in frame.columns if c.startswith("x_")] + ["month_sin", "month_cos", "hour_sin", "hour_cos"]
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="temperature", maxIter=20, maxDepth=5, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(frame.where(F.col("temperature").isNotNull()))


def impute_missing_temperature(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Model estimates for every clean hour whose temperature is missing or was blanked.

    Features: the station's own neighbouring hours, nearby stations at the
    same hour (inverse-distance mean), dew point, the station's climatology
    for the month and hour, and the calendar. Gradient-boosted trees, trained
    on all valid hours. The series feeds several joins, so the columns they need are stored first.
    """
    series = cut_lineage(series.select("station_id", "obs_time", "temperature", "dewPoint"))
    frame = cut_lineage(_temperature_frame(series, stations))
    model = temperature_model(frame)
    todo = model.transform(frame.where(F.col("temperature").isNull()))
    return todo.select("station_id", "obs_time", F.col("prediction").alias("temperature_imputed"),
                       "x_has_prev", "x_has_next", "x_has_nbr")


# ---------------------------------------------------------------- anomaly scores

ANOMALY_VARIABLES = ("temperature", "dewPoint", "pressure", "relativeHumidity", "windSpeed")


def reading_anomaly_score(series: DataFrame) -> DataFrame:
    """Per clean hour: z-scores against the station's values for the same month and hour of day.

    ``score`` is the root mean square of the available z-scores and
    ``top_variable`` the measurement with the largest absolute z. Means and
    variances blend those of the station's month and hour with the station's, and these with
    the whole archive's, by their counts, so every measured hour has a score.
    """
    s = with_calendar(series)
    keys = ["station_id", "month", "hour"]
    sums = [f"{v}_{k}" for v in ANOMALY_VARIABLES for k in ("n", "sum", "sq")]
    x = {v: F.when(is_finite(F.col(v).cast("double")), F.col(v).cast("double")) for v in ANOMALY_VARIABLES}
    clim = s.groupBy(*keys).agg(*[a for v in ANOMALY_VARIABLES for a in (
        F.count(x[v]).alias(f"{v}_n"), F.coalesce(F.sum(x[v]), F.lit(0.0)).alias(f"{v}_sum"), F.coalesce(F.sum(x[v] * x[v]), F.lit(0.0)).alias(f"{v}_sq"))])
    clim = cut_lineage(clim)
    stations = clim.groupBy("station_id").agg(*[F.sum(c).alias(f"station_{c}") for c in sums])
    total = clim.agg(*[F.sum(c).alias(c) for c in sums]).first()
    out = s.join(clim.join(stations, "station_id"), keys, "left")
    for v in ANOMALY_VARIABLES:
        n = total[f"{v}_n"] or 1
        mean, square = F.lit((total[f"{v}_sum"] or 0.0) / n), F.lit((total[f"{v}_sq"] or 0.0) / n)
        for level in (f"station_{v}", v):
            weight = F.col(f"{level}_n") + PRIOR_COUNT
            mean = (F.col(f"{level}_sum") + PRIOR_COUNT * mean) / weight
            square = (F.col(f"{level}_sq") + PRIOR_COUNT * square) / weight
        sd = F.sqrt(F.greatest(square - mean * mean, F.lit(0.0)))
        out = out.withColumn(f"z_{v}", F.when(sd > 0, (x[v] - mean) / sd).when(x[v].isNotNull(), F.lit(0.0)))
    arr = F.array(*[F.struct(F.abs(F.col(f"z_{v}")).alias("a"), F.lit(v).alias("v")) for v in ANOMALY_VARIABLES])
    present = F.filter(arr, lambda x: x["a"].isNotNull())
    sq = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x["a"] * x["a"])
    score = F.when(F.size(present) > 0, F.sqrt(sq / F.size(present)))
    return out.select("station_id", "obs_time", *[f"z_{v}" for v in ANOMALY_VARIABLES], score.alias("score"),
                      F.array_max(present)["v"].alias("top_variable"))


# ---------------------------------------------------------------- climate types

TEMPERATURES = [f"t{m:02d}" for m in range(1, 13)]
PRECIPITATION = [f"p{m:02d}" for m in range(1, 13)]


def fill_missing_months(profiles: DataFrame) -> DataFrame:
    """Fill a station's missing months from the seasonal shape of all stations.

    Temperatures are the usual ones of the month, moved by how much warmer the station is in
    the months it has; precipitation is scaled by how much wetter it is. ``n_months`` counts months
    with a temperature; a station without any has the usual ones, and 0 here.
    """
    usual = profiles.agg(*[F.avg(c).alias(c) for c in TEMPERATURES + PRECIPITATION]).first().asDict()
    for columns in (TEMPERATURES, PRECIPITATION):
        known = [usual[c] for c in columns if usual[c] is not None]
        usual |= {c: sum(known) / len(known) if known else 0.0 for c in columns if usual[c] is None}

    def total(columns, value):
        return sum((F.when(F.col(c).isNotNull(), value(c)).otherwise(0.0) for c in columns), F.lit(0.0))

    months = total(TEMPERATURES, lambda c: F.lit(1.0))
    warmer = total(TEMPERATURES, lambda c: F.col(c) - usual[c]) / F.greatest(months, F.lit(1.0))
    expected = total(PRECIPITATION, lambda c: F.lit(usual[c]))
    wetter = F.when(expected > 0, total(PRECIPITATION, F.col) / expected).otherwise(1.0)
    return profiles.select(
        "station_id", *[F.coalesce(c, F.lit(usual[c]) + warmer).alias(c) for c in TEMPERATURES],
        *[F.coalesce(c, F.lit(usual[c]) * wetter).alias(c) for c in PRECIPITATION], months.cast("int").alias("n_months"))


def station_profiles(series: DataFrame) -> DataFrame:
    """Per station: 12 monthly mean temperatures and 12 monthly mean precipitation totals."""
    clim = monthly_climatology(series)
    t = clim.groupBy("station_id").pivot("month", list(range(1, 13))).agg(F.first("temp_mean"))
    p = clim.groupBy("station_id").pivot("month", list(range(1, 13))).agg(F.first("precip_mean_total"))
    t = t.select("station_id", *[F.col(str(m)).alias(c) for m, c in enumerate(TEMPERATURES, 1)])
    p = p.select("station_id", *[F.col(str(m)).alias(c) for m, c in enumerate(PRECIPITATION, 1)])
    return fill_missing_months(cut_lineage(t.join(p, "station_id")))


def station_climate_clusters(series: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means climate types of stations from standardised monthly normals."""
    prof = cut_lineage(station_profiles(series))
    cols = [c for c in prof.columns if c[0] in "tp" and c[1:].isdigit()]
    n = prof.count()
    k = max(1, min(k, n))
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, km]).fit(prof)
    out = model.transform(prof)
    mean_t = sum(F.col(f"t{m:02d}") for m in range(1, 13)) / 12
    total_p = sum(F.col(f"p{m:02d}") for m in range(1, 13))
    return out.select("station_id", F.col("cluster").cast("int").alias("cluster"), "n_months",
                      mean_t.alias("annual_temp_mean"), total_p.alias("annual_precip_total"))
