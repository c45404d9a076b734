"""Learned jobs over the hourly fact, trained and applied with Spark ML.

* next-hour temperature: a linear model of the hour-to-hour change, with a
  persistence fallback chosen on a held-out stretch of the training period;
* weather category from the measures, hour and month: a random forest;
* climate clusters of cities: k-means over per-city daily profiles.

Each job trains only on rows before its cut-off and stores the fitted model
under the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.functions.readings import CATEGORY_NAMES, hour_start, hours_later
from weatherlake.operators.rollups import daily_from_hourly
from weatherlake.session import new_run_dir
from weatherlake.sources.tables import read_table

CUTOFF = dt.datetime(2024, 10, 1)


def _wall_clock(moment: dt.datetime) -> Column:
    """A zone-free timestamp literal; no session or process time zone is applied."""
    return F.expr(f"TIMESTAMP_NTZ'{moment:%Y-%m-%d %H:%M:%S}'")


def _cutoff() -> Column:
    return _wall_clock(CUTOFF)


def _harmonics(value: Column, period: float, prefix: str) -> list[Column]:
    angle = value * F.lit(2 * math.pi / period)
    return [F.sin(angle).alias(f"{prefix}_sin"), F.cos(angle).alias(f"{prefix}_cos"),
            F.sin(angle * 2).alias(f"{prefix}_sin2"), F.cos(angle * 2).alias(f"{prefix}_cos2")]


# ---------------------------------------------------------------- next hour

FORECAST_FEATURES = ("hour_sin", "hour_cos", "hour_sin2", "hour_cos2", "trend", "has_trend")


def forecast_pairs(hourly: DataFrame) -> DataFrame:
    """Whole-hour readings with a temperature and one exactly an hour earlier, with model features.

    Features use only the two earlier hours and the hour of day; never the
    row's own measures.  Repeated rows of one city and hour are averaged.
    """
    time, lags = F.col("reading_time"), {"temperature_c": 0, "prev": 1, "prev2": 2}
    on_hour = hourly.where(F.col("temperature_c").isNotNull() & (hour_start(time) == time))
    # Each reading counts for its own hour and the two after it, so one aggregation brings the three together.
    seen = on_hour.select("city_id", F.col("temperature_c").alias("value"), F.inline(F.array(*(
        F.struct(hours_later(time, lag).alias("reading_time"), F.lit(lag).alias("lag")) for lag in lags.values()))))
    pairs = seen.groupBy("city_id", "reading_time").agg(
        *(F.avg(F.when(F.col("lag") == lag, F.col("value"))).alias(name) for name, lag in lags.items()),
    ).where("temperature_c is not null and prev is not null")
    return pairs.select(
        "city_id", "reading_time", "temperature_c", "prev",
        *_harmonics(F.hour("reading_time").cast("double"), 24.0, "hour"),
        F.coalesce(F.col("prev") - F.col("prev2"), F.lit(0.0)).alias("trend"),
        F.col("prev2").isNotNull().cast("double").alias("has_trend"),
        (F.col("temperature_c") - F.col("prev")).alias("change"),
    )


def _mae(df: DataFrame, prediction: Column) -> float:
    value = df.agg(F.avg(F.abs(F.col("temperature_c") - prediction))).first()[0]
    return float("inf") if value is None else float(value)


def forecast_next_hour(hourly: DataFrame, model_dir: str) -> DataFrame:
    """Predicted temperature for every whole-hour reading on or after the cut-off.

    The learned change is used only if it beats "no change" on the last three
    months before the cut-off; it is then refitted on all training rows.  The
    model that makes the predictions is stored, whichever it is.
    """
    pairs = forecast_pairs(hourly).persist(StorageLevel.MEMORY_AND_DISK)
    train = pairs.where(F.col("reading_time") < _cutoff())
    targets = pairs.where(F.col("reading_time") >= _cutoff())
    assemble = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="change", regParam=0.01, solver="normal")
    holdout_start = _wall_clock(CUTOFF - dt.timedelta(days=92))
    fit_part, check_part = train.where(F.col("reading_time") < holdout_start), train.where(F.col("reading_time") >= holdout_start)
    change = Pipeline(stages=[SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")])
    if fit_part.limit(1).count() and check_part.limit(1).count():
        learned = Pipeline(stages=[assemble, lr])
        trial = learned.fit(fit_part).transform(check_part)
        if _mae(trial, F.col("prev") + F.col("prediction")) < _mae(trial, F.col("prev")):
            change = learned
    model = change.fit(train)
    model.write().overwrite().save(f"{model_dir}/next_hour_change")
    scored = model.transform(targets).withColumn("p", F.col("prev") + F.col("prediction"))
    path = f"{model_dir}/next_hour_predictions"
    scored.select("city_id", "reading_time", F.col("p").alias("predicted_temperature_c")).write.parquet(path)
    pairs.unpersist()
    return hourly.sparkSession.read.parquet(path)


def next_hour_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour temperature forecasts for the period after the training cut-off."""
    return forecast_next_hour(read_table(spark, folder, "hourly_weather"), new_run_dir(spark, "models"))


# ---------------------------------------------------------------- category

CATEGORY_FEATURES = ("temperature", "humidity", "has_humidity", "precipitation", "wind", "hour", "month", "city")


def category_features(hourly: DataFrame) -> DataFrame:
    return hourly.select(
        "city_id", "reading_time", "weather_category",
        F.coalesce(F.col("temperature_c"), F.lit(0.0)).alias("temperature"),
        F.coalesce(F.col("humidity_pct"), F.lit(-1.0)).alias("humidity"),
        F.col("humidity_pct").isNotNull().cast("double").alias("has_humidity"),
        F.coalesce(F.col("precipitation_mm"), F.lit(0.0)).alias("precipitation"),
        F.coalesce(F.col("wind_speed_kmh"), F.lit(0.0)).alias("wind"),
        F.hour("reading_time").cast("double").alias("hour"),
        F.month("reading_time").cast("double").alias("month"),
        F.col("city_id").cast("double").alias("city"),
    )


def classify_categories(hourly: DataFrame, model_dir: str) -> DataFrame:
    """Predicted category of every reading on or after the cut-off, from a forest trained before it."""
    rows = category_features(hourly.where(F.col("weather_category").isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("reading_time") < _cutoff())
    targets = rows.where(F.col("reading_time") >= _cutoff())
    indexer = StringIndexer(inputCol="weather_category", outputCol="label", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=24, maxDepth=9, seed=7)
    pipeline = Pipeline(stages=[indexer, VectorAssembler(inputCols=list(CATEGORY_FEATURES), outputCol="features"), forest])
    model = pipeline.fit(train)
    model.write().overwrite().save(f"{model_dir}/weather_category")
    labels = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    scored = labels.transform(model.transform(targets))
    known = F.col("predicted").isin(*CATEGORY_NAMES)
    path = f"{model_dir}/weather_category_predictions"
    scored.select("city_id", "reading_time",
                  F.when(known, F.col("predicted")).otherwise(F.lit("Unknown")).alias("predicted_category")).write.parquet(path)
    rows.unpersist()
    return hourly.sparkSession.read.parquet(path)


def weather_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Weather categories of held-out readings, predicted from measures and time of day and year."""
    return classify_categories(read_table(spark, folder, "hourly_weather"), new_run_dir(spark, "models"))


# ---------------------------------------------------------------- clusters

PROFILE_FEATURES = ("mean_temperature", "mean_daily_range", "temperature_spread", "mean_daily_rain", "rainy_day_share",
                    "mean_wind")


def climate_profiles(hourly: DataFrame, city_dim: DataFrame) -> DataFrame:
    """One climate profile per named city, from its daily facts."""
    daily = daily_from_hourly(hourly)
    per_city = daily.groupBy("city_id").agg(
        F.avg("avg_temperature_c").alias("mean_temperature"),
        F.avg(F.col("max_temperature_c") - F.col("min_temperature_c")).alias("mean_daily_range"),
        F.stddev_pop("avg_temperature_c").alias("temperature_spread"),
        F.avg("total_precipitation_mm").alias("mean_daily_rain"),
        F.avg((F.col("total_precipitation_mm") > 0).cast("double")).alias("rainy_day_share"),
        F.avg("avg_wind_speed_kmh").alias("mean_wind"),
        F.count(F.lit(1)).alias("days"),
    )
    profile = per_city.join(city_dim.select("city_id", "city_name"), "city_id")
    return profile.na.fill(0.0, list(PROFILE_FEATURES))


def cluster_climates(hourly: DataFrame, city_dim: DataFrame, model_dir: str, k: int = 4) -> DataFrame:
    """Cities grouped by k-means over standardized climate profiles."""
    path = f"{model_dir}/climate_profiles"
    climate_profiles(hourly, city_dim).write.parquet(path)
    profiles = hourly.sparkSession.read.parquet(path)
    n = profiles.count()
    clusters = max(1, min(k, n))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=clusters, seed=11, maxIter=50),
    ])
    if n == 0:
        return profiles.withColumn("cluster", F.lit(None).cast("int")).select(
            "city_id", "city_name", "cluster", *PROFILE_FEATURES, "days")
    model = pipeline.fit(profiles)
    model.write().overwrite().save(f"{model_dir}/climate_clusters")
    return model.transform(profiles).select("city_id", "city_name", "cluster", *PROFILE_FEATURES, "days")


def city_climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cities grouped into climate clusters by their daily temperature, rain and wind profiles."""
    return cluster_climates(read_table(spark, folder, "hourly_weather"), read_table(spark, folder, "city_dim"),
                            new_run_dir(spark, "models"))
