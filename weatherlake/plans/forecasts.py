"""How far temperature forecasts were off, judged by the readings that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.functions.readings import is_finite, parse_reading_time, utc_wall_clock, wall_clock_seconds
from weatherlake.operators.responses import classify_responses, forecast_readings
from weatherlake.sources.tables import read_table


def forecast_errors(responses: DataFrame, city_dim: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per whole number of hours ahead: forecasts, how many an hourly reading can judge, and their mean errors.

    Forecasts are the hours of history responses after the requested past days
    that lay ahead when the response was fetched, on the city's own clock.
    """
    fetched = wall_clock_seconds(utc_wall_clock(F.col("fetched_at"))) + F.col("utc_offset_seconds")
    forecasts = forecast_readings(classify_responses(responses, city_dim)).select(
        "city_id", parse_reading_time(F.col("reading_time")).alias("reading_time"), F.col("temperature_2m").alias("forecast"),
        fetched.alias("fetched"),
    ).withColumn("ahead", wall_clock_seconds(F.col("reading_time")) - F.col("fetched"))
    forecasts = forecasts.where((F.col("ahead") > 0) & F.col("forecast").isNotNull()).select(
        "city_id", "reading_time", "forecast", F.ceil(F.col("ahead") / 3600).cast("int").alias("hours_ahead"))
    # Only readings at forecast hours are shuffled, and repeated ones count once.
    observed = hourly.where(is_finite(F.col("temperature_c"))).join(
        forecasts.select("city_id", "reading_time").distinct(), ["city_id", "reading_time"], "left_semi"
    ).groupBy("city_id", "reading_time").agg(F.max("temperature_c").alias("observed"))
    error = F.col("forecast") - F.col("observed")
    return forecasts.join(observed, ["city_id", "reading_time"], "left").groupBy("hours_ahead").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("observed").alias("compared"),
        F.avg(error).alias("mean_error_c"), F.avg(F.abs(error)).alias("mean_absolute_error_c"),
    )


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the provider's forecasts by hours ahead, from the forecast day that a backfill leaves out."""
    tables = (read_table(spark, folder, name) for name in ("provider_responses", "city_dim", "hourly_weather"))
    return forecast_errors(*tables)
