"""From hourly readings to the daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.readings import reading_date
from weatherlake.schemas import DAILY_COLUMNS


def with_reading_date(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("reading_date", reading_date(F.col("reading_time")))


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """One row per (city_id, reading_date): temperature extremes and mean, rain, wind, dominant category.

    Partial days count and nulls are skipped.  The dominant category is the
    most frequent non-null one, ties going to the name first in binary order.
    Statistics and category come from one aggregation (``mode`` plans as an
    object hash aggregate with map-side partial counts), not from two
    aggregations joined back together.
    """
    return (
        with_reading_date(hourly)
        .groupBy("city_id", "reading_date")
        .agg(
            F.min("temperature_c").alias("min_temperature_c"),
            F.max("temperature_c").alias("max_temperature_c"),
            F.avg("temperature_c").alias("avg_temperature_c"),
            F.sum("precipitation_mm").alias("total_precipitation_mm"),
            F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
            F.mode("weather_category", deterministic=True).alias("dominant_weather_category"),
        )
        .select(*DAILY_COLUMNS)
    )


def daily_temperature_extremes(hourly: DataFrame) -> DataFrame:
    """Per (city_id, reading_date) with a non-null temperature: the day's maximum and minimum."""
    return (
        with_reading_date(hourly)
        .where(F.col("temperature_c").isNotNull())
        .groupBy("city_id", "reading_date")
        .agg(F.max("temperature_c").alias("max_temperature_c"), F.min("temperature_c").alias("min_temperature_c"))
    )


def daily_category_counts(hourly: DataFrame) -> DataFrame:
    """Readings per city, date and weather category."""
    return (with_reading_date(hourly).groupBy("city_id", "reading_date", "weather_category")
            .agg(F.count(F.lit(1)).alias("readings")))


def dominant_categories(hourly: DataFrame) -> DataFrame:
    """Most frequent non-null category per city and date, ties to the name first in binary order."""
    return (with_reading_date(hourly).groupBy("city_id", "reading_date")
            .agg(F.mode("weather_category", deterministic=True).alias("dominant_weather_category")))

