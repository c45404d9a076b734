"""Climate reports built on the daily fact: monthly summaries and wet or dry spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.functions.readings import round_half_away
from weatherlake.operators.rollups import daily_from_hourly
from weatherlake.sources.tables import read_table


def monthly_summary(hourly: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Per named city and calendar month: days covered, mean daily extremes and mean, rain, rainy days.

    Built from the daily fact, so each month aggregates at most 31 rows per
    city; rounded to two places, halves away from zero.
    """
    daily = daily_from_hourly(hourly).withColumn("month", F.trunc("reading_date", "month"))
    per_month = daily.groupBy("city_id", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("min_temperature_c").alias("lo"),
        F.avg("max_temperature_c").alias("hi"),
        F.avg("avg_temperature_c").alias("mean"),
        F.coalesce(F.sum("total_precipitation_mm"), F.lit(0.0)).alias("rain"),
        F.count_if(F.col("total_precipitation_mm") > 0).alias("rainy_days"),
    )
    return per_month.join(city_dim.select("city_id", "city_name"), "city_id").select(
        "city_id", "city_name", "month", "days",
        round_half_away(F.col("lo")).alias("mean_min_temperature_c"),
        round_half_away(F.col("hi")).alias("mean_max_temperature_c"),
        round_half_away(F.col("mean")).alias("mean_temperature_c"),
        round_half_away(F.col("rain")).alias("total_precipitation_mm"),
        "rainy_days",
    )


def monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly climate summary of every city with readings."""
    return monthly_summary(read_table(spark, folder, "hourly_weather"), read_table(spark, folder, "city_dim"))


MONTHLY_CLIMATE_SQL = """
WITH d AS (
  SELECT city_id, CAST(reading_time AS DATE) AS dt, min(temperature_c) AS lo, max(temperature_c) AS hi,
         avg(temperature_c) AS mean, sum(precipitation_mm) AS rain
  FROM hourly_weather GROUP BY 1, 2)
SELECT d.city_id, c.city_name, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS days,
       CAST(round(CAST(avg(lo) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_min_temperature_c,
       CAST(round(CAST(avg(hi) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_max_temperature_c,
       CAST(round(CAST(avg(mean) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mean_temperature_c,
       CAST(round(CAST(coalesce(sum(rain), 0) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_precipitation_mm,
       count(*) FILTER (WHERE rain > 0) AS rainy_days
FROM d JOIN city_dim c ON c.city_id = d.city_id
GROUP BY 1, 2, 3
"""


def spells(hourly: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Per named city, its longest run of consecutive wet days and of consecutive dry days.

    A day is wet when its total precipitation is above zero and dry when it is
    zero; a day without precipitation data, or a missing day, ends a run.
    Runs are found by gaps and islands: within one city and kind, consecutive
    dates keep ``date - row_number`` constant.  Each window holds one city's
    days of one kind, bounded by the calendar, not by the readings.  The
    earliest run wins a tie.
    """
    days = daily_from_hourly(hourly).select(
        "city_id", "reading_date",
        F.when(F.col("total_precipitation_mm") > 0, F.lit("wet"))
        .when(F.col("total_precipitation_mm") == 0, F.lit("dry")).alias("kind"),
    ).where(F.col("kind").isNotNull())
    w = Window.partitionBy("city_id", "kind").orderBy("reading_date")
    islands = days.withColumn("island", F.date_sub(F.col("reading_date"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy("city_id", "kind", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("reading_date").alias("start"), F.max("reading_date").alias("end"))
    best = runs.groupBy("city_id", "kind").agg(
        F.min_by(F.struct("length", "start", "end"), F.struct(-F.col("length"), F.col("start"))).alias("b"))
    pivot = best.groupBy("city_id").agg(
        F.max(F.when(F.col("kind") == "wet", F.col("b"))).alias("wet"),
        F.max(F.when(F.col("kind") == "dry", F.col("b"))).alias("dry"),
    )
    return pivot.join(city_dim.select("city_id", "city_name"), "city_id").select(
        "city_id", "city_name",
        F.coalesce(F.col("wet.length"), F.lit(0)).cast("bigint").alias("longest_wet_days"),
        F.col("wet.start").alias("wet_start"), F.col("wet.end").alias("wet_end"),
        F.coalesce(F.col("dry.length"), F.lit(0)).cast("bigint").alias("longest_dry_days"),
        F.col("dry.start").alias("dry_start"), F.col("dry.end").alias("dry_end"),
    )


def wet_dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Longest wet and dry spells of every city with readings."""
    return spells(read_table(spark, folder, "hourly_weather"), read_table(spark, folder, "city_dim"))


WET_DRY_SPELLS_SQL = """
WITH d AS (
  SELECT city_id, CAST(reading_time AS DATE) AS dt, sum(precipitation_mm) AS rain
  FROM hourly_weather GROUP BY 1, 2),
k AS (
  SELECT city_id, dt, CASE WHEN rain > 0 THEN 'wet' WHEN rain = 0 THEN 'dry' END AS kind FROM d),
i AS (
  SELECT city_id, kind, dt, dt - CAST(row_number() OVER (PARTITION BY city_id, kind ORDER BY dt) AS INTEGER) AS island
  FROM k WHERE kind IS NOT NULL),
r AS (
  SELECT city_id, kind, count(*) AS length, min(dt) AS s, max(dt) AS e FROM i GROUP BY city_id, kind, island),
b AS (
  SELECT city_id, kind, arg_min(length, (-length, s)) AS length, arg_min(s, (-length, s)) AS s,
         arg_min(e, (-length, s)) AS e
  FROM r GROUP BY 1, 2)
SELECT c.city_id, c.city_name,
       coalesce(max(length) FILTER (WHERE kind = 'wet'), 0) AS longest_wet_days,
       max(s) FILTER (WHERE kind = 'wet') AS wet_start, max(e) FILTER (WHERE kind = 'wet') AS wet_end,
       coalesce(max(length) FILTER (WHERE kind = 'dry'), 0) AS longest_dry_days,
       max(s) FILTER (WHERE kind = 'dry') AS dry_start, max(e) FILTER (WHERE kind = 'dry') AS dry_end
FROM b JOIN city_dim c ON c.city_id = b.city_id
GROUP BY 1, 2
"""
