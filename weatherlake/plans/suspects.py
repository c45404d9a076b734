"""Hourly temperatures far outside what their city has at that hour and season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.functions.readings import is_finite, reading_date
from weatherlake.sources.tables import read_table

DAYS_AROUND = 15
LEAST_COMPANIONS = 10
#: Three standard deviations of normally distributed values, as a multiple of their median absolute deviation.
SPREADS = 4.4478


def _median(values: Column) -> Column:
    """The middle element of a sorted array, or the mean of the middle two."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def find_suspects(hourly: DataFrame) -> DataFrame:
    """Readings more than three deviations from the median of the same clock hour within 15 days either way.

    All readings of a city in one clock hour of a day have the same companions,
    so medians are worked out once for each such hour, from the days around it.
    """
    timed = hourly.where(F.col("city_id").isNotNull() & F.col("reading_time").isNotNull() & is_finite(F.col("temperature_c")))
    hours = timed.groupBy(
        "city_id", F.hour("reading_time").alias("hour"), F.unix_date(reading_date(F.col("reading_time"))).alias("day")
    ).agg(F.collect_list(F.struct("reading_time", "temperature_c")).alias("readings"))
    season = Window.partitionBy("city_id", "hour").orderBy("day").rangeBetween(-DAYS_AROUND, DAYS_AROUND)
    near = F.flatten(F.collect_list(F.col("readings.temperature_c")).over(season))
    found = hours.withColumn("near", F.array_sort(near)).where(F.size("near") >= LEAST_COMPANIONS)
    found = found.withColumn("typical_temperature_c", _median(F.col("near")))
    off = F.array_sort(F.transform("near", lambda t: F.abs(t - F.col("typical_temperature_c"))))
    found = found.withColumn("off", off).withColumn("spread_c", _median(F.col("off")))
    suspects = F.filter("readings", lambda r: F.abs(r["temperature_c"] - F.col("typical_temperature_c")) > SPREADS * F.col("spread_c"))
    return found.select(
        "city_id", "typical_temperature_c", "spread_c", F.size("near").cast("long").alias("companions"), F.inline(suspects)
    ).select("city_id", "reading_time", "temperature_c", "typical_temperature_c", "spread_c", "companions")


def suspect_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures to look at before trusting a day's hottest or coldest city."""
    return find_suspects(read_table(spark, folder, "hourly_weather"))


SUSPECT_READINGS_SQL = """
WITH r AS (SELECT city_id, reading_time, temperature_c AS t, hour(reading_time) AS h, reading_time::DATE AS d
           FROM hourly_weather WHERE isfinite(temperature_c)),
hours AS (SELECT DISTINCT city_id, h, d FROM r),
typical AS (
  SELECT city_id, a.h, a.d, median(b.t) AS typical, count(*) AS companions
  FROM hours a JOIN r b USING (city_id) WHERE b.h = a.h AND b.d BETWEEN a.d - 15 AND a.d + 15
  GROUP BY city_id, a.h, a.d),
spread AS (
  SELECT city_id, a.h, a.d, a.typical, a.companions, median(abs(b.t - a.typical)) AS spread
  FROM typical a JOIN r b USING (city_id) WHERE b.h = a.h AND b.d BETWEEN a.d - 15 AND a.d + 15
  GROUP BY city_id, a.h, a.d, a.typical, a.companions)
SELECT city_id, reading_time, t AS temperature_c, typical AS typical_temperature_c, spread AS spread_c, companions
FROM r JOIN spread USING (city_id, h, d) WHERE companions >= 10 AND abs(t - typical) > 4.4478 * spread
"""
