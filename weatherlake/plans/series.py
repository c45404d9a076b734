"""A gapless hourly series per city, with values between readings interpolated.

Each city's hours and readings are put in order of time within months.  The
nearest reading before and after an hour is found by running through its month
once in each direction.  Where a month has none, the last one of an earlier
month or the first one of a later month is carried in from a table of months,
so even a city with a very long series is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.functions.readings import hour_start, is_finite, wall_clock_seconds
from weatherlake.sources.tables import read_table

SERIES_MEASURES = ("temperature_c", "humidity_pct", "wind_speed_kmh")


def city_hours(hourly: DataFrame) -> DataFrame:
    """Every whole hour (``hour``) from each city's first reading to its last."""
    span = hourly.groupBy("city_id").agg(
        hour_start(F.min("reading_time")).alias("first"), hour_start(F.max("reading_time")).alias("last")
    ).where(F.col("first").isNotNull())
    days = span.select("*", F.explode(F.sequence(F.col("first").cast("date"), F.col("last").cast("date"))).alias("day"))
    hours = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")).select(
        "city_id", "first", "last", F.timestamp_add("HOUR", F.col("h"), F.col("day").cast("timestamp_ntz")).alias("hour")
    )
    return hours.where(F.col("hour").between(F.col("first"), F.col("last"))).select("city_id", "hour")


def _between(before: Column, after: Column, at: Column) -> Column:
    """The value at ``at`` on the line between two readings, or that of the only one there is."""
    share = (at - before["at"]) / (after["at"] - before["at"])
    return (
        F.when(before.isNull(), after["value"])
        .when(after.isNull() | (before["at"] == at), before["value"])
        .otherwise(before["value"] + (after["value"] - before["value"]) * share)
    )


def complete_series(hourly: DataFrame) -> DataFrame:
    """One row per city and hour: whether it was ``observed``, and each measure read or interpolated.

    A measure uses the readings where it is a finite number, those between
    whole hours too.  Before the first and after the last of them it keeps
    their value; without any it is null.
    """
    readings = hourly.where(F.col("city_id").isNotNull() & F.col("reading_time").isNotNull()).select(
        "city_id", F.col("reading_time").alias("time"), F.lit(True).alias("read"),
        *[F.when(is_finite(F.col(m)), F.col(m)).alias(m) for m in SERIES_MEASURES],
    )
    hours = city_hours(hourly).select("city_id", F.col("hour").alias("time"), F.lit(False).alias("read"))
    timed = readings.unionByName(hours, allowMissingColumns=True).select(
        "city_id", "time", "read", F.trunc("time", "month").alias("month"), wall_clock_seconds(F.col("time")).alias("at"),
        *SERIES_MEASURES,
    )
    for m in SERIES_MEASURES:
        timed = timed.withColumn(m, F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value"))))

    months = timed.groupBy("city_id", "month").agg(
        *[F.min(m).alias(f"{m}_first") for m in SERIES_MEASURES], *[F.max(m).alias(f"{m}_last") for m in SERIES_MEASURES]
    )
    earlier = Window.partitionBy("city_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("city_id").orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(
        "city_id", "month",
        *[F.last(f"{m}_last", ignorenulls=True).over(earlier).alias(f"{m}_earlier") for m in SERIES_MEASURES],
        *[F.last(f"{m}_first", ignorenulls=True).over(later).alias(f"{m}_later") for m in SERIES_MEASURES],
    )

    # Frames end at the current time, not row, so a reading at a whole hour is its own neighbour on both sides.
    month = Window.partitionBy("city_id", "month")
    onward = month.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    backward = month.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = month.orderBy("at").rangeBetween(Window.currentRow, Window.currentRow)
    found = timed.select(
        "city_id", "month", "time", "read", "at", F.max("read").over(same).alias("observed"),
        *[F.last(m, ignorenulls=True).over(onward).alias(f"{m}_before") for m in SERIES_MEASURES],
        *[F.last(m, ignorenulls=True).over(backward).alias(f"{m}_after") for m in SERIES_MEASURES],
    ).where(~F.col("read")).join(carried, ["city_id", "month"])
    return found.select(
        "city_id", F.col("time").alias("hour"), "observed",
        *[_between(F.coalesce(f"{m}_before", f"{m}_earlier"), F.coalesce(f"{m}_after", f"{m}_later"), F.col("at")).alias(m)
          for m in SERIES_MEASURES],
    )


def complete_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """A value for every hour between each city's first and last reading, for charts, forecasts and comparisons."""
    return complete_series(read_table(spark, folder, "hourly_weather"))


COMPLETE_HOURLY_SERIES_SQL = """
WITH hours AS (
  SELECT city_id, unnest(generate_series(date_trunc('hour', min(reading_time)), date_trunc('hour', max(reading_time)),
                                         INTERVAL 1 HOUR)) AS hour
  FROM hourly_weather GROUP BY city_id),
readings AS (
  UNPIVOT (SELECT DISTINCT city_id, reading_time, temperature_c, humidity_pct, wind_speed_kmh FROM hourly_weather)
  ON temperature_c, humidity_pct, wind_speed_kmh INTO NAME measure VALUE v),
finite AS (SELECT * FROM readings WHERE isfinite(v)),
wanted AS (SELECT * FROM hours, (VALUES ('temperature_c'), ('humidity_pct'), ('wind_speed_kmh')) AS m(measure)),
found AS (
  SELECT w.*, b.reading_time AS bt, b.v AS bv, a.reading_time AS "at", a.v AS av
  FROM wanted w
  ASOF LEFT JOIN finite b ON b.city_id = w.city_id AND b.measure = w.measure AND b.reading_time <= w.hour
  ASOF LEFT JOIN finite a ON a.city_id = w.city_id AND a.measure = w.measure AND a.reading_time >= w.hour),
filled AS (
  SELECT city_id, hour, measure,
         CASE WHEN bt IS NULL THEN av WHEN "at" IS NULL OR bt = hour THEN bv
              ELSE bv + (av - bv) * epoch(hour - bt) / epoch("at" - bt) END AS v
  FROM found)
SELECT city_id, hour,
       EXISTS (SELECT 1 FROM hourly_weather h WHERE h.city_id = f.city_id AND h.reading_time = f.hour) AS observed,
       max(v) FILTER (measure = 'temperature_c') AS temperature_c,
       max(v) FILTER (measure = 'humidity_pct') AS humidity_pct,
       max(v) FILTER (measure = 'wind_speed_kmh') AS wind_speed_kmh
FROM filled f GROUP BY city_id, hour
"""
