"""Keeping the hourly and the daily fact current by merging streamed readings into them, key by key.

The stored hourly fact carries, per (city_id, reading_time), the message
position of its winning reading.  Each micro-batch lands its new messages in
staging, turns them into candidate rows (same parsing, dropping, category and
exact-name join as a rebuild), and merges them: the reading with the highest
offset, then partition, wins each key.  The daily fact is then worked out anew
for the city-days that the batch reached, from their hourly rows, since a
correction may take away a day's maximum as well as bring a new one.

Both facts are divided by a calendar period of the reading (a month by default,
or a day).  Only the periods a batch touches are read and replaced, each as a
whole (see :mod:`weatherlake.sources.versions`), so a crash at any point leaves
readable facts.  Merging takes a maximum per key, so replaying a micro-batch or
restarting from the checkpoint gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlake import schemas
from weatherlake.functions.readings import reading_date
from weatherlake.operators.cleaning import (
    POSITION_COLUMNS,
    dedupe_readings,
    hourly_candidates,
    hourly_from_candidates,
    hourly_from_staging,
)
from weatherlake.operators.rollups import daily_from_hourly, with_reading_date
from weatherlake.plans.staging import Drain, staged_rows_of
from weatherlake.schemas import HOURLY_COLUMNS
from weatherlake.session import new_run_dir
from weatherlake.sources.staging import rejects_table, staging_table
from weatherlake.sources.tables import read_table, table_path
from weatherlake.sources.versions import VersionedTable
from weatherlake.streaming.staging_stream import log_stream, run_drain_stream

PERIOD_COLUMN = "reading_period"

HOURLY_WITH_POSITIONS = T.StructType([
    *schemas.HOURLY.fields, *[f for f in schemas.STAGING.fields if f.name in POSITION_COLUMNS],
])

CITY_DAY = ["city_id", "reading_date"]


def period_of(reading_time, granularity: str = "month"):
    """First day of the calendar period holding ``reading_time``: ``month`` or ``day``."""
    if granularity not in ("month", "day"):
        raise ValueError(f"unknown granularity {granularity!r}")
    day = reading_time.cast("date")
    return day if granularity == "day" else F.trunc(day, "month")


def hourly_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, HOURLY_WITH_POSITIONS, PERIOD_COLUMN)


def daily_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, schemas.DAILY, PERIOD_COLUMN)


def create_hourly_with_positions(staging: DataFrame, city_dim: DataFrame, path: str, granularity: str = "month") -> None:
    """Store the rebuilt hourly fact with the winning message position of each row."""
    rows = hourly_from_staging(staging, city_dim, keep_position=True)
    hourly_table(staging.sparkSession, path).replace(
        rows.withColumn(PERIOD_COLUMN, period_of(F.col("reading_time"), granularity))
    )


def create_daily(spark: SparkSession, hourly_path: str, path: str) -> None:
    """Store the daily fact of the stored hourly fact, by month."""
    rows = daily_from_hourly(hourly_table(spark, hourly_path).read())
    daily_table(spark, path).replace(rows.withColumn(PERIOD_COLUMN, period_of(F.col("reading_date"))))


def merge_into_hourly(spark: SparkSession, path: str, updates: DataFrame, granularity: str = "month") -> None:
    """Merge candidate hourly rows (with positions) into the stored fact at ``path``."""
    table, period = hourly_table(spark, path), period_of(F.col("reading_time"), granularity)
    touched = [r[0] for r in updates.select(period).distinct().collect()]
    if touched:
        merged = dedupe_readings(table.read(touched).unionByName(updates), ("city_id", "reading_time"))
        table.replace(merged.withColumn(PERIOD_COLUMN, period))


def refresh_days(spark: SparkSession, hourly_path: str, path: str, days: DataFrame, granularity: str = "month") -> None:
    """Work out the daily rows of ``days`` (``CITY_DAY`` columns, distinct) anew; all others stay as stored."""
    table = daily_table(spark, path)
    periods = [r[0] for r in days.select(period_of(F.col("reading_date"), granularity)).distinct().collect()]
    if periods:
        months = {p.replace(day=1) for p in periods}
        hourly = with_reading_date(hourly_table(spark, hourly_path).read(periods)).join(days, CITY_DAY, "left_semi")
        kept = table.read(months).join(days, CITY_DAY, "left_anti")
        table.replace(kept.unionByName(daily_from_hourly(hourly)).withColumn(PERIOD_COLUMN, period_of(F.col("reading_date"))))


def upsert_stream(spark: SparkSession, stream: DataFrame, city_dim: DataFrame, staging, rejects,
                  hourly_path: str, checkpoint: str, granularity: str = "month", daily_path: str | None = None) -> None:
    """Drain ``stream`` into staging and merge each micro-batch's readings into the facts.

    All staged rows at the batch's positions are merged, not only those just
    appended: after a crash between the two steps, the replayed batch finds its
    rows staged and still merges them.
    """

    def merge(_drained: Drain, batch: DataFrame) -> None:
        candidates = hourly_candidates(staged_rows_of(batch, staging), city_dim)
        updates = f"{new_run_dir(spark, 'hourly-merge')}/updates"
        hourly_from_candidates(candidates, keep_position=True).write.parquet(updates)
        updates = spark.read.schema(HOURLY_WITH_POSITIONS).parquet(updates)  # a batch may hold nothing new
        merge_into_hourly(spark, hourly_path, updates, granularity)
        if daily_path is not None:
            days = updates.select("city_id", reading_date(F.col("reading_time")).alias("reading_date")).distinct()
            refresh_days(spark, hourly_path, daily_path, days, granularity)

    run_drain_stream(stream, staging, rejects, checkpoint, on_drain=merge)


def read_hourly(spark: SparkSession, hourly_path: str) -> DataFrame:
    return hourly_table(spark, hourly_path).read().select(*HOURLY_COLUMNS)


def _upsert_folder(spark: SparkSession, folder: str, with_daily: bool) -> str:
    """Build the facts from staging and merge the log into them; returns the folder they are in."""
    run = new_run_dir(spark, "hourly-upsert")
    city_dim = read_table(spark, folder, "city_dim")
    staging = staging_table(spark, f"{run}/staging", [table_path(folder, "weather_staging")])
    create_hourly_with_positions(staging.read(), city_dim, f"{run}/hourly")
    daily_path = f"{run}/daily" if with_daily else None
    if with_daily:
        create_daily(spark, f"{run}/hourly", daily_path)
    upsert_stream(spark, log_stream(spark, table_path(folder, "weather_messages")), city_dim, staging,
                  rejects_table(spark, f"{run}/rejects"), f"{run}/hourly", f"{run}/checkpoint", daily_path=daily_path)
    return run


def upsert_hourly_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly fact kept current from the message log stream; returns it after the stream stops."""
    return read_hourly(spark, f"{_upsert_folder(spark, folder, False)}/hourly")


def upsert_daily_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """The daily fact kept current from the message log stream; returns it after the stream stops."""
    return daily_table(spark, f"{_upsert_folder(spark, folder, True)}/daily").read()
