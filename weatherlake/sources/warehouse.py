"""The warehouse on Parquet: fact tables published together or not at all.

Layout under a warehouse folder::

    runs/<run_id>/hourly/    hourly fact of one rebuild
    runs/<run_id>/daily/     daily fact of the same rebuild
    published/               one row per published run

A rebuild writes both facts into a new run folder, checks them there, and only
then appends its row to ``published``.  Readers take the latest published run,
so a failed or half-written rebuild leaves the previous facts in place.  A run
that replaces the daily fact alone lists where the hourly fact lies.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlake import schemas

logger = logging.getLogger(__name__)

MANIFEST = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("hourly_rows", T.LongType()),
    T.StructField("daily_rows", T.LongType()),
    T.StructField("hourly_path", T.StringType()),
])

#: The run that holds the empty facts of a new warehouse.
FIRST_RUN = "empty"


class FactCheckFailed(RuntimeError):
    """Raised when facts break a declared constraint; nothing is published."""

    def __init__(self, violations: list[str]):
        super().__init__("facts not published: " + "; ".join(violations))
        self.violations = violations


@dataclass
class PublishedRun:
    run_id: str
    hourly_path: str
    daily_path: str
    rows_written: dict[str, int] = field(default_factory=dict)


def read_or_create(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; an empty one with ``schema`` is created when absent."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_counted(df: DataFrame, path: str, mode: str = "error", partition_by=None, sort_by=()) -> int:
    """Write ``df`` as Parquet and return the rows written, counted during the write.

    ``sort_by`` orders rows within each file, so row-group statistics prune
    filters on those columns.
    """
    obs = Observation()
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def create_tables(spark: SparkSession, warehouse: str) -> None:
    """Create the publication list and empty hourly and daily facts if there are none yet."""
    if latest_run(spark, warehouse) is None:
        first = f"{warehouse}/runs/{FIRST_RUN}"
        spark.createDataFrame([], schemas.HOURLY).write.mode("ignore").parquet(f"{first}/hourly")
        spark.createDataFrame([], schemas.DAILY).write.mode("ignore").parquet(f"{first}/daily")
        _list_run(spark, warehouse, FIRST_RUN, 0, 0)


def _list_run(spark: SparkSession, warehouse: str, run_id: str, hourly_rows: int | None, daily_rows: int,
              hourly_path: str | None = None) -> None:
    """Publish a written run: from now on readers take it."""
    (spark.createDataFrame([(run_id, None, hourly_rows, daily_rows, hourly_path)], MANIFEST)
     .withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(f"{warehouse}/published"))


def _fact_check_counts(df: DataFrame, key: tuple[str, ...], city_dim: DataFrame):
    """Null keys, repeated key values and rows with unknown cities of one fact, in one aggregation.

    Rows are grouped by key first (map-side partial counts), the groups are
    joined to the dimension's ids (broadcast by Spark while the dimension is
    under its broadcast threshold), and one global aggregation counts all three.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    ids = city_dim.select("city_id").distinct().withColumn("_known", F.lit(True))
    any_null = None
    for k in key:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    joined = per_key.join(ids, "city_id", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("null_key_rows"),
        F.count_if(~any_null & (F.col("_n") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("city_id").isNotNull() & F.col("_known").isNull(), F.col("_n"))), F.lit(0))
        .alias("orphan_rows"),
    ).first()


def fact_violations(hourly: DataFrame, daily: DataFrame, city_dim: DataFrame) -> list[str]:
    """Broken constraints of a pair of facts: required keys, unique keys, city references."""
    found = []
    for name, df, key in (("hourly", hourly, ("city_id", "reading_time")), ("daily", daily, ("city_id", "reading_date"))):
        c = _fact_check_counts(df, key, city_dim)
        if c.null_key_rows:
            found.append(f"{name}: {c.null_key_rows} rows with a null key")
        if c.repeated_keys:
            found.append(f"{name} key {','.join(key)}: {c.repeated_keys} repeated values")
        if c.orphan_rows:
            found.append(f"{name}: {c.orphan_rows} rows whose city is missing from the dimension")
    return found


def publish_facts(spark: SparkSession, warehouse: str, hourly: DataFrame, daily: DataFrame, city_dim: DataFrame,
                  daily_from_written_hourly=None) -> PublishedRun:
    """Write both facts to a new run, check them, then publish the run.

    ``daily_from_written_hourly``, when given, builds the daily fact from the
    hourly fact as written, so the hourly rows are computed once.
    """
    create_tables(spark, warehouse)
    run_id = f"{uuid.uuid4().hex[:16]}"
    run = PublishedRun(run_id, f"{warehouse}/runs/{run_id}/hourly", f"{warehouse}/runs/{run_id}/daily")
    run.rows_written["hourly"] = write_counted(hourly, run.hourly_path, sort_by=("city_id", "reading_time"))
    written_hourly = spark.read.schema(hourly.schema).parquet(run.hourly_path)
    if daily_from_written_hourly is not None:
        daily = daily_from_written_hourly(written_hourly)
    run.rows_written["daily"] = write_counted(daily, run.daily_path, sort_by=("city_id", "reading_date"))
    written_daily = spark.read.schema(daily.schema).parquet(run.daily_path)
    violations = fact_violations(written_hourly, written_daily, city_dim)
    if violations:
        raise FactCheckFailed(violations)
    _list_run(spark, warehouse, run_id, run.rows_written["hourly"], run.rows_written["daily"])
    logger.info("published run %s: %d hourly and %d daily rows", run_id, run.rows_written["hourly"],
             run.rows_written["daily"])
    return run


def replace_daily(spark: SparkSession, warehouse: str, daily: DataFrame, hourly_path: str) -> DataFrame:
    """Put ``daily`` in place of all rows of the daily fact, beside the hourly fact at ``hourly_path``; returns it as stored."""
    create_tables(spark, warehouse)
    run_id = uuid.uuid4().hex[:16]
    path = f"{warehouse}/runs/{run_id}/daily"
    rows = write_counted(daily, path, sort_by=("city_id", "reading_date"))
    _list_run(spark, warehouse, run_id, None, rows, hourly_path)
    return spark.read.schema(schemas.DAILY).parquet(path)


def latest_run(spark: SparkSession, warehouse: str):
    """The newest published run's row, or None."""
    manifest = read_or_create(spark, f"{warehouse}/published", MANIFEST)
    return manifest.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()


def hourly_path(warehouse: str, run) -> str:
    """Where the hourly fact of a listed run lies."""
    return run.hourly_path or f"{warehouse}/runs/{run.run_id}/hourly"


def read_facts(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Hourly and daily facts of the latest published run (empty before the first)."""
    run = latest_run(spark, warehouse)
    if run is None:
        return spark.createDataFrame([], schemas.HOURLY), spark.createDataFrame([], schemas.DAILY)
    return (spark.read.schema(schemas.HOURLY).parquet(hourly_path(warehouse, run)),
            spark.read.schema(schemas.DAILY).parquet(f"{warehouse}/runs/{run.run_id}/daily"))


def register_fact_views(spark: SparkSession, warehouse: str, hourly_view: str = "fact_weather_hourly",
                        daily_view: str = "fact_weather_daily") -> None:
    """Register the latest published facts as temporary views, for ``spark.sql``."""
    hourly, daily = read_facts(spark, warehouse)
    hourly.createOrReplaceTempView(hourly_view)
    daily.createOrReplaceTempView(daily_view)

