"""Reading the warehouse's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherlake import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str, name: str = "weather_messages") -> DataFrame:
    """The message log, read with its declared schema."""
    return spark.read.schema(schemas.MESSAGE_LOG).parquet(table_path(folder, name))


def read_staging(spark: SparkSession, folder: str, name: str = "weather_staging") -> DataFrame:
    return spark.read.schema(schemas.STAGING).parquet(table_path(folder, name))


WEATHER_TABLES = ("city_dim", "location_list", "provider_responses", "weather_messages", "weather_staging",
                  "hourly_weather")


def register_views(spark: SparkSession, folder: str, names=WEATHER_TABLES) -> list[str]:
    """Register the folder's tables as temporary views under their names, for ``spark.sql``."""
    registered = []
    for name in names:
        reader = read_log if name == "weather_messages" else read_staging if name == "weather_staging" else None
        df = reader(spark, folder) if reader else read_table(spark, folder, name)
        df.createOrReplaceTempView(name)
        registered.append(name)
    return registered


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread round-robin over at least the cluster's parallelism when it has fewer partitions.

    A small file is one scan split, which would leave per-row work such as
    JSON parsing to a single task; large inputs already have many splits and
    pass through unchanged, and so does a stream.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df

