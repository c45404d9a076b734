"""Which values of a reading were in force when, as corrections landed in staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.operators.cleaning import categorize, fill_defaults, hourly_candidates, latest_first
from weatherlake.schemas import HOURLY_COLUMNS
from weatherlake.sources.tables import read_staging, read_table

REVISION_COLUMNS = (*HOURLY_COLUMNS[:2], "revision", "valid_from", "valid_to", *HOURLY_COLUMNS[2:])


def revise_readings(staging: DataFrame, city_dim: DataFrame) -> DataFrame:
    """One row per staged reading that was ever in force, with its period and number.

    A reading holds from its landing until one with a higher message position
    lands, which may have been before it: then it never held.  The end is a
    running minimum over landing times from the highest position down.  The
    revisions still in force are the hourly fact that a rebuild would write.
    """
    readings = hourly_candidates(staging, city_dim, keep=("ingested_at",)).withColumnRenamed("ingested_at", "valid_from")
    reading = Window.partitionBy("city_id", "reading_time")
    overruling = reading.orderBy(*latest_first()).rowsBetween(Window.unboundedPreceding, -1)
    held = readings.withColumn("valid_to", F.min("valid_from").over(overruling)).where(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    )
    numbered = held.withColumn("revision", F.row_number().over(reading.orderBy("valid_from")))
    return categorize(fill_defaults(numbered)).select(*REVISION_COLUMNS)


def reading_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The history of every reading, to explain what reports made earlier were based on."""
    return revise_readings(read_staging(spark, folder), read_table(spark, folder, "city_dim"))
