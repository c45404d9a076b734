"""A board of current conditions: each city's latest reading, kept up to date while messages stream in.

The stream's state is one row per city, the reading with the latest local time
so far; among readings of one time, the one with the highest message offset,
then partition.  A late reading about an earlier time loses against it, however
late it comes, so no watermark is needed and neither order nor redelivery
matters.  A city that holds a large share of the messages is reduced within
each task before the state sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake import schemas
from weatherlake.operators.cleaning import POSITION_COLUMNS, categorize, fill_defaults, hourly_candidates
from weatherlake.operators.messages import decode_messages, staging_rows
from weatherlake.session import new_run_dir
from weatherlake.sources.tables import read_table, table_path
from weatherlake.sources.versions import VersionedTable
from weatherlake.streaming.staging_stream import log_stream


def board_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored board; a reader always finds a whole one, that of the last finished micro-batch."""
    return VersionedTable(spark, path, schemas.HOURLY)


def latest_readings(messages: DataFrame, city_dim: DataFrame) -> DataFrame:
    """The latest complete reading of each known city, from a table or a stream of messages."""
    valid = decode_messages(messages).where(F.col("reject_reason").isNull())
    readings = categorize(fill_defaults(hourly_candidates(staging_rows(valid), city_dim)))
    order = ["reading_time", *reversed(POSITION_COLUMNS)]
    values = [c for c in schemas.HOURLY_COLUMNS if c not in ("city_id", "reading_time")]
    latest = readings.groupBy("city_id").agg(F.max(F.struct(*order, *values)).alias("latest"))
    return latest.select("city_id", "latest.reading_time", *[f"latest.{c}" for c in values])


def run_board_stream(stream: DataFrame, city_dim: DataFrame, board: VersionedTable, checkpoint: str) -> None:
    """Replace ``board`` after each micro-batch, until the available messages are processed."""
    query = (
        latest_readings(stream, city_dim).writeStream.outputMode("complete")
        .foreachBatch(lambda rows, _batch_id: board.replace(rows))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def live_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The board after streaming the folder's whole message log."""
    run = new_run_dir(spark, "live-board")
    board = board_table(spark, f"{run}/board")
    stream = log_stream(spark, table_path(folder, "weather_messages"))
    run_board_stream(stream, read_table(spark, folder, "city_dim"), board, f"{run}/checkpoint")
    return board.read()
