"""The staging drain as a Structured Streaming query.

The log is read as a stream from its earliest offset; each micro-batch runs
the batch drain (anti-join on position, validity split, append).  The query
keeps one checkpoint per consumer, processes what is available and stops
(``availableNow``).  Because every append is preceded by an anti-join against
what is already staged or rejected, a replayed micro-batch, a restart from the
checkpoint or a fresh checkpoint adds no rows.  No watermark is used: a
reading about any past time is accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weatherlake import schemas
from weatherlake.plans.staging import Drain, drain_log
from weatherlake.session import new_run_dir
from weatherlake.sources.staging import AppendOnlyTable, rejects_table, staging_table
from weatherlake.sources.tables import table_path


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log stored at ``path``, one Parquet file or a folder of part files, read as a stream."""
    reader = spark.readStream.schema(schemas.MESSAGE_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams a plain path only if it is a folder; a pattern that matches just this path may also be a file.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_drain_stream(
    stream: DataFrame,
    staging: AppendOnlyTable,
    rejects: AppendOnlyTable,
    checkpoint: str,
    on_drain: Callable[[Drain, DataFrame], None] | None = None,
) -> None:
    """Drain ``stream`` into ``staging`` until the available messages are consumed.

    ``on_drain`` gets each drain's result and the batch of messages it drained.
    """

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        drained = drain_log(batch, staging, rejects)
        if on_drain is not None:
            on_drain(drained, batch)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_stage_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's message log into staging; returns the whole staging table afterwards."""
    run = new_run_dir(spark, "staging-stream")
    staging = staging_table(spark, f"{run}/staging", [table_path(folder, "weather_staging")])
    rejects = rejects_table(spark, f"{run}/rejects")
    stream = log_stream(spark, table_path(folder, "weather_messages"))
    run_drain_stream(stream, staging, rejects, f"{run}/checkpoint")
    return staging.read()
