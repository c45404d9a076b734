"""Draining the log by stored ranges of consumed offsets, so that a drain need not read staged rows.

A consumed position is one whose message was staged or rejected.  Ranges are
stored cut at every ``BLOCK`` offsets.  A block is what one task works on, so a
log partition of any length, with any number of gaps, spreads over many tasks;
only pieces at the edges of blocks are joined across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlake.operators.messages import decode_messages, distinct_positions, offset_ranges, reject_rows, staging_rows
from weatherlake.plans.staging import staged_positions
from weatherlake.session import new_run_dir
from weatherlake.sources.staging import AppendOnlyTable, rejects_table, staging_table
from weatherlake.sources.tables import read_log, table_path
from weatherlake.sources.versions import VersionedTable

BLOCK = 1 << 16

RANGES = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("staged_messages", T.LongType()),
    T.StructField("rejected_messages", T.LongType()),
])
STARTED = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
])


def position_ranges(positions: DataFrame, staged: Column) -> DataFrame:
    """A range of its own for every row of ``positions(msg_partition, msg_offset, ...)``."""
    return positions.select(
        F.col("msg_partition").alias("kafka_partition"), F.col("msg_offset").alias("first_offset"),
        F.col("msg_offset").alias("last_offset"), staged.cast("long").alias("staged_messages"),
        (~staged).cast("long").alias("rejected_messages"),
    )


def _joined(ranges: DataFrame, *within: str) -> DataFrame:
    """Disjoint ``ranges`` with those joined that follow on each other and have the same ``within``."""
    order = Window.partitionBy(*within).orderBy("first_offset")
    follows = F.lag("last_offset").over(order) == F.col("first_offset") - 1
    runs = ranges.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(order))
    return runs.groupBy(*within, "_run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("staged_messages").alias("staged_messages"), F.sum("rejected_messages").alias("rejected_messages"),
    ).select(*RANGES.names)


def join_in_blocks(ranges: DataFrame) -> DataFrame:
    """Disjoint ``ranges``, none of which crosses a block's edge, joined within their blocks."""
    return _joined(ranges.withColumn("_block", F.floor(F.col("first_offset") / BLOCK)), "kafka_partition", "_block")


def longest_ranges(pieces: DataFrame) -> DataFrame:
    """The unbroken ranges that ``pieces`` joined in their blocks make up."""
    at_edge = (F.col("first_offset") % BLOCK == 0) | (F.col("last_offset") % BLOCK == BLOCK - 1)
    return _joined(pieces.where(at_edge), "kafka_partition").unionByName(pieces.where(~at_edge))


def not_consumed(messages: DataFrame, pieces: DataFrame) -> DataFrame:
    """The rows of ``messages(msg_partition, msg_offset, ...)`` whose position lies in none of the ``pieces``.

    Messages and ranges of a block are put in order of offset together, so the
    work doesn't grow with the number of ranges per message.
    """
    both = messages.select(
        F.col("msg_partition").alias("p"), F.col("msg_offset").alias("at"), F.lit(None).cast("long").alias("to"),
        F.struct("*").alias("message"),
    ).unionByName(
        pieces.select(F.col("kafka_partition").alias("p"), F.col("first_offset").alias("at"), F.col("last_offset").alias("to")),
        allowMissingColumns=True,
    )
    order = Window.partitionBy("p", F.floor(F.col("at") / BLOCK)).orderBy("at")
    covered = F.coalesce(F.max("to").over(order) >= F.col("at"), F.lit(False))
    return both.withColumn("covered", covered).where(F.col("message").isNotNull() & ~F.col("covered")).select("message.*")


class ConsumedOffsets:
    """The stored ranges at ``path``, and which part of the log an unfinished drain was working on."""

    def __init__(self, spark: SparkSession, path: str):
        self._pieces = VersionedTable(spark, f"{path}/ranges", RANGES)
        self._started = VersionedTable(spark, f"{path}/started", STARTED)

    def read(self) -> DataFrame:
        """One row per longest unbroken run of consumed offsets, with its staged and its rejected messages."""
        return longest_ranges(self._pieces.read())

    def _recovered(self, staging: AppendOnlyTable, rejects: AppendOnlyTable) -> DataFrame:
        """The pieces, with what a drain that was cut off had already written.

        Only then, and when there are no ranges yet, are staged rows read.
        """
        pieces = self._pieces.read()
        started = self._started.read().collect()
        if self._pieces.exists() and not started:
            return pieces
        staged = staged_positions(staging.read(), started).select("msg_partition", "msg_offset")
        rejected = staged_positions(rejects.read().withColumnsRenamed(
            {"msg_partition": "kafka_partition", "msg_offset": "kafka_offset"}), started).select("msg_partition", "msg_offset")
        rejected = rejected.join(staged, ["msg_partition", "msg_offset"], "left_anti")
        written = staged.withColumn("staged", F.lit(True)).union(rejected.withColumn("staged", F.lit(False)))
        found = not_consumed(written, pieces)
        self._pieces.replace(join_in_blocks(pieces.union(position_ranges(found, F.col("staged")))))
        return self._pieces.read()

    def drain(self, log: DataFrame, staging: AppendOnlyTable, rejects: AppendOnlyTable) -> DataFrame:
        """Stage the messages of ``log`` at positions not consumed yet, or reject them, and extend the ranges.

        Returns the new messages, decoded.  Nothing is staged twice, whether
        the log is drained again, in parts, or after a drain that was cut off.
        """
        pieces = self._recovered(staging, rejects)
        path = f"{new_run_dir(log.sparkSession, 'drain')}/new"
        decode_messages(not_consumed(distinct_positions(log), pieces)).write.parquet(path)
        new = log.sparkSession.read.parquet(path)
        self._started.replace(offset_ranges(log))
        valid = F.col("reject_reason").isNull()
        staging.append(staging_rows(new.where(valid)))
        rejects.append(reject_rows(new))
        self._pieces.replace(join_in_blocks(pieces.union(position_ranges(new, valid))))
        self._started.replace(self._started.read().limit(0))
        return new


def consumed_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the log and return the unbroken ranges of consumed offsets; what lies between them was lost or is still to come."""
    run = new_run_dir(spark, "staging")
    staging = staging_table(spark, f"{run}/staging", [table_path(folder, "weather_staging")])
    consumed = ConsumedOffsets(spark, f"{run}/consumed")
    consumed.drain(read_log(spark, folder), staging, rejects_table(spark, f"{run}/rejects"))
    return consumed.read()
