"""Consecutive numbering and ranking without moving all rows into one task.

A window with no partitioning (or partitioned by a key that holds a large
share of rows) sends those rows to a single task.  Here rows are range
partitioned by (groups, order) into chunks, the rows of each (group, chunk)
are counted into a small table, prefix sums of those counts give each chunk
its starting number, and rows are numbered inside their chunk.  A hot group
spreads over many chunks; the only per-group work is on the count table,
which has one row per (group, chunk); joining it back clusters rows by
(group, chunk), the partitioning the in-chunk numbering needs anyway.  Equal
ordering values always land in the same chunk, so ranks with ties are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.session import work_dir


def number_rows(df: DataFrame, order: list[Column], groups: list[str] = (), name: str = "n",
                method: str = "row_number", chunks: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` within each of ``groups`` (all rows when empty).

    ``method`` is ``row_number`` (consecutive) or ``rank`` (ties share a
    number and the next is skipped).  The chunked rows are checkpointed so
    both passes see the same chunks.
    """
    if method not in ("row_number", "rank"):
        raise ValueError(f"unknown method {method!r}")
    groups = list(groups)
    spark = df.sparkSession
    work_dir(spark)
    if chunks is None:
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
        chunks = min(shuffle, max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))
    n = chunks
    keys = [F.col(g) for g in groups] + list(order)
    chunked = df.repartitionByRange(n, *keys).withColumn("_chunk", F.spark_partition_id()).checkpoint(eager=True)
    sizes = chunked.groupBy(*groups, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1) if groups \
        else Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "_chunk", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    local_fn = F.row_number() if method == "row_number" else F.rank()
    local = local_fn.over(Window.partitionBy(*groups, "_chunk").orderBy(*order))
    return (chunked.join(starts, [*groups, "_chunk"])
            .withColumn(name, (F.col("_start") + local).cast("bigint"))
            .drop("_chunk", "_start"))
