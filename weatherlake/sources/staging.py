"""The append-only staging table and the rejects table on Parquet.

A table is read from its existing files plus its own append folder, always
with the declared schema.  Appends to staging are partitioned by message
partition and sorted by offset, so a drain's position predicates prune whole
folders and row groups.  Parquet has no unique index, so each table allows
one writer at a time; idempotence comes from anti-joins on message position
before every append.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlake import schemas
from weatherlake.sources.tables import table_path


class AppendOnlyTable:
    """Parquet table made of read-only ``base_paths`` and an ``append_path`` this process writes."""

    def __init__(self, spark: SparkSession, schema: T.StructType, append_path: str, base_paths=(),
                 partition_by=(), sort_by=()):
        self.spark = spark
        self.schema = schema
        self.append_path = append_path
        self.base_paths = list(base_paths)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        writer = spark.createDataFrame([], schema).write.mode("ignore")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(append_path)

    def _read_appended(self) -> DataFrame:
        """The append folder in the declared column order; partition columns come from folder names."""
        data = T.StructType([f for f in self.schema.fields if f.name not in self.partition_by])
        df = self.spark.read.schema(data).parquet(self.append_path)
        columns = []
        for f in self.schema.fields:
            c = F.col(f.name) if f.name in df.columns else F.lit(None)
            columns.append(c.cast(f.dataType).alias(f.name))
        return df.select(*columns)

    def read(self) -> DataFrame:
        parts = [self.spark.read.schema(self.schema).parquet(p) for p in self.base_paths]
        parts.append(self._read_appended())
        return reduce(DataFrame.unionByName, parts)

    def append(self, rows: DataFrame) -> None:
        rows = rows.select(*[f.name for f in self.schema.fields])
        if self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        if self.partition_by or self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.append_path)


def staging_table(spark: SparkSession, append_path: str, base_paths=()) -> AppendOnlyTable:
    return AppendOnlyTable(spark, schemas.STAGING, append_path, base_paths,
                           partition_by=("kafka_partition",), sort_by=("kafka_offset",))


def rejects_table(spark: SparkSession, append_path: str, base_paths=()) -> AppendOnlyTable:
    return AppendOnlyTable(spark, schemas.REJECTS, append_path, base_paths)


def dimension_table(spark: SparkSession, folder: str, warehouse: str) -> AppendOnlyTable:
    """The cities of ``folder`` and those added in ``warehouse``."""
    return AppendOnlyTable(spark, schemas.CITY_DIM, f"{warehouse}/dimension", [table_path(folder, "city_dim")])
