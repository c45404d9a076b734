"""Tables whose parts are replaced whole: readers see the old rows of a part or the new ones, never a mixture.

Layout under the table's folder::

    data/<id>/      the rows of one replacement, by part
    versions/       which replacement holds the current rows of each part

New rows are written beside the old ones and only then listed, in one file.  A
job that dies before leaves the table as it was.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlake.sources.warehouse import read_or_create

VERSIONS = T.StructType([
    T.StructField("part", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
])


class VersionedTable:
    """A table of ``schema`` at ``path``, divided by the values of ``part_column``, a date, or not at all.

    There is one listed row per part and replacement, so a calendar period is a
    good part and a key with many values is not.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part_column: str | None = None):
        self.spark, self.path, self.schema, self.part_column = spark, path, schema, part_column

    def _versions(self) -> DataFrame:
        return read_or_create(self.spark, f"{self.path}/versions", VERSIONS)

    def exists(self) -> bool:
        """Whether anything was ever stored, no rows included."""
        return not self._versions().isEmpty()

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """The current rows of ``parts``, or of all."""
        latest = self._versions().groupBy("part").agg(F.max_by("path", "version").alias("path"))
        if parts is not None:
            latest = latest.where(F.col("part").isin([str(p) for p in parts]))
        paths = [r.path for r in latest.collect()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of all rows of the parts they belong to; without parts, of the whole table."""
        data = f"{self.path}/data/{uuid.uuid4().hex}"
        columns = [f.name for f in self.schema.fields]
        if self.part_column is None:
            rows.select(*columns).write.parquet(data)
            written = {"": data}
        else:
            # Adaptive execution splits a large part over several tasks and joins small ones.
            rows.select(*columns, self.part_column).hint("rebalance", self.part_column).write.partitionBy(self.part_column).parquet(data)
            part = T.StructType([T.StructField(self.part_column, T.StringType())])
            found = self.spark.read.schema(T.StructType([*self.schema.fields, *part.fields])).parquet(data)
            written = {r[0]: f"{data}/{self.part_column}={r[0]}" for r in found.select(self.part_column).distinct().collect()}
        number = (self._versions().agg(F.max("version")).first()[0] or 0) + 1
        listed = self.spark.createDataFrame([(p, number, path) for p, path in written.items()], VERSIONS)
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
