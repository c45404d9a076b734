"""JDBC connectors for deployments that keep staging and facts in a relational database.

Reads split the table over many tasks, so a large staging table is not read
by one.  Exports replace a table's rows and keep its definition and
constraints (``truncate``).  Both need the database's JDBC driver on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def position_ranges(bounds: list[tuple[int, int, int]], num_partitions: int) -> list[str]:
    """SQL conditions that cut topic partitions, given as (partition, first offset, last offset), into even ranges.

    Every staged message meets exactly one of them.  There is at least one
    range per topic partition, and about ``num_partitions`` in all.
    """
    total = sum(last - first + 1 for _, first, last in bounds)
    step = max(1, -(-total // num_partitions))
    return [f"kafka_partition = {p} AND kafka_offset >= {low} AND kafka_offset < {min(low + step, last + 1)}"
            for p, first, last in bounds for low in range(first, last + 1, step)]


def read_staging(spark: SparkSession, url: str, properties: dict, num_partitions: int,
                 table: str = "staging.weather_raw") -> DataFrame:
    """The staging table over JDBC, split by message position.

    Offsets rise by one within a topic partition, so equal ranges hold about
    equally many rows; ids don't, as they come from more than one numbering.
    """
    query = (f"(SELECT kafka_partition AS p, min(kafka_offset) AS lo, max(kafka_offset) AS hi FROM {table} "
             "GROUP BY kafka_partition) b")
    bounds = [(int(r.p), int(r.lo), int(r.hi)) for r in spark.read.jdbc(url, query, properties=properties).collect()]
    if not bounds:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, predicates=position_ranges(bounds, num_partitions), properties=properties)


def replace_rows(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Replace all rows of ``table`` with ``df``, keeping the table's definition (truncate, then insert)."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
     .options(**properties).mode("overwrite").save())
