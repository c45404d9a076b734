"""Intermediate tables in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weatherlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    The table outlives lost executors, is computed once however often it is
    read, and tells the optimizer its true size, so a later join broadcasts it
    only while it is under the session's broadcast threshold.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
