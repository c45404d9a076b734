"""The live board, the daily upsert and replaced tables: batch sizes, order, restarts and crashes change nothing."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_python
from weatherlake.sources.tables import read_log, read_table
from weatherlake.sources.versions import VersionedTable
from weatherlake.streaming import live_board
from weatherlake.streaming.staging_stream import log_stream


def _plain_board(folder):
    messages = plain_python.new_staged_messages(pq.read_table(f"{folder}/weather_messages.parquet").to_pylist(), [])
    latest = {}
    positions = {(m["kafka_partition"], m["kafka_offset"]): m for m in messages}
    dim = pq.read_table(f"{folder}/city_dim.parquet").to_pylist()
    for row in plain_python.hourly_fact(list(positions.values()), dim):
        if row[0] not in latest or row[1] > latest[row[0]][1]:
            latest[row[0]] = row
    return sorted(latest.values())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_board_holds_the_latest_reading_of_each_city(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert sorted(tuple(r) for r in live_board.live_conditions(spark, folder).collect()) == _plain_board(folder)


def test_board_over_shuffled_batches_and_restarts(spark, sf001, tmp_path):
    log, dim = str(tmp_path / "log"), read_table(spark, sf001, "city_dim")
    board = live_board.board_table(spark, str(tmp_path / "board"))
    parts = read_log(spark, sf001).orderBy(F.rand(7)).withColumn("part", F.expr("int(rand(8) * 3)")).cache()
    for part in range(3):  # each start goes on from the checkpoint with what has arrived since
        fresh = parts.where(F.col("part") == part).drop("part")
        fresh.unionByName(fresh.limit(20)).coalesce(1).write.mode("append").parquet(log)
        live_board.run_board_stream(log_stream(spark, log, 1), dim, board, str(tmp_path / "checkpoint"))
        assert board.read().count() > 0
    assert sorted(tuple(r) for r in board.read().collect()) == _plain_board(sf001)


def test_rows_written_but_not_listed_leave_the_table_as_it_was(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "n int, part string")
    table = VersionedTable(spark, str(tmp_path / "table"), rows.select("n").schema, "part")
    assert table.read().collect() == []
    table.replace(rows)
    listed = VersionedTable._versions

    def stopped(_table):
        raise RuntimeError("stopped")

    monkeypatch.setattr(VersionedTable, "_versions", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        table.replace(rows.where("part = 'b'").withColumn("n", F.col("n") + 10))
    monkeypatch.setattr(VersionedTable, "_versions", listed)
    assert sorted(r.n for r in table.read().collect()) == [1, 2, 3]
    table.replace(rows.where("n = 3"))
    assert sorted(r.n for r in table.read().collect()) == [1, 3] and [r.n for r in table.read(["b"]).collect()] == [3]
