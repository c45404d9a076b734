"""Chunked numbering against a plain sort, including a group holding most rows and ties."""

import random

from pyspark.sql import functions as F

from weatherlake.operators.numbering import number_rows


def test_row_numbers_per_group_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [(0 if rng.random() < 0.7 else rng.randint(1, 5), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = {r.id: r.n for r in number_rows(df, [F.col("v"), F.col("id")], ["g"], chunks=16).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), start=1):
            want[r[2]] = i
    assert got == want


def test_rank_with_ties_descending(spark):
    values = [5.0, 3.0, 5.0, 1.0, 3.0, 3.0, 0.0, 0.0, 9.5] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r.id: r.n for r in number_rows(df, [F.col("v").desc()], method="rank", chunks=5).collect()}
    assert got == {i: 1 + sum(x > v for x in values) for i, v in enumerate(values)}
