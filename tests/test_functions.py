"""Column functions on edge-case inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from weatherlake.functions.json import json_integer, json_member, json_number, json_string, strict_json_object
from weatherlake.functions.readings import (
    parse_payload,
    parse_reading_time,
    round_half_away,
    utc_date,
    utc_iso_string,
    weather_category,
    zero_if_missing,
)


def test_weather_category_every_code(spark):
    codes = list(range(-1, 101)) + [None]
    df = spark.createDataFrame([(c,) for c in codes], "code int")
    got = {r.code: r.c for r in df.select("code", weather_category(F.col("code")).alias("c")).collect()}
    assert got == {c: plain_python.category(c) for c in codes}


def test_reading_time_formats(spark):
    cases = {
        "2024-02-30T01:00": None,
        "2024-01-01T10:15+09:00": None,
        "2024-01-01T10:15:00+09:00": None,
        "2024-01-01T10:15:30": dt.datetime(2024, 1, 1, 10, 15, 30),
        "2024-01-01T10:15": dt.datetime(2024, 1, 1, 10, 15),
        "2024-01-01": dt.datetime(2024, 1, 1),
        "2024-03-10T02:30": dt.datetime(2024, 3, 10, 2, 30),
        " 2024-01-01": None,
        "2024-01-01T10:15\n": None,
        "not-a-time": None,
        "2024-01-01 10:15": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_reading_time(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_reading_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T02:30",)], "s string")
        assert df.select(parse_reading_time(F.col("s"))).first()[0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("value,expected", [(1.005, 1.01), (2.675, 2.68), (-0.125, -0.13), (0.0, 0.0), (10.666666, 10.67)])
def test_round_half_away(spark, value, expected):
    assert spark.range(1).select(round_half_away(F.lit(value))).first()[0] == expected


def test_payload_mistyped_fields_become_null(spark):
    # made-up payloads for the test
    texts = ['{"city_name":"A","time":"2024-01-01T00:00","temperature_2m":"12.5","weather_code":61.0,"wind_speed_10m":3,"source":"x"}',
             '{"city_name":"A","time":"2024-01-01T00:00","temperature_2m":12,"weather_code":61,"precipitation":true}']
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(parse_payload(F.col("s")).alias("p")).select("p.*").collect()
    assert (rows[0].temperature_2m, rows[0].weather_code, rows[0].wind_speed_10m) == (None, None, 3.0)
    assert (rows[1].temperature_2m, rows[1].weather_code, rows[1].precipitation) == (12.0, 61, None)


def test_fill_defaults_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (2.5,)], "x double")
    assert [r[0] for r in df.select(zero_if_missing(F.col("x"))).collect()] == [0.0, 0.0, 2.5]


def test_strict_json_object(spark):
    # made-up message texts for the test
    cases = {
        '{"a":1}': True, ' {"a":1} \n': True, '{"a":"x}"}': True,
        '{"a":1} x': False, '{"a":1}{"b":2}': False, '{"a":1}]': False, '{"a":1}}': False, '{"a":1},1': False,
        '{"a":NaN}': False, '{"a":Infinity}': False, '[1]': False, '3': False, '{oops': False, '': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", strict_json_object(F.col("s")).isNotNull().alias("ok")).collect()}
    assert got == cases


def test_json_types(spark):
    df = spark.createDataFrame([('{"s":"12.5","i":61,"f":61.0,"e":1e2,"n":null,"b":true,"big":99999999999}',)], "t string")
    o = strict_json_object(F.col("t"))
    row = df.select(
        json_number(json_member(o, "$.s")).alias("s"), json_number(json_member(o, "$.i")).alias("i"),
        json_integer(json_member(o, "$.f")).alias("f"), json_number(json_member(o, "$.e")).alias("e"),
        json_number(json_member(o, "$.n")).alias("n"), json_string(json_member(o, "$.b")).alias("b"),
        json_integer(json_member(o, "$.big")).alias("big"), json_integer(json_member(o, "$.i")).alias("ii"),
        json_member(o, "$.missing").isNull().alias("missing"), json_member(o, "$.n").isNull().alias("null_present"),
    ).first()
    assert tuple(row) == (None, 61.0, None, 100.0, None, None, None, 61, True, False)


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.sql("SELECT TIMESTAMP'2024-02-14 19:27:51.655297' AS ts")
        row = df.select(utc_iso_string(F.col("ts")), utc_date(F.col("ts"))).first()
        assert tuple(row) == ("2024-02-14T10:27:51.655297+00:00", dt.date(2024, 2, 14))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_hour_start_is_zone_free(spark):
    from weatherlake.functions.readings import hour_start, hours_later

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:15.5' AS t")
        row = df.select(hour_start(F.col("t")).alias("h"), hours_later(F.col("t"), 1).alias("n")).first()
        assert row.h == dt.datetime(2024, 3, 10, 2, 0) and row.n == dt.datetime(2024, 3, 10, 3, 30, 15, 500000)
        assert dict(df.select(hour_start(F.col("t"))).dtypes).popitem()[1] == "timestamp_ntz"
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_spread_only_widens_narrow_inputs(spark):
    from weatherlake.sources.tables import spread

    narrow = spark.range(100).coalesce(1)
    wide = spark.range(0, 100, 1, 16)
    target = spark.sparkContext.defaultParallelism
    assert spread(narrow).rdd.getNumPartitions() == target
    if target <= 16:
        assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))


def test_payload_texts_of_another_json_type_are_null(spark):
    payloads = ['{"city_name": 123, "time": "2024-01-01", "weather_code": 3}', '{"city_name": ["a"], "time": 5}',
                '{"city_name": "Lundmoor", "time": null}', "{oops", None]
    df = spark.createDataFrame([(p,) for p in payloads], "s string").select(F.inline(F.array(parse_payload(F.col("s")))))
    assert [(r.city_name, r.time, r.weather_code) for r in df.collect()] == [
        (None, "2024-01-01", 3), (None, None, None), ("Lundmoor", None, None), (None, None, None), (None, None, None)]
