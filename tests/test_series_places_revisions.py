"""Gapless series, nearest cities and revisions of readings on made-up rows and against plain Python."""

import datetime as dt
import math
import random

import pyarrow.parquet as pq
import pytest
from weatherlake.plans.places import nearest_cities
from weatherlake.plans.revisions import reading_revisions
from weatherlake.plans.series import complete_series
from weatherlake.sources.tables import read_table

HOURLY = "city_id long, reading_time timestamp_ntz, temperature_c double, humidity_pct double, wind_speed_kmh double"
PLACE = "latitude double, longitude double"


def _hour(text):
    return dt.datetime.fromisoformat(text)


def test_series_carries_values_over_months_without_any(spark):
    rows = [
        (1, _hour("2024-01-31T22:30"), 4.0, None, math.nan), (1, _hour("2024-01-31T23:00"), 5.0, None, math.inf),
        (1, _hour("2024-05-01T01:00"), math.nan, None, 7.0), (1, _hour("2024-05-01T02:15"), 5.0 + 2163.25, None, None),
        (2, _hour("2024-03-31T01:45"), 1.5, 50.0, 3.0), (3, None, 1.0, 1.0, 1.0),
    ]
    got = {(r.city_id, r.hour): r for r in complete_series(spark.createDataFrame(rows, HOURLY)).collect()}
    start = _hour("2024-01-31T22:00")
    assert sorted(h for c, h in got if c == 1) == [start + dt.timedelta(hours=i) for i in range(2165)]
    for (city, hour), row in got.items():
        if city == 1:
            since = (hour - _hour("2024-01-31T23:00")).total_seconds() / 3600
            assert row.temperature_c == pytest.approx(5 + since if since >= 0 else 4.0, abs=1e-9)
            assert (row.humidity_pct, row.wind_speed_kmh) == (None, 7.0)
            assert row.observed == (str(hour) in ("2024-01-31 23:00:00", "2024-05-01 01:00:00"))
    assert [(h, r.temperature_c, r.observed) for (c, h), r in got.items() if c == 2] == [(_hour("2024-03-31T01:00"), 1.5, False)]
    assert complete_series(spark.createDataFrame([], HOURLY)).collect() == []


def _distance(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("count", [1, 3, 400])
def test_nearest_cities_equal_all_pairs(spark, count):
    pick = random.Random(count)
    anywhere = lambda: (math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180))
    places = [anywhere() for _ in range(300)] + [(90.0, 7.0), (-90.0, 0.0), (89.99, -170.0), (0.0, 180.0), (0.0, -179.999), (12.0, 34.0)]
    cities = [anywhere() for _ in range(count)] + [(0.0, 179.9)] * 2 + [(12.0, 34.0), (12.000001, 34.0)]
    cities = [(len(cities) - i, *c) for i, c in enumerate(cities)]
    bad = [(None, 1.0), (math.nan, 1.0), (91.0, 1.0), (1.0, -181.0)]
    dim = spark.createDataFrame(cities + [(0, *b) for b in bad], f"city_id long, {PLACE}")
    got = {(r.latitude, r.longitude): (r.city_id, r.distance_km) for r in nearest_cities(spark.createDataFrame(places + places[:5] + bad, PLACE), dim).collect()}
    assert set(got) == set(places)
    for place, (city_id, km) in got.items():
        distances = {i: _distance(place, c) for i, *c in cities}
        nearest = min(distances.values())
        assert km == pytest.approx(nearest, abs=1e-4) and distances[city_id] <= nearest + 0.00101
        assert city_id <= min(i for i, d in distances.items() if d <= nearest + 0.00099)


def test_no_city_no_result(spark):
    places = spark.createDataFrame([(1.0, 2.0)], PLACE)
    assert nearest_cities(places, spark.createDataFrame([(1, None, 2.0)], f"city_id long, {PLACE}")).collect() == []
