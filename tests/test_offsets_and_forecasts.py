"""Ranges of consumed offsets, errors of forecasts and single rebuild steps against plain Python."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import plain_python
from weatherlake import schemas
from weatherlake.plans import offsets
from weatherlake.plans.forecasts import forecast_accuracy
from weatherlake.session import new_run_dir
from weatherlake.sources.staging import rejects_table, staging_table
from weatherlake.sources.tables import read_log, read_table, table_path


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _ranges(staged, rejected):
    """Unbroken runs of the positions in two sets, with how many of each they hold."""
    found = []
    for partition, offset in sorted(staged | rejected):
        if not found or found[-1][0] != partition or found[-1][2] != offset - 1:
            found.append([partition, offset, offset, 0, 0])
        found[-1][2] = offset
        found[-1][3 if (partition, offset) in staged else 4] += 1
    return sorted(map(tuple, found))


def _consumed(folder):
    staged = {(r["kafka_partition"], r["kafka_offset"]) for r in _rows(folder, "weather_staging")}
    log = {(r["msg_partition"], r["msg_offset"]): r["msg_value"] for r in _rows(folder, "weather_messages")}
    new = {p: plain_python.message_reason(value) for p, value in log.items() if p not in staged}
    return staged | {p for p, reason in new.items() if reason is None}, {p for p, reason in new.items() if reason}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_ranges_match_plain_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = sorted(map(tuple, offsets.consumed_offset_ranges(spark, folder).collect()))
    assert got == _ranges(*_consumed(folder)) and got


def test_drains_in_parts_and_after_a_crash_give_the_same_ranges(spark, odd, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 8)
    run = new_run_dir(spark, "parts")
    staging = staging_table(spark, f"{run}/staging", [table_path(odd, "weather_staging")])
    rejects = rejects_table(spark, f"{run}/rejects")
    consumed = offsets.ConsumedOffsets(spark, f"{run}/consumed")
    log = read_log(spark, odd)
    want_staged, want_rejected = _consumed(odd)

    consumed.drain(log.where("msg_offset % 3 = 1"), staging, rejects)
    with monkeypatch.context() as crash:  # after the new rows are staged and before anything else is written
        crash.setattr(type(rejects), "append", lambda table, rows, append=type(rejects).append: (
            append(table, rows) if table is staging else (_ for _ in ()).throw(RuntimeError("executors lost"))))
        with pytest.raises(RuntimeError):
            consumed.drain(log.where("msg_offset % 3 = 0"), staging, rejects)
    consumed.drain(log.where("msg_offset % 3 <> 1"), staging, rejects)
    assert consumed.drain(log, staging, rejects).count() == 0

    assert sorted(map(tuple, consumed.read().collect())) == _ranges(want_staged, want_rejected)
    before = Counter((r["kafka_partition"], r["kafka_offset"]) for r in _rows(odd, "weather_staging"))
    after = Counter(map(tuple, staging.read().select("kafka_partition", "kafka_offset").collect()))
    assert after == before + Counter(want_staged - set(before))
    assert Counter(map(tuple, rejects.read().select("msg_partition", "msg_offset").collect())) == Counter(want_rejected)


def test_late_message_closes_a_gap(spark):
    run = new_run_dir(spark, "gap")
    staging, rejects = staging_table(spark, f"{run}/staging"), rejects_table(spark, f"{run}/rejects")
    consumed = offsets.ConsumedOffsets(spark, f"{run}/consumed")
    edge = offsets.BLOCK

    def drain(*positions):
        value = b'{"city_name": "Made-up town"}'
        rows = [(0, o, None, b"broken" if o == edge else value, None) for o in positions]
        consumed.drain(spark.createDataFrame(rows, schemas.MESSAGE_LOG), staging, rejects)
        return sorted(tuple(r)[1:] for r in consumed.read().collect())

    assert drain() == []
    assert drain(edge - 2, edge, edge + 1, edge) == [(edge - 2, edge - 2, 1, 0), (edge, edge + 1, 1, 1)]
    assert drain(edge - 1, edge + 1) == [(edge - 2, edge + 1, 3, 1)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_forecast_errors_match_plain_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    cities = {r["city_name"]: r["city_id"] for r in _rows(folder, "city_dim")}
    observed = {(r["city_id"], r["reading_time"]): r["temperature_c"] for r in _rows(folder, "hourly_weather")}
    errors, forecasts = defaultdict(list), Counter()
    for r in _rows(folder, "provider_responses"):
        if r["request_kind"] != "history" or plain_python.response_reason(r, cities):
            continue
        body = json.loads(r["body"])
        offset = plain_python.integer(body.get("utc_offset_seconds"))
        if offset is None:
            continue
        fetched = r["fetched_at"].replace(tzinfo=None) + dt.timedelta(seconds=offset)
        hourly = body["hourly"]
        for time, temperature in list(zip(hourly["time"], hourly["temperature_2m"]))[r["days_back"] * 24:]:
            time, temperature = plain_python.parse_time(time), plain_python.number(temperature)
            if time is None or temperature is None or time <= fetched:
                continue
            ahead = math.ceil((time - fetched) / dt.timedelta(hours=1))
            forecasts[ahead] += 1
            real = observed.get((cities[r["location_name"]], time))
            if real is not None and math.isfinite(real):
                errors[ahead].append(temperature - real)
    got = {r.hours_ahead: tuple(r)[1:] for r in forecast_accuracy(spark, folder).collect()}
    assert got.keys() == forecasts.keys() and got
    for ahead, (number, compared, mean, absolute) in got.items():
        off = errors[ahead]
        assert (number, compared) == (forecasts[ahead], len(off))
        want = (sum(off) / len(off), sum(map(abs, off)) / len(off)) if off else (None, None)
        assert (mean, absolute) == (want if not off else pytest.approx(want, abs=1e-9))
