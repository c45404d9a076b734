"""Plain-Python statements of the warehouse rules, used to check the Spark jobs on small tables."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?")
CATEGORY_RULES = [
    ({0}, "Clear"),
    ({1, 2, 3}, "Partly cloudy / Overcast"),
    ({45, 48}, "Fog"),
    (set(range(51, 68)), "Drizzle / Rain"),
    (set(range(71, 78)), "Snow"),
    ({80, 81, 82}, "Rain showers"),
    (set(range(95, 100)), "Thunderstorm"),
]


def category(code):
    for codes, label in CATEGORY_RULES:
        if code in codes:
            return label
    return "Unknown"


def parse_time(v):
    if not isinstance(v, str) or not TIME_RE.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


def number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None


def string(v):
    return v if isinstance(v, str) else None


def parse_payload(text):
    obj = json.loads(text)
    return {
        "city_name": string(obj.get("city_name")),
        "reading_time": parse_time(obj.get("time")),
        "temperature_c": number(obj.get("temperature_2m")),
        "humidity_pct": number(obj.get("relative_humidity_2m")),
        "precipitation_mm": number(obj.get("precipitation")),
        "weather_code": integer(obj.get("weather_code")),
        "wind_speed_kmh": number(obj.get("wind_speed_10m")),
    }


def complete_readings(staging_rows):
    out = []
    for r in staging_rows:
        p = parse_payload(r["raw_payload"])
        if p["city_name"] is None or p["reading_time"] is None or p["temperature_c"] is None:
            continue
        p["kafka_partition"], p["kafka_offset"] = r["kafka_partition"], r["kafka_offset"]
        out.append(p)
    return out


def _fill(v):
    return 0.0 if v is None or math.isnan(v) else v


def hourly_fact(staging_rows, dim_rows):
    ids = {d["city_name"]: d["city_id"] for d in dim_rows}
    best = {}
    for p in complete_readings(staging_rows):
        key = (p["city_name"], p["reading_time"])
        if key not in best or (p["kafka_offset"], p["kafka_partition"]) > (best[key]["kafka_offset"], best[key]["kafka_partition"]):
            best[key] = p
    rows = []
    for (name, t), p in best.items():
        if name in ids:
            rows.append((ids[name], t, p["temperature_c"], p["humidity_pct"], _fill(p["precipitation_mm"]),
                         _fill(p["wind_speed_kmh"]), category(p["weather_code"])))
    return rows


def daily_fact(hourly_rows):
    groups = defaultdict(list)
    for r in hourly_rows:
        groups[(r[0], r[1].date())].append(r)
    out = []
    for (cid, d), rs in groups.items():
        temps = [r[2] for r in rs if r[2] is not None]
        precs = [r[4] for r in rs if r[4] is not None]
        winds = [r[5] for r in rs if r[5] is not None]
        cats = Counter(r[6] for r in rs if r[6] is not None)
        dom = min(cats, key=lambda c: (-cats[c], c.encode())) if cats else None
        out.append((cid, d, min(temps) if temps else None, max(temps) if temps else None,
                    sum(temps) / len(temps) if temps else None, sum(precs) if precs else None,
                    sum(winds) / len(winds) if winds else None, dom))
    return out


def _reject_constant(name):
    raise ValueError(name)


def strict_object(text):
    """The JSON object a text holds, or None (NaN, trailing text and non-objects rejected)."""
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def message_reason(value: bytes):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_json"
    obj = strict_object(text)
    if obj is None:
        return "invalid_json"
    return None if isinstance(obj.get("city_name"), str) else "missing_city"


def new_staged_messages(log_rows, staging_rows):
    """Log positions not yet staged whose value is valid, once each, as staging-like rows."""
    staged = {(r["kafka_partition"], r["kafka_offset"]) for r in staging_rows}
    out = {}
    for r in log_rows:
        pos = (r["msg_partition"], r["msg_offset"])
        if pos in staged or pos in out or message_reason(r["msg_value"]) is not None:
            continue
        out[pos] = {"raw_payload": r["msg_value"].decode("utf-8"), "kafka_partition": pos[0], "kafka_offset": pos[1],
                    "msg_timestamp": r["msg_timestamp"]}
    return list(out.values())


READING_KEYS = ("time", "temperature_2m", "relative_humidity_2m", "precipitation", "weather_code", "wind_speed_10m")


def response_reason(resp, dim_names):
    if resp["location_name"] not in dim_names:
        return "unknown_location"
    if resp["http_status"] != 200:
        return "http_error"
    kind = resp["request_kind"]
    if kind == "history" and (resp["days_back"] is None or resp["days_back"] < 0):
        return "bad_days_back"
    obj = strict_object(resp["body"]) if resp["body"] is not None else None
    if obj is None:
        return "bad_body"
    if kind == "current":
        cur = obj.get("current")
        return None if isinstance(cur, dict) and all(k in cur for k in READING_KEYS) else "bad_body"
    if kind == "history":
        h = obj.get("hourly")
        if not isinstance(h, dict) or not all(isinstance(h.get(k), list) for k in READING_KEYS):
            return "bad_body"
        return None if all(len(h[k]) >= len(h["time"]) for k in READING_KEYS) else "bad_body"
    return "bad_body"


def _reading(values):
    return (string(values["time"]), number(values["temperature_2m"]), number(values["relative_humidity_2m"]),
            number(values["precipitation"]), integer(values["weather_code"]), number(values["wind_speed_10m"]))


def response_readings(responses, dim_rows):
    dim = {d["city_name"]: d for d in dim_rows}
    current, history = [], []
    for r in responses:
        if response_reason(r, dim) is not None:
            continue
        d = dim[r["location_name"]]
        head = (r["response_id"], d["city_name"], d["latitude"], d["longitude"])
        obj = json.loads(r["body"])
        if r["request_kind"] == "current":
            current.append(head + _reading(obj["current"]))
        else:
            h = obj["hourly"]
            for p in range(min(len(h["time"]), r["days_back"] * 24)):
                history.append((r["response_id"], p) + head[1:] + _reading({k: h[k][p] for k in READING_KEYS}))
    return current, history
