"""Column expressions for readings: payload parsing, time, categories, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherlake.schemas import PAYLOAD_DDL

# Accepted local wall-clock formats: YYYY-MM-DDTHH:MM, YYYY-MM-DDTHH:MM:SS, YYYY-MM-DD.
READING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?\z"

# WMO weather codes and their labels; bounds are inclusive.  Any other code,
# and a missing code, is "Unknown".
WEATHER_CATEGORIES = (
    ("Clear", [(0, 0)]),
    ("Partly cloudy / Overcast", [(1, 3)]),
    ("Fog", [(45, 45), (48, 48)]),
    ("Drizzle / Rain", [(51, 67)]),
    ("Snow", [(71, 77)]),
    ("Rain showers", [(80, 82)]),
    ("Thunderstorm", [(95, 99)]),
)
UNKNOWN_CATEGORY = "Unknown"
CATEGORY_NAMES = tuple(name for name, _ in WEATHER_CATEGORIES) + (UNKNOWN_CATEGORY,)


def parse_payload(text: Column) -> Column:
    """Typed struct of the seven reading fields of a JSON payload.

    A field of the wrong JSON type is null: measures accept numbers only,
    ``weather_code`` an integer literal only, ``city_name`` and ``time`` strings only.  ``NaN`` and ``Infinity`` are not
    JSON, and a payload holding them parses to nulls throughout.
    """
    # Spark reads any JSON value into a string column, so a key whose value isn't a string is renamed away first.
    typed = F.regexp_replace(text, r'"(?:city_name|time)"(?=\s*:\s*[^"\s])', '"-"')
    return F.from_json(typed, PAYLOAD_DDL, {"allowNonNumericNumbers": "false"})


def parse_reading_time(text: Column) -> Column:
    """Local wall-clock timestamp (no zone) from one of the accepted formats, else null.

    Zone suffixes, impossible dates and any other shape give null; nothing is
    truncated to the hour.
    """
    return F.when(text.rlike(READING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def reading_date(reading_time: Column) -> Column:
    """Calendar date of a local wall-clock timestamp, taken as written."""
    return reading_time.cast("date")


def hour_start(reading_time: Column) -> Column:
    """A zone-free timestamp cut down to its whole hour, with no session time zone involved."""
    t = reading_time
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hours_later(reading_time: Column, hours: int) -> Column:
    """A zone-free timestamp moved by whole hours on the wall clock."""
    return F.timestamp_add("HOUR", F.lit(hours), reading_time)


def wall_clock_seconds(reading_time: Column) -> Column:
    """Seconds from 1970 to a zone-free timestamp, every day having 24 hours."""
    t = reading_time
    return (F.unix_date(t.cast("date")) * F.lit(86_400) + F.hour(t) * 3_600 + F.minute(t) * 60
            + F.extract(F.lit("SECOND"), t).cast("double"))


def is_finite(value: Column) -> Column:
    """Whether a double is a number: not null, not NaN and not infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def weather_category(code: Column) -> Column:
    """Category label of a weather code, as one flat CASE expression."""
    expr = None
    for label, ranges in WEATHER_CATEGORIES:
        cond = None
        for lo, hi in ranges:
            c = (code == lo) if lo == hi else code.between(lo, hi)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_CATEGORY)


def zero_if_missing(value: Column) -> Column:
    """0.0 for null or NaN, the value otherwise."""
    return F.when(value.isNull() | F.isnan(value), F.lit(0.0)).otherwise(value)


def round_half_away(value: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero, on its shortest decimal form."""
    return F.round(value.cast("decimal(38,10)"), digits).cast("double")


def utc_wall_clock(ts: Column) -> Column:
    """An instant as a zone-free timestamp holding its UTC wall clock.

    Works from epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def utc_iso_string(ts: Column) -> Column:
    """An instant as an ISO-8601 string in UTC, e.g. ``2024-02-14T10:27:51.655297+00:00``."""
    return F.concat(F.regexp_replace(utc_wall_clock(ts).cast("string"), " ", "T"), F.lit("+00:00"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return utc_wall_clock(ts).cast("date")
