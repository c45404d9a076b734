"""Schemas of the payloads, the message log and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a reading that the warehouse reads from a JSON payload.
PAYLOAD_DDL = (
    "city_name STRING, time STRING, temperature_2m DOUBLE, relative_humidity_2m DOUBLE, "
    "precipitation DOUBLE, weather_code INT, wind_speed_10m DOUBLE"
)

# The five measures of a reading, in payload order.
MEASURES = ("temperature_2m", "relative_humidity_2m", "precipitation", "weather_code", "wind_speed_10m")

# The message log as a stream source delivers it.
MESSAGE_LOG = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_timestamp", T.TimestampType()),
])

# Append-only staging table, one row per landed message.
STAGING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Messages that can never be staged.
REJECTS = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("reason", T.StringType()),
])

CITY_DIM = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

HOURLY = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("reading_time", T.TimestampNTZType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("wind_speed_kmh", T.DoubleType()),
    T.StructField("weather_category", T.StringType()),
])

DAILY = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("reading_date", T.DateType()),
    T.StructField("min_temperature_c", T.DoubleType()),
    T.StructField("max_temperature_c", T.DoubleType()),
    T.StructField("avg_temperature_c", T.DoubleType()),
    T.StructField("total_precipitation_mm", T.DoubleType()),
    T.StructField("avg_wind_speed_kmh", T.DoubleType()),
    T.StructField("dominant_weather_category", T.StringType()),
])

PROVIDER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("days_back", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

HOURLY_COLUMNS = tuple(f.name for f in HOURLY.fields)
DAILY_COLUMNS = tuple(f.name for f in DAILY.fields)
STAGING_COLUMNS = tuple(f.name for f in STAGING.fields)
