"""Learned jobs: every target gets a finite answer and quality beats the naive baseline."""

import math

from pyspark.sql import functions as F

from weatherlake.functions.readings import CATEGORY_NAMES
from weatherlake.plans import models
from weatherlake.sources.tables import read_table


def test_next_hour_beats_persistence(spark, sf001):
    hourly = read_table(spark, sf001, "hourly_weather")
    predicted = models.next_hour_temperature(spark, sf001)
    targets = models.forecast_pairs(hourly).where(F.col("reading_time") >= models._cutoff())
    joined = predicted.join(targets, ["city_id", "reading_time"])
    assert predicted.count() == targets.count() == joined.count() > 0
    row = joined.agg(F.avg(F.abs(F.col("temperature_c") - F.col("predicted_temperature_c"))).alias("model"),
                     F.avg(F.abs(F.col("temperature_c") - F.col("prev"))).alias("persist")).first()
    assert row.model <= row.persist
    assert all(math.isfinite(r.predicted_temperature_c) for r in predicted.collect())


def test_category_classifier_beats_majority(spark, sf001):
    hourly = read_table(spark, sf001, "hourly_weather")
    predicted = models.weather_category_classifier(spark, sf001)
    targets = hourly.where((F.col("reading_time") >= models._cutoff()) & F.col("weather_category").isNotNull())
    joined = predicted.join(targets, ["city_id", "reading_time"])
    assert predicted.count() == targets.count() == joined.count() > 0
    assert {r.predicted_category for r in predicted.collect()} <= set(CATEGORY_NAMES)
    majority = (hourly.where((F.col("reading_time") < models._cutoff()) & F.col("weather_category").isNotNull())
                .groupBy("weather_category").count().orderBy(F.desc("count"), "weather_category").first()[0])
    accuracy = joined.agg(F.avg((F.col("predicted_category") == F.col("weather_category")).cast("double"))).first()[0]
    baseline = targets.agg(F.avg((F.col("weather_category") == majority).cast("double"))).first()[0]
    assert accuracy >= baseline + 0.05


def test_climate_clusters_cover_every_named_city(spark, sf001):
    clusters = models.city_climate_clusters(spark, sf001)
    named = (read_table(spark, sf001, "hourly_weather").select("city_id").distinct()
             .join(read_table(spark, sf001, "city_dim"), "city_id"))
    assert clusters.count() == named.count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0
    assert 1 < clusters.select("cluster").distinct().count() <= 4


def test_cutoff_ignores_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert spark.range(1).select(models._cutoff()).first()[0] == dt.datetime(2024, 10, 1)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
