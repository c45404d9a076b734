"""Reports and the daily rebuild in a lasting warehouse, exact totals, and stored forecast models."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel

from weatherlake import schemas
from weatherlake.plans import models


def _hourly(spark, rows):
    """Hourly facts from ``(city_id, time, temperature, rain)``."""
    return spark.createDataFrame([(c, t, x, 50.0, p, 1.0, "Clear") for c, t, x, p in rows], schemas.HOURLY)


def _cities(spark, names):
    return spark.createDataFrame([(i, n, 0.0, 0.0) for i, n in enumerate(names, 1)], schemas.CITY_DIM)


@pytest.fixture
def folder(spark, tmp_path):
    """Input tables with one city and one reading of 1 January."""
    _cities(spark, ["Ada"]).write.parquet(str(tmp_path / "in/city_dim.parquet"))
    _hourly(spark, [(1, dt.datetime(2024, 1, 1), 5.0, 0.0)]).write.parquet(str(tmp_path / "in/hourly_weather.parquet"))
    return str(tmp_path / "in")


@pytest.mark.parametrize("learnable", [True, False])
def test_the_model_that_predicts_is_stored(spark, tmp_path, learnable):
    """A daily cycle can be learned; a temperature that never changes leaves nothing to learn."""
    start = dt.datetime(2024, 5, 1)
    rows = [(1, start + dt.timedelta(hours=h), float(abs(h % 24 - 12)) if learnable else 7.0, 0.0) for h in range(24 * 160)]
    predicted = models.forecast_next_hour(_hourly(spark, rows), str(tmp_path))
    stored = PipelineModel.load(str(tmp_path / "next_hour_change"))
    assert len(stored.stages) == (2 if learnable else 1)
    assert predicted.count() == 24 * 160 - 24 * 153
    if not learnable:
        assert {r.predicted_temperature_c for r in predicted.collect()} == {7.0}


def test_forecast_pairs_need_the_hour_before(spark):
    at = dt.datetime(2024, 1, 1)
    hours = {0: 1.0, 1: 2.0, 2: 4.0, 4: 9.0, 5: None, 6: 3.0}
    rows = [(1, at + dt.timedelta(hours=h), x, 0.0) for h, x in hours.items()] + [(1, at + dt.timedelta(minutes=195), 8.0, 0.0)]
    got = {r.reading_time.hour: (r.temperature_c, r.prev, r.trend, r.has_trend) for r in models.forecast_pairs(_hourly(spark, rows)).collect()}
    assert got == {1: (2.0, 1.0, 0.0, 0.0), 2: (4.0, 2.0, 1.0, 1.0)}
