"""Run one job or report from the command line.

    python -m weatherlake rebuild_warehouse /data/weather --output /out/hourly
    spark-submit --py-files weatherlake.zip weatherlake/__main__.py city_summary hdfs:///data/weather

The job reads its tables from the folder; the result is written as Parquet to
``--output`` when given, otherwise its row count is printed.
"""

from __future__ import annotations

import argparse
from inspect import signature

from pyspark.sql import SparkSession

from weatherlake.plans import (
    climate,
    collection,
    forecasts,
    ingest,
    models,
    offsets,
    pipeline_steps,
    places,
    refresh,
    reports,
    revisions,
    series,
    staging,
    suspects,
    warehouse,
)
from weatherlake.sources.provider import fetch_responses
from weatherlake.streaming import hourly_upsert, live_board, staging_stream

JOBS = {
    f.__name__: f
    for f in (
        reports.hottest_coldest_by_day, reports.avg_daily_range, reports.total_precipitation, reports.avg_wind_speed,
        reports.category_hours, reports.reading_dates, reports.city_summary, reports.coverage_gaps,
        reports.approx_temperature_quantiles, climate.monthly_climate, climate.wet_dry_spells,
        warehouse.rebuild_warehouse, warehouse.warehouse_daily_from_staging, warehouse.rebuild_daily,
        warehouse.daily_extremes_from_staging, warehouse.check_not_null, warehouse.check_unique,
        warehouse.check_foreign_key, warehouse.conflicting_readings, warehouse.unknown_cities,
        staging.stage_messages, staging.staging_load_counts, staging.reject_messages,
        staging.approx_distinct_reading_times, staging_stream.stream_stage_messages,
        hourly_upsert.upsert_hourly_from_log, hourly_upsert.upsert_daily_from_log, live_board.live_conditions,
        refresh.refresh_warehouse_from_log, refresh.late_day_corrections,
        ingest.fetch_failures, ingest.ingest_live, ingest.ingest_backfill, ingest.seed_cities,
        models.next_hour_temperature, models.weather_category_classifier, models.city_climate_clusters,
        pipeline_steps.deduplicated_readings, pipeline_steps.daily_stats, pipeline_steps.category_counts_per_day,
        pipeline_steps.dominant_category, pipeline_steps.rebuild_row_counts, pipeline_steps.union_live_history,
        pipeline_steps.browse_warehouse, collection.fetch_provider_responses, collection.backfill_warehouse,
        collection.update_reports, series.complete_hourly_series, places.nearest_known_city, revisions.reading_revisions,
        offsets.consumed_offset_ranges, forecasts.forecast_accuracy, suspects.suspect_readings,
    )
}

COLLECTION_JOBS = ("backfill_warehouse", "update_reports")
SHARING_JOBS = [name for name, job in JOBS.items() if "warehouse" in signature(job).parameters]


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="weatherlake", description="Run a weatherlake job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--warehouse", help="lasting folder that ingests, rebuilds and reports share")
    parser.add_argument("--run", help="name of a collection run; starting it again goes on where it stopped")
    parser.add_argument("--online", action="store_true", help="ask the weather provider, not the replies in the folder")
    args = parser.parse_args(argv)
    if (args.run or args.online) and args.job not in COLLECTION_JOBS:
        parser.error(f"--run and --online are for {', '.join(COLLECTION_JOBS)}")
    if args.warehouse and args.job not in SHARING_JOBS:
        parser.error(f"--warehouse is for {', '.join(SHARING_JOBS)}")
    spark = SparkSession.builder.appName(f"weatherlake-{args.job}").getOrCreate()
    # An ingest whose fetches failed must not look like a success to a scheduler.
    options = {"raise_on_failure": True} if args.job in ("ingest_live", "ingest_backfill", *COLLECTION_JOBS) else {}
    if args.warehouse:
        options["warehouse"] = args.warehouse
    if args.run:
        options["run"] = args.run
    if args.online:
        options["fetch"] = fetch_responses
    result = JOBS[args.job](spark, args.folder, **options)
    if args.output:
        result.write.mode("error").parquet(args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
