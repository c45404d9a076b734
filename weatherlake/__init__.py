"""Weather time-series warehouse on Spark.

Readings arrive as provider responses or as JSON messages on a log, land once
each in an append-only staging table, and are cleaned, deduplicated and
categorized into an hourly and a daily fact table.  Reports compare cities on
temperature, rain, wind and weather categories.

Subpackages:

* ``functions``  column expressions (JSON validity, time parsing, categories)
* ``operators``  DataFrame -> DataFrame steps (cleaning, rollups, checks)
* ``sources``    tables, the message log, provider fetches and warehouse sinks
* ``plans``      reports and end-to-end jobs, each callable as ``(spark, folder)``
* ``streaming``  Structured Streaming drains of the message log
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
