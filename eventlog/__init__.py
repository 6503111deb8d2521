"""Event-log analytics on Spark.

Reads hourly archives of public software-activity events (pushes, stars,
issues, comments, pull requests, forks), flattens them into typed tables,
lays those tables out as partitioned and sorted Parquet, and answers the
analytical workload over them, in batch and as Structured Streaming jobs.

Sub-packages:

* ``functions``  column expressions (sanitising, hashes, times, owners)
* ``sources``    archive lines, calendars, flat CSV lines, remote archives
* ``operators``  flatteners, typing, de-duplication, top-k, sessions,
                 graphs and sketches, all as DataFrame transformations
* ``sinks``      table layouts, CSV export, compaction and statistics
* ``plans``      the jobs: each takes ``(spark, tables_dir)`` and returns a
                 DataFrame
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
