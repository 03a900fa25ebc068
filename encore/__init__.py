"""encore: a Spark-native star-schema ETL for music-streaming logs.

The package turns a song catalog and an app event log into the star schema
``songplays`` / ``users`` / ``songs`` / ``artists`` / ``time``, with typed JSON
staging, repeatable deduplication, three catalog match rules, full and
incremental loads into Parquet, data-quality checks and listening reports.

Layout:

* ``functions``  column expressions (timestamps, keys, type conformance)
* ``operators``  DataFrame -> DataFrame building blocks (dedup, matching,
  dimensions, facts, checks, reports)
* ``sources``    readers for stored tables, JSON lines and JSON files
* ``sinks``      Parquet writers (replace, append, partitioned, bucketed)
* ``plans``      whole load runs built from the operators
* ``streaming``  Structured Streaming versions of the incremental loads
* ``jobs``       ready-made queries ``(spark, data_dir) -> DataFrame``
"""

__version__ = "0.1.0"
