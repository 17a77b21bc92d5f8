"""meteoflux: weather telemetry analytics on Spark DataFrames and Structured Streaming.

Sensors publish JSON readings to a topic. This package decodes and validates them,
stores accepted readings and threshold alerts in append-only logs, keeps an exact
per-city average incrementally, sets rejected messages aside with a reason, and
serves latest-N, trend and KPI views from one committed state of the stored tables.

Subpackages:
  functions  column expressions (payload codecs, table contract, alerts, display)
  operators  DataFrame -> DataFrame building blocks (dedupe, ids, ranking, metrics)
  sources    table, topic and JDBC readers and writers
  plans      ready-made queries over a folder of tables, one function per query
  streaming  the replay-safe ingest job, its commit store and the serving refresh
"""

__version__ = "0.1.0"
