"""sensorflow: incremental ingestion, enrichment and delivery of sensor and weather data on Spark.

The library turns landed CSV readings, a relational sensor registry and a log of JSON weather
messages into typed, enriched and aggregated tables. Every job is a DataFrame plan that Catalyst
optimises; I/O stays at the edges (``sources``, ``sinks``, ``streaming``) and paths, credentials,
clocks and seeds are always arguments.
"""

__version__ = "0.1.0"
