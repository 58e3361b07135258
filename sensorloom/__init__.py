"""Building-sensor and weather telemetry on Spark: ingestion, star schema, analytics, streaming."""

__version__ = "0.1.0"
