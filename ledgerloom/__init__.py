"""Load, validate and analyse company financial statements on Apache Spark."""

__version__ = "0.1.0"
