"""Nightly shelter occupancy on Spark: ingestion, forecasting, reporting and accuracy."""

__version__ = "0.1.0"
