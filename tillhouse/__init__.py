"""Tillhouse: a retail bank's data lake, warehouse, reports, ledger jobs and models on Apache Spark."""

__version__ = "0.1.0"
