"""Spark ETL jobs, data marts and data quality checks for an accounting warehouse and a loan-payments replica."""

__version__ = "0.1.0"
