"""Spark ETL for flat adverts: build a price history and market reports from stored result pages."""

__version__ = "0.3.0"
