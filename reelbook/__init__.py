"""Reporting, table maintenance and analytics for a film rental chain, built on Apache Spark."""

__version__ = "0.1.0"
