"""Carrier-market panels from air transport statistics, built with Spark."""

__version__ = "0.1.0"
