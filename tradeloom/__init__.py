"""Cleaning, encoding, streaming and reporting of stock trades on Apache Spark."""

__version__ = "0.1.0"
