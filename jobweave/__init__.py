"""Spark pipelines for standardizing Japanese job postings, matching them to positions and computing market metrics."""

__version__ = "0.1.0"
