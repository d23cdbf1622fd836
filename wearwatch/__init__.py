"""Predict machine failures from sensor logs with Spark."""

__version__ = "0.1.0"
