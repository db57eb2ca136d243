"""Starcast: rating prediction and recommendation on Spark."""

__version__ = "0.1.0"
