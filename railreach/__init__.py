"""Spark jobs and queries for analyzing a rail network and the destinations it serves."""

__version__ = "0.1.0"
