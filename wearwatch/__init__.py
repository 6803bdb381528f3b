"""Predictive maintenance for an aircraft fleet, as Spark jobs."""

__version__ = "0.1.0"
