"""Telemetry analytics for fleets of cellular devices, written as Spark DataFrame jobs."""

__version__ = "0.1.0"
