"""Spark batch and streaming analytics for a fleet of electricity meters."""

__version__ = "0.1.0"
