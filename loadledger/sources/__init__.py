"""Readers and writers for input tables, CSV feeds, JSON messages and stored tables."""
