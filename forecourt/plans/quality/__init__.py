"""Queries that measure input data quality."""
