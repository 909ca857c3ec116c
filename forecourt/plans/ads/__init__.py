"""Queries that track individual ads over time and across sites."""
