"""Queries over the market listings."""
