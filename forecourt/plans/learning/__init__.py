"""Queries that train, apply and evaluate price models."""
