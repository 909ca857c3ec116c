"""Valuation queries for the dealer's cars, planned models and ad hoc requests."""
