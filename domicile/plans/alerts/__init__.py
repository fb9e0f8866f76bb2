"""Alerts enriched with case and customer address data."""
