"""Scoring models trained on addresses and alerts, each with an evaluation report."""
