"""Incremental processing of alerts and cases by system change number (SCN)."""
