"""Readers and writers for declared tables, CSV files, databases, stored tables and topics."""
