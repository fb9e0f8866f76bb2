"""Structured Streaming jobs that incrementally update tables and topics as files arrive."""
