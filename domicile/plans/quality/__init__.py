"""Data profiling and consistency checks for the source tables."""
