"""PySpark jobs for customer address history and change-number-based table sync."""

__version__ = "0.1.0"
