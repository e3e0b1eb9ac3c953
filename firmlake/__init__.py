"""PySpark jobs that turn crawls of a business directory into clean, typed company tables."""

__version__ = "0.1.0"
