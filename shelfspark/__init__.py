"""PySpark jobs for a bookseller's sales, catalog and feature data."""

__version__ = "0.1.0"
