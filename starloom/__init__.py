"""Starloom: a PySpark order data warehouse and reports for a handmade-goods marketplace."""

__version__ = "0.1.0"
