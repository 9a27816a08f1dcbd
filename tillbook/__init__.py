"""Bookkeeping and financial reporting for marketplace sellers, built on PySpark."""

__version__ = "0.1.0"
