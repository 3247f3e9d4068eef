"""Retail and subscription analytics over raw point-of-sale (POS) exports, built on PySpark."""

__version__ = "0.1.0"
