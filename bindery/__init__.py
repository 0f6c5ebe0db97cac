"""Bindery turns a book publisher's raw feeds into clean, published tables with Spark."""

__version__ = "0.1.0"
