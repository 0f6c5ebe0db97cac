"""Catalog transformations and queries: books, subjects, retailer links and identifiers."""
