"""Operators for preparing language-model training data: scans, filters, deduplication, scoring,
mixing and formatting. Nothing else in the library imports this package."""
