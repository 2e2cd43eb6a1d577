"""Operators over trace DataFrames: parsing, validation, filters and span tables."""
