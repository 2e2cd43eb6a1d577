"""Analyses and reports: DataFrame to DataFrame plans over validated traces."""
