"""Reusable DataFrame transformations: each takes and returns DataFrames (or
Spark ML models) and leaves physical planning to Spark."""
