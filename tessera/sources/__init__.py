"""Readers that turn raw tables (text lines, one-hot rows, XML files) into
typed DataFrames, failing fast on malformed input where the data demands it."""
