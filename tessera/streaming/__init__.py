"""Incremental jobs on Structured Streaming: ingest and running counts that
resume from their checkpoint after a stop without loss or double counting."""
