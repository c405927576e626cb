"""Structured Streaming jobs: incremental ingest of export records and running language counts."""
