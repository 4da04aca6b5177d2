"""Structured Streaming jobs: spend ingestion, current-spend upsert, running totals, history."""
