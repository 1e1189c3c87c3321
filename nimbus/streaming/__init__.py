"""Structured Streaming jobs: topic to Bronze, Bronze to Silver."""
