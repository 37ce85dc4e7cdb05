"""Structured Streaming jobs: the incremental versions of the school and retail jobs."""
