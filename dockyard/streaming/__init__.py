"""Structured Streaming jobs: the daily file ingest and continuously
maintained views over the feeds."""
