"""Structured Streaming jobs: bars arriving as files, cleaned with state kept across batches."""
