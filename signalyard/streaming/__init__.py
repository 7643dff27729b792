"""Structured Streaming jobs. Each `start_*` function takes a `Runner` and returns the started query."""
