"""Structured Streaming jobs: loaders, running aggregates and hop counts over arriving log files."""
