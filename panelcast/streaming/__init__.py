"""Structured Streaming jobs: keeping the daily sales table current and answering requests as they arrive."""
