"""Structured Streaming jobs: landing deliveries and staging them by month."""
