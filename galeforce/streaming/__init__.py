"""Structured Streaming versions of the cleaning, daily-totals and call-series jobs."""
