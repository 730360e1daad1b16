"""Reusable DataFrame steps the jobs are built from."""
