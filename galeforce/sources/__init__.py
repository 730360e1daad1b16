"""Readers and writers: CSV folders with drifting headers, typed reloads, workbooks."""
