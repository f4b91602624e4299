"""Incremental jobs that process new data with exactly-once writes, then stop."""
