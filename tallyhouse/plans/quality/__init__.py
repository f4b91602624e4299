"""Data-quality reports and quarantines."""
