"""Data-quality checks for the feeds, landing files and star schema."""
