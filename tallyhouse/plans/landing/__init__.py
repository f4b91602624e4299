"""Jobs that ingest and inspect landing files."""
