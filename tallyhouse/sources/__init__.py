"""Readers and writers: CSV exports, landing folders, the feed archive and stored tables."""
