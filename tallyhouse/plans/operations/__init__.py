"""Warehouse operations: loads, recovery drills, reprocessing and compaction."""
