"""Aggregates, joins and alerts that are updated incrementally as deliveries arrive."""
