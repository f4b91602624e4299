"""Models trained on the gold tables."""
