"""Dashboard and analyst queries over the gold tables."""
