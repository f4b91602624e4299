"""Dashboard and analyst reports."""
