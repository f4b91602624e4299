"""Jobs that produce and consume change feeds."""
