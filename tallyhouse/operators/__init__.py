"""Generic DataFrame operators with no retail-specific logic."""
