"""Column expressions shared by the layers, checks and reports."""
