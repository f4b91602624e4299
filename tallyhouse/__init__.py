"""A retail warehouse on plain Spark and Parquet: raw feeds in, a star schema and reports out."""

__version__ = "0.1.0"
