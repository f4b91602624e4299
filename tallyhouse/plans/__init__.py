"""Predefined jobs over an archive. Each takes ``(spark, archive_dir)`` and returns a DataFrame.

Jobs that write tables use a new warehouse in the cluster's shared scratch space. Each subpackage
includes SQL files that serve as independent reference implementations for the tests.
"""
