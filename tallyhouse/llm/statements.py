"""DuckDB reference queries that independently define the expected output of some jobs."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Read ``<name>.sql`` from this package."""
    return files(__package__).joinpath(f"{name}.sql").read_text()
