"""Common column expression helpers for the layers and reports."""

import operator
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import lru_cache, reduce, wraps
from itertools import pairwise

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once[**P, R](func: Callable[P, R]) -> Callable[P, R]:
    """Memoize the expressions that a function returns, per SparkContext.

    Building each expression node requires a JVM call, which adds up when a stream applies the
    same rules to every micro-batch. Callers must not mutate the cached result.
    """
    cached_func = lru_cache(lambda _context, *args, **kwargs: func(*args, **kwargs))

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        return cached_func(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def remove_symbol(text: Column, symbol: str) -> Column:
    """Remove every occurrence of a symbol."""
    return F.replace(text, F.lit(symbol))


def corrected(text: Column, corrections: Mapping[str, str]) -> Column:
    """Map values through ``corrections``, leaving unmatched values unchanged."""
    return F.coalesce(
        *[F.when(text == old, new) for old, new in corrections.items()], text
    )


def date_key(date_col: Column) -> Column:
    """Convert a date to the yyyyMMdd integer key that joins facts to the date dimension."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def build_date_range_filter(
    date_col: Column, dates: Iterable[date], max_ranges: int = 32
) -> Column:
    """Build a range predicate for data skipping that matches at least the given dates.

    Parquet predicate pushdown uses only the minimum and maximum of a long IN list, so the dates
    are instead split at their widest gaps into at most ``max_ranges`` ranges.
    """
    dates = sorted(dates)
    gap_indices = sorted(range(1, len(dates)), key=lambda i: dates[i - 1] - dates[i])[
        : max_ranges - 1
    ]
    bounds = [
        0,
        *sorted(i for i in gap_indices if (dates[i] - dates[i - 1]).days > 1),
        len(dates),
    ]
    return any_of(
        date_col.between(dates[a], dates[b - 1]) for a, b in pairwise(bounds) if a < b
    )


def key_text(*columns: str) -> Column:
    """Concatenate key columns into a pipe-delimited string."""
    return F.concat_ws("|", *[F.col(name).cast("string") for name in columns])


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a header."""
    return F.col("`" + name.replace("`", "``") + "`")
