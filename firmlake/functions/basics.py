"""Shared column expression helpers."""

import math
from collections.abc import Callable, Sequence
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bround,
    date_from_unix_date,
    expr,
    floor,
    inline,
    lit,
    log1p,
    signum,
    transform,
    trunc,
    try_divide,
    try_element_at,
    unix_seconds,
    when,
)

ColumnOrName = Column | str
Built = TypeVar("Built")

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def built_once(build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache a large expression for the active SparkContext, since building each node requires a JVM call."""
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once per row regardless of how often it is referenced."""
    return transform(array(value), func)[0]


def bisect_right(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count elements <= ``value`` by binary search in an ascending array of at most ``max_length`` elements."""

    def search_step(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(sorted_array, next_index) <= value, next_index
        ).otherwise(index)

    strides = [2**power for power in reversed(range(max(max_length, 1).bit_length()))]
    return aggregate(lit(strides), lit(0), search_step)


def unpivot_columns(columns: Sequence[str], value_name: str) -> Column:
    """Unpivot ``columns`` into one row each, with ``column_name`` and a value column named by ``value_name``."""
    return inline(
        array(
            *(
                expr(f"('{name}' AS column_name, {name} AS {value_name})")
                for name in columns
            )
        )
    )


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return let(number, lambda value: when(F.abs(value) < math.inf, value))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to two decimals, or null if ``total`` is 0."""
    return bround(try_divide(as_column(part) * 100.0, total), 2)


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int | Column) -> Column:
    """Return the timestamp's epoch-aligned bucket index, independent of the session time zone."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its UTC calendar month."""
    return trunc(date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY)), "month")


def signed_log(amount: ColumnOrName) -> Column:
    """Apply a log1p transform that preserves sign and zero, for values spanning many orders of magnitude."""
    value = as_column(amount).cast("double")
    return signum(value) * log1p(F.abs(value))
