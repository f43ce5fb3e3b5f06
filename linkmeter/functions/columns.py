"""General helpers for building column expressions."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Builder = TypeVar("Builder", bound=Callable)


def reusable(build: Builder) -> Builder:
    """Memoize an expression builder for calls whose arguments are all strings or integers.

    Each step of building an expression is a JVM call, and streaming jobs need the same expressions
    in every micro-batch. Expressions are immutable, so they are safe to cache per JVM gateway.
    """
    cached_build = functools.cache(lambda _jvm, *args, **kwargs: build(*args, **kwargs))

    @functools.wraps(build)
    def wrapper(*args, **kwargs):
        if all(isinstance(value, str | int) for value in (*args, *kwargs.values())):
            return cached_build(SparkContext._gateway, *args, **kwargs)
        return build(*args, **kwargs)

    return wrapper


@reusable
def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


@reusable
def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


@reusable
def present(value: ColumnOrName) -> Column:
    """Check whether a string or binary value is neither null nor empty."""
    return is_true(F.length(value) > 0)


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide and truncate toward zero without converting to floating point."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def percentile_position(count: ColumnOrName, percent: int) -> Column:
    """Return the 1-based rank of a percentile among ``count`` ascending values: ceil(percent * count / 100)."""
    return integer_divide(as_column(count).cast("bigint") * percent + 99, 100)


def code_to_name(code: ColumnOrName, names: Mapping[int, str]) -> Column:
    """Look up the name of a numeric code, returning null for unknown codes."""
    lookup_map = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    return F.try_element_at(lookup_map, as_column(code))
