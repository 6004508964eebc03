"""Native column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable to avoid recomputing it per array element."""
    return transform(array(value), func)[0]


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Integer division, exact for all 64-bit values."""
    return call_function("div", dividend, divisor)
