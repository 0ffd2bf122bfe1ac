"""Column expression helpers for processing whole texts with Spark's built-in array functions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def ascii_lower(column: Column) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A named column is not enough: Spark may inline it into a lambda, where it is re-evaluated for
    every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sums or maxima of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def prefix_scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
        return F.aggregate(exponents, values, scan_step)

    return let(numbers, prefix_scan)
