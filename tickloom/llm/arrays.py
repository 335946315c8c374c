"""Array expressions with near-linear cost in the array length, so they scale to long texts."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the running sums of non-negative numbers, or running maxima with `F.greatest`.

    Uses a prefix scan in which each pass doubles the range that an element covers. Appending to an
    array inside `aggregate` would copy that array once per element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(items))) - 1), items, scan_step
        )

    return bind(values, scan)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full bigint range."""
    return call_function("div", dividend, lit(divisor))
