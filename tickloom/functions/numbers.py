"""Predicates and ranks for numbers that may be null, NaN or infinite."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.time import floor_div


def is_finite(column_name: str) -> Column:
    """Check for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(column_name) < float("inf")


def is_valid_price(column_name: str) -> Column:
    """Check for finite, positive prices using two comparisons that allow Parquet predicate pushdown."""
    return (col(column_name) > 0) & (col(column_name) < float("inf"))


def ceiling_rank(share: float, count: Column) -> Column:
    """Return the 1-based rank `ceil(share * count)` without floating-point error."""
    ratio = Fraction(str(share))
    return floor_div(
        count * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )


def nearest_rank(share: float, count: Column) -> Column:
    """Return the 1-based rank of quantile `share`: `1 + share * (count - 1)`, rounded half up."""
    ratio = Fraction(str(share))
    scaled_numerator = (count - 1) * (2 * ratio.numerator) + ratio.denominator
    return floor_div(scaled_numerator, 2 * ratio.denominator) + 1
