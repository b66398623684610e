"""Validation and cleaning expressions for numeric, categorical and label columns."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_multiply, when

UNKNOWN = "unknown"


def is_finite(name: str) -> Column:
    """Return true for finite values and false (never null) for null, NaN and infinity."""
    value = col(name)
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def all_finite(names: Iterable[str]) -> Column:
    """Return true if all the given columns are finite, else false."""
    return reduce(and_, map(is_finite, names))


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null."""
    value = col(name).cast("double")
    return when(F.abs(value) < math.inf, value)


def category(name: str) -> Column:
    """Cast text, booleans or codes to string as is, replacing null with 'unknown'."""
    return coalesce(col(name).cast("string"), lit(UNKNOWN))


def is_labelled(name: str) -> Column:
    """Return true if the label is 0 or 1, else false."""
    return col(name).isNotNull() & col(name).isin(0, 1)


def is_probability(name: str) -> Column:
    """Return true for values in [0, 1], which excludes NaN."""
    return col(name).between(0.0, 1.0)


def round_down(name: str, width: int) -> Column:
    """Round down to a multiple of ``width``, returning null for non-finite values."""
    return try_multiply(floor(finite(name) / width), lit(width))


def total(values: Column | str) -> Column:
    """Sum the values in a group, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals, since a long overflows above three billion rows each."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def has_variance(name: str) -> Column:
    """Check whether min < max in a group, since rounding can give a constant nonzero variance."""
    return F.min(name) < F.max(name)
