"""Small helpers for nullable and nested columns."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    lit,
    max_by,
    min_by,
    size,
    struct,
    transform,
    when,
)


def column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced for every element of an array."""
    return transform(array(value), func)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, pairwise so that the expression tree stays shallow even with hundreds of them."""
    conditions = list(conditions) or [lit(False)]
    while len(conditions) > 1:
        conditions = [reduce(operator.or_, pair) for pair in batched(conditions, 2)]
    return conditions[0]


def all_not_null(*cols: Column | str) -> Column:
    """Return true where all columns are non-null."""
    return all_of(column(col).isNotNull() for col in cols)


def null_to_false(condition: Column | str) -> Column:
    """Replace null with false so that the condition can be negated and counted safely."""
    return coalesce(condition, lit(False))


def null_to_zero(col: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def sum_or_zero(col: Column | str) -> Column:
    """Return the sum of the non-null values in a group, or 0 if there are none."""
    return null_to_zero(F.sum(col))


def count_elements(collection: Column | str) -> Column:
    """Return the size of an array or map, or 0 for null, regardless of ANSI mode."""
    return greatest(size(collection), lit(0))


def sum_elements(array_col: Column | str, sum_type: str = "bigint") -> Column:
    """Sum the non-null elements of an array, returning 0 for a null or empty array."""
    zero = lit(0).cast(sum_type)
    total = aggregate(
        array_col, zero, lambda acc, x: (acc + null_to_zero(x)).cast(sum_type)
    )
    return coalesce(total, zero)


def first_non_null(col: Column | str, *order: Column | str) -> Column:
    """Return the first non-null value in a group, sorted ascending by ``order``."""
    return min_by(col, when(all_not_null(col), struct(*order)))


def last_non_null(col: Column | str, *order: Column | str) -> Column:
    """Return the last non-null value in a group, sorted ascending by ``order``."""
    return max_by(col, when(all_not_null(col), struct(*order)))
