"""Shared helpers for conditional expressions and integer arithmetic."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Return `condition` with null treated as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if there is none."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in input order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def any_column_differs(
    columns: Iterable[str], other_row: str = "previous", null_safe: bool = False
) -> Column:
    """Check whether any column differs from the matching field of the `other_row` struct.

    A change to or from null counts only when `null_safe` is set. The result is false if the
    struct is null, and is never null itself.
    """
    pairs = [(col(name), col(f"{other_row}.{name}")) for name in columns]
    if null_safe:
        return isnotnull(other_row) & any_of(
            ~current.eqNullSafe(other) for current, other in pairs
        )
    return holds(any_of(current != other for current, other in pairs))


def sum_if(condition: Column, weight: ColumnOrName) -> Column:
    """Sum `weight` over the rows where `condition` is true. Other rows contribute 0."""
    return F.sum(when(condition, to_column(weight)).otherwise(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return call_function(
        "div", to_column(dividend).cast("long"), lit(divisor).cast("long")
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` (modulo 64) set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
