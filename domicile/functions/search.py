"""Binary search over a small literal array, used to assign rows to ranges without a join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    lit,
    transform,
    try_element_at,
    when,
)


def long_array(values: Sequence[int]) -> Column:
    """Build an `array<long>` literal in a single call, regardless of its length."""
    return expr(
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS array<long>)"
    )


def search_sorted(
    sorted_array: Column, length: int, value: Column, strict: bool = False
) -> Column:
    """Count the elements <= `value` (< if `strict`) in an ascending array of size `length`."""
    step_sizes = long_array(
        [1 << power for power in reversed(range(length.bit_length()))]
    )

    def search(target: Column) -> Column:
        def advance(rank: Column, step: Column) -> Column:
            next_rank = (rank + step).cast("int")
            element = try_element_at(sorted_array, next_rank)
            return when(
                element < target if strict else element <= target, next_rank
            ).otherwise(rank)

        return aggregate(step_sizes, lit(0), advance)

    # Bind `value` as a lambda argument so it is evaluated once rather than at every step.
    return transform(array(value), search)[0]
