"""As-of joins: attach the state in effect at each row's time without a pairwise range join."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from domicile.functions.search import long_array, search_sorted
from domicile.operators.timelines import (
    CUMULATIVE_FRAME,
    Timeline,
    apply_over_timelines,
    max_aggregate,
)

# Step tables up to this size are inlined as literals; larger ones are joined with a shuffle.
MAX_LITERAL_STEPS = 10_000


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    *,
    distinct: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the maximum `state_col` among `states` with the same key, at or before each row's time.

    Both DataFrames must have the `keys` and `time_col` columns. To get the latest state, use a
    struct of its time followed by any tiebreakers. Null keys and times never match.
    If `distinct` is set, exact duplicates in `df` are removed. If given, `like` is sampled
    instead of `df` to detect hot keys.

    Both inputs are sorted into a single timeline, so the work is linear even when a key has
    millions of rows on both sides.
    """
    valid_states = states.select(*keys, time_col, state_col).dropna(
        subset=[*keys, time_col]
    )

    def union_states(left_df: DataFrame) -> DataFrame:
        return left_df.withColumn("_asks", lit(True)).unionByName(
            valid_states.withColumn("_asks", lit(False)), allowMissingColumns=True
        )

    def resolve_states(timeline: Timeline, events: DataFrame) -> DataFrame:
        events = timeline.distinct(events) if distinct else events
        resolved = timeline.accumulate(
            events, CUMULATIVE_FRAME, _found=max_aggregate(state_col)
        ).filter("_asks")
        return resolved if distinct else timeline.unfold(resolved)

    sample_df = union_states((df if like is None else like).select(*keys, time_col))
    joined = apply_over_timelines(
        union_states(df), keys, [time_col, "_asks"], resolve_states, sample_df
    )
    return joined.select(*df.columns, col("_found").alias(state_col))


def step_lookup(
    df: DataFrame, steps: DataFrame, time_col: str, value: str
) -> DataFrame:
    """Run a keyless `as_of_join` on integer `time_col` and `value`, optimized for small `steps`.

    A small table is inlined as array literals and searched per row, which avoids a shuffle.
    """
    steps = steps.select(time_col, value).dropna()
    step_rows = sorted(map(tuple, steps.limit(MAX_LITERAL_STEPS + 1).collect()))
    if len(step_rows) > MAX_LITERAL_STEPS:
        df, steps = (side.withColumn("_all", lit(0)) for side in (df, steps))
        return as_of_join(df, steps, ["_all"], time_col, value).drop("_all")
    positions = long_array([position for position, _ in step_rows])
    values = long_array(list(accumulate((value for _, value in step_rows), max)))
    return df.withColumn(
        value, get(values, search_sorted(positions, len(step_rows), col(time_col)) - 1)
    )
