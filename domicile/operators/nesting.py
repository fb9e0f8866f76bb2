"""Collect rows into ordered arrays of structs per key, with optional pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from domicile.functions.logic import integer_divide
from domicile.operators.timelines import (
    COPIES_COLUMN,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    Timeline,
    apply_over_timelines,
    total,
)

_REPEAT_COUNT_COLUMN = "_times"


def nest_in_timeline(
    timeline: Timeline,
    df: DataFrame,
    fields: Sequence[str],
    name: str,
    *,
    times: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Collect each key's rows, in timeline order, into the array `name` as structs of `fields`.

    `times` names a column with each row's repeat count; 0 keeps the key without adding an entry.

    Without `page_size`, returns one row per key. A hot key's array is sorted in parallel slices,
    but the result must still fit within Spark's 2 GB row limit. With `page_size`, returns one row
    per (key, `page_no`) along with the key's `page_count`, and each array has at most `page_size`
    entries.
    """
    weight = col(times) * col(COPIES_COLUMN) if times else col(COPIES_COLUMN)
    weighted = df.withColumn(_REPEAT_COUNT_COLUMN, weight)
    entries = _collect_sorted_entries(
        list(dict.fromkeys([*timeline.order, *fields])), fields
    )
    if page_size is None:
        return timeline.gather(weighted, entries, name)
    if page_size < 1:
        raise ValueError(f"page_size must be positive, got {page_size}")
    paged = _assign_pages(timeline, weighted, page_size)
    if times:
        # Repartition by page, since repeat counts can give a key with few rows very many pages.
        paged = paged.repartition(*timeline.keys, "page_no")
    return paged.groupBy(*timeline.keys, "page_no", "page_count").agg(
        entries.alias(name)
    )


def nest(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    fields: Sequence[str],
    name: str,
    *,
    times: str | None = None,
    page_size: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run `nest_in_timeline` as a standalone operation. See `apply_over_timelines` for `like`."""

    def nest_subset(timeline: Timeline, subset: DataFrame) -> DataFrame:
        return nest_in_timeline(
            timeline, subset, fields, name, times=times, page_size=page_size
        )

    return apply_over_timelines(df, [key], order, nest_subset, like)


def _collect_sorted_entries(sort_cols: Sequence[str], fields: Sequence[str]) -> Column:
    """Aggregate a group's entries into an array sorted by `sort_cols`, expanding repeat counts."""

    def repeat_entry(row: Column) -> Column:
        entry = struct(*[row[field].alias(field) for field in fields])
        return array_repeat(entry, row[_REPEAT_COUNT_COLUMN].cast("int"))

    sorted_rows = sort_array(collect_list(struct(*sort_cols, _REPEAT_COUNT_COLUMN)))
    return flatten(transform(sorted_rows, repeat_entry))


def _assign_pages(timeline: Timeline, df: DataFrame, page_size: int) -> DataFrame:
    """Add `page_no` and `page_count`, splitting a repeated row across the pages it spans."""

    def get_page_no(entry_no: Column) -> Column:
        return (integer_divide(greatest(entry_no - 1, lit(0)), page_size) + 1).cast(
            "int"
        )

    counted = timeline.accumulate(
        df, UNBOUNDED_FRAME, _entries=total(_REPEAT_COUNT_COLUMN)
    )
    numbered = timeline.accumulate(
        counted, CUMULATIVE_FRAME, _last=total(_REPEAT_COUNT_COLUMN)
    )
    end_offset = col("_last")
    start_offset = end_offset - col(_REPEAT_COUNT_COLUMN)
    pages = sequence(
        get_page_no(least(start_offset + 1, end_offset)), get_page_no(end_offset)
    )
    page_end = col("page_no").cast("long") * page_size
    repeats_on_page = least(end_offset, page_end) - greatest(
        start_offset, page_end - page_size
    )
    return numbered.withColumn("page_no", explode(pages)).withColumns(
        {
            "page_count": get_page_no(col("_entries")),
            _REPEAT_COUNT_COLUMN: repeats_on_page,
        }
    )
