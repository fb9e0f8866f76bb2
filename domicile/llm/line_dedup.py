"""Remove boilerplate lines that repeat across a host's pages. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from domicile.llm.frames import temp_column_names, text_or_empty
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import materialize
from domicile.operators.skew import HotKeys, find_hot_keys

_WHITESPACE_CHARS = " \t\r"


def drop_boilerplate(
    docs: DataFrame,
    host: str | Column = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Drop lines that appear on more than `max_ratio` of their host's pages.

    `host` is a column name or an expression, such as `url_filter.url_host("url")`. Lines are split
    on line feeds, compared exactly after trimming whitespace, and counted once per page. Adds
    `kept_text` (the remaining lines, unmodified), `n_lines` and `n_dropped_lines`.

    On a small host, the ratio alone would remove the content of unique and duplicated pages alike.
    A line on fewer than `min_pages` pages is therefore dropped only if it appears on at least two,
    and one of them is original: its lines within the ratio have at least as many characters as its
    low-count candidate lines. If the line is on most of the host's pages, any original text is
    enough.

    Blank lines are always kept, as are all lines of pages with a null host. Null or empty text
    counts as a page with no lines. Duplicate rows count as separate pages.
    """
    host_col, lines_col, hashes_col, kept_col = temp_column_names(
        docs, "site", "lines", "common", "kept"
    )
    text = text_or_empty()
    split_lines = when(text != "", split(text, "\n")).otherwise(array())
    pages_df = docs.withColumns(
        {host_col: col(host) if isinstance(host, str) else host, lines_col: split_lines}
    )
    hot_keys = find_hot_keys(pages_df, [host_col])
    boilerplate_df = _find_boilerplate_hashes(
        pages_df, host_col, lines_col, hot_keys, max_ratio, min_pages
    ).toDF(host_col, hashes_col)

    def drop_matching_lines(hashes: Column) -> Column:
        return F.filter(
            lines_col,
            lambda line: ~_sorted_array_contains(hashes, xxhash64(_trim_line(line))),
        )

    # Materialize the lookup table so that Spark has its actual size when deciding to broadcast it.
    joined_df = lookup_join(
        pages_df.drop(lines_col),
        materialize(boilerplate_df, "boilerplate"),
        [host_col],
        hot=hot_keys,
    )
    remaining_lines = transform(
        array(coalesce(hashes_col, array())), drop_matching_lines
    )[0]
    columns = {
        "kept_text": array_join(kept_col, "\n"),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped_lines": (size(lines_col) - size(kept_col)).cast("long"),
    }
    filtered_df = joined_df.withColumn(lines_col, split_lines).withColumn(
        kept_col, remaining_lines
    )
    return filtered_df.withColumns(columns).drop(
        host_col, lines_col, hashes_col, kept_col
    )


def _find_boilerplate_hashes(
    pages_df: DataFrame,
    host_col: str,
    lines_col: str,
    hot_keys: HotKeys,
    max_ratio: float,
    min_pages: int,
) -> DataFrame:
    """Return a sorted array of boilerplate line hashes per host. Only hashes are shuffled.

    The array size is bounded by the host's mean number of lines per page divided by `max_ratio`,
    regardless of how many pages the host has.
    """
    nonblank_lines = array_remove(transform(lines_col, _trim_line), "")
    pages_df = pages_df.filter(isnotnull(host_col)).select(
        host_col, nonblank_lines.alias("filled")
    )
    hashes = array_distinct(transform("filled", lambda line: xxhash64(line)))
    lines_df = pages_df.select(host_col, explode(hashes).alias("line"))
    count = col("count")
    counts_df = (
        lines_df.groupBy(host_col, "line").count().filter(count >= min(min_pages, 2))
    )
    totals_df = pages_df.groupBy(host_col).agg(F.count("*").alias("pages"))
    flags = {"few": count < min_pages, "most": count * 2 > col("pages")}
    candidates_df = lookup_join(
        counts_df, totals_df, [host_col], "inner", hot_keys
    ).filter(count / col("pages") > max_ratio)
    candidates_df = materialize(candidates_df.withColumns(flags), "repeated-lines")
    boilerplate_df = candidates_df.filter("NOT few").select(host_col, "line")
    boilerplate_df = boilerplate_df.union(
        _filter_lines_on_original_pages(pages_df, candidates_df, host_col, hot_keys)
    )
    return boilerplate_df.groupBy(host_col).agg(sort_array(collect_list("line")))


def _filter_lines_on_original_pages(
    pages_df: DataFrame, candidates_df: DataFrame, host_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Return the low-count candidate lines that appear on a page with enough original text."""

    def collect_hashes(condition: str) -> Column:
        return sort_array(collect_list(when(expr(condition), col("line"))))

    def match_lines(hashes_col: str) -> Column:
        return F.filter(
            "filled",
            lambda line: _sorted_array_contains(col(hashes_col), xxhash64(line)),
        )

    def count_chars(lines: Column | str) -> Column:
        return length(array_join(lines, ""))

    conditions = {"above": "true", "few": "few", "most": "few AND most"}
    hashes_df = candidates_df.groupBy(host_col).agg(
        *(
            collect_hashes(condition).alias(name)
            for name, condition in conditions.items()
        )
    )
    joined_df = lookup_join(
        pages_df,
        materialize(hashes_df.filter("size(few) > 0"), "few"),
        [host_col],
        "inner",
        hot_keys,
    )
    original_chars = count_chars("filled") - count_chars(match_lines("above"))
    confirmed_lines = when(
        original_chars >= count_chars(match_lines("few")), match_lines("few")
    ).when(original_chars > 0, match_lines("most"))
    return (
        joined_df.select(host_col, explode(confirmed_lines))
        .select(host_col, xxhash64("col"))
        .distinct()
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE_CHARS))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search to avoid quadratic cost on long pages with many hashes."""
    exponents = sequence(
        floor(log2(size(sorted_array) + 1)).cast("int"), lit(0), lit(-1)
    )

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, exponent: Column) -> Column:
            next_offset = offset + call_function("shiftleft", lit(1), exponent)
            return when(
                get(sorted_array, next_offset - 1) < target, next_offset
            ).otherwise(offset)

        return get(sorted_array, aggregate(exponents, lit(0), advance)).eqNullSafe(
            target
        )

    return exists(array(value), binary_search)
