"""Text normalization for address matching, from least to most aggressive."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    trim,
    when,
)

from domicile.functions.logic import ColumnOrName, to_column

# Street type abbreviations and their expansions.
STREET_ABBREVIATIONS = {
    "st": "street",
    "rd": "road",
    "ln": "lane",
    "ave": "avenue",
    "dr": "drive",
    "blvd": "boulevard",
    "sq": "square",
}

_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]+"


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(to_column(text), lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces (U+0020)."""
    return isnull(text) | (trim(text) == "")


def is_ascii(text: ColumnOrName) -> Column:
    return octet_length(text) == length(text)


def lower_trim(text: ColumnOrName) -> Column:
    """Lowercase the text and trim leading and trailing spaces (U+0020 only)."""
    return trim(lower(text))


def squeezed(text: ColumnOrName) -> Column:
    """Normalize like `lower_trim`, also collapsing each run of ASCII whitespace to one space."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase the text and keep only letters and digits."""
    return regexp_replace(lower(text), _NON_WORD_PATTERN, "")


def words(text: ColumnOrName) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return array_remove(
        split(regexp_replace(lower(text), _NON_WORD_PATTERN, " "), " "), ""
    )


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, so non-ASCII text uses a UDF."""

    @pandas_udf("string")
    def compose(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return coalesce(compose(when(~is_ascii(text), to_column(text))), text)


def standard_form(line: ColumnOrName) -> Column:
    """Standardize an address line's case, punctuation, Unicode form and abbreviations."""
    # Pad each word with its own spaces so whole words can be replaced without a regex.
    padded = concat(lit(" "), lower(normalize_nfc(line)), lit(" "))
    spaced = regexp_replace(padded, _NON_WORD_PATTERN, "  ")
    for abbreviation, expansion in STREET_ABBREVIATIONS.items():
        spaced = replace(spaced, lit(f" {abbreviation} "), lit(f" {expansion} "))
    return trim(replace(spaced, lit("  "), lit(" ")))


def bounded_edit_distance(
    left: ColumnOrName, right: ColumnOrName, threshold: int
) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `threshold`."""
    return nullif(levenshtein(left, right, threshold), lit(-1))


def json_object(*fields: ColumnOrName) -> Column:
    """Serialize to compact JSON, keeping key order and nulls, with second-precision timestamps."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    return to_json(struct(*fields), options)
