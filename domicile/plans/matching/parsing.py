"""Parse free-text address lines into their parts.

Parts are extracted in sequence, the most distinctive first, and the remaining text is the street.
Parsing uses regular expressions and runs entirely in the JVM.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    nvl2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    str_to_map,
    struct,
    translate,
    trim,
    try_element_at,
    when,
)

from domicile.functions.logic import all_matching_labels, first_matching_label
from domicile.functions.text import (
    STREET_ABBREVIATIONS,
    normalize_alphanumeric,
    normalize_nfc,
    bounded_edit_distance,
    null_if_empty,
)
from domicile.plans.history.changes import street_changes
from domicile.sources.tables import ADDRESS_LINES, APPLICATIONS, REGISTER, VERSIONS

ADDRESS_PARTS = [
    "house_number",
    "street_name",
    "street_type",
    "written_type",
    "unit_type",
    "unit_number",
    "box_number",
    "care_of",
    "delivery_notes",
]

# Street suffixes and unit designators, with their abbreviations.
_STREET_WORDS = (
    "avenue boulevard close court drive grove lane park place plaza road square street terrace way "
    "wharf"
)
_UNIT_WORDS = "apartment flat floor room suite unit"
STREET_TYPES = {word: word for word in _STREET_WORDS.split()} | STREET_ABBREVIATIONS
UNIT_TYPES = {word: word for word in _UNIT_WORDS.split()} | {
    "apt": "apartment",
    "ste": "suite",
}

# Parenthesized notes: "(ring twice)", "(leave it (if dry) outside)", and "(never closed".
_NOTE_PATTERN = r"\(((?:[^()]++|\([^()]*+\)|\()*+)\)?"
# "c/o Ada Fen", "Attn: Ada Fen", up to a comma, a line break or a house number.
_CARE_OF_PATTERN = (
    r"(?i)\b(?:c/o|attn)\b[:., ]*+((?:[^,\n ]++| (?![0-9]+\S* [^\s,]))*+)"
)
# The first line that starts with a house number, falling back to the first line.
_STREET_LINE_PATTERN = r"(?s)\A(?:(.*?\n)??(?=[0-9]))?([^\n]*)(.*)"
# "PO Box 12", "P.O.Box 12", and "PO Box1 2" with a misplaced space.
_PO_BOX_PATTERN = r"(?im)(?:\bp[., ]*o[., ]*|^ ?)box[ #]*([0-9]+(?: [0-9]+ ?$)?)"
# "Flat 4", "Apt. 9A".
_UNIT_PATTERN = rf"(?i)\b({'|'.join(UNIT_TYPES)})[., #]*([0-9]+[a-z]?)\b"
# A possibly misspelled keyword followed by a number: "PO Bxo 12", "Uint 7".
_WORD_AND_NUMBER_PATTERN = r"(?i)^([a-z][a-z., ]{1,10}?) ?([0-9]+[a-z]?)$"
# "12", "12B", "3-5".
_HOUSE_NUMBER_PATTERN = r"(?i)^([0-9]+(?:[-/][0-9]+)?(?:[a-z](?![\p{L}\p{M}]))?)"
# The position of the missing space in "MillAvenue".
_JOINED_STREET_TYPE_PATTERN = (
    rf"(?=[A-Z])(?<=\p{{Ll}})(?=(?:{'|'.join(map(str.title, STREET_TYPES))})\.?$)"
)


def with_address_parts(
    df: DataFrame, line_col: str, output_col: str = "parts"
) -> DataFrame:
    """Add the struct `output_col` with the fields in `ADDRESS_PARTS`. Missing parts are null.

    Parts may appear in any order. Delivery notes consist of parenthesized text and extra lines
    that contain no other part. Street and unit types are expanded, lowercased and fuzzy-matched
    to tolerate typos. For a fuzzy-matched street type, `written_type` keeps the original word.
    """
    notes = regexp_extract_all(line_col, lit(_NOTE_PATTERN))
    line_without_notes = regexp_replace(line_col, _NOTE_PATTERN, ",")
    normalized_line = regexp_replace(line_without_notes, r"[\s\p{Z}&&[^\r\n]]+", " ")
    parsed_df = df.withColumns(
        {"_notes": notes, "_rest": translate(normalized_line, "\r", "\n")}
    )
    parsed_df = _extract_parts(parsed_df, _PO_BOX_PATTERN, "_box_number")
    parsed_df = _extract_parts(parsed_df, _UNIT_PATTERN, "_unit_type", "_unit_number")
    parsed_df = _extract_extra_lines(
        _extract_parts(parsed_df, _CARE_OF_PATTERN, "_care_of")
    )
    parsed_df = _extract_misspelled_keyword(parsed_df)
    parsed_df = _extract_street(
        _extract_parts(parsed_df, _HOUSE_NUMBER_PATTERN, "_house_number")
    )
    parts = [null_if_empty(trim(f"_{part}")).alias(part) for part in ADDRESS_PARTS]
    # Predicate pushdown through the steps above would duplicate their expressions thousands of
    # times. Exploding a single-element array blocks the pushdown without changing the result.
    return parsed_df.select(
        *df.columns, explode(array(struct(*parts))).alias(output_col)
    )


def line_kind(parts_col: str = "parts") -> Column:
    """Classify a parsed line by its primary part: street, box, unit, care_of, notes or blank."""
    part_by_kind = {
        "street": coalesce(f"{parts_col}.street_name", f"{parts_col}.house_number"),
        "box": col(f"{parts_col}.box_number"),
        "unit": col(f"{parts_col}.unit_number"),
        "care_of": col(f"{parts_col}.care_of"),
        "notes": col(f"{parts_col}.delivery_notes"),
    }
    return first_matching_label(
        {kind: part.isNotNull() for kind, part in part_by_kind.items()}, "blank"
    )


def parse_all_lines(versions: DataFrame, register: DataFrame) -> DataFrame:
    """Parse every distinct first and second address line and count its occurrences."""
    lines_df = versions.select(
        explode(array(*ADDRESS_LINES)).alias("address_line")
    ).union(
        register.select(explode(array("address_line_1_text", "address_line2_text")))
    )
    counts_df = (
        lines_df.dropna().groupBy("address_line").agg(count("*").alias("occurrences"))
    )
    parsed_df = with_address_parts(counts_df, "address_line")
    return parsed_df.select(
        *counts_df.columns, line_kind().alias("line_kind"), "parts.*"
    )


def address_line_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse address lines into house number, street, unit, PO box and delivery notes."""
    return parse_all_lines(
        VERSIONS.load(spark, data_dir), REGISTER.load(spark, data_dir)
    )


def application_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the single-field address of each account application into its parts."""
    applications = (
        APPLICATIONS.load(spark, data_dir)
        .select("application_id", "address_line")
        .distinct()
    )
    parsed_df = with_address_parts(applications, "address_line")
    return parsed_df.select(
        *applications.columns, line_kind().alias("line_kind"), "parts.*"
    )


def changed_parts(versions: DataFrame) -> DataFrame:
    """Return each street line change with the parts whose alphanumeric content differs."""
    changes_df = street_changes(versions)
    normalized_df = changes_df.withColumns(
        {side: normalize_nfc(f"{side}_line") for side in ("old", "new")}
    )
    parsed_df = with_address_parts(
        with_address_parts(normalized_df, "old", "before"), "new", "after"
    )
    change_conditions = {
        part: ~equal_null(f"before.{part}", f"after.{part}")
        & ~equal_null(
            normalize_alphanumeric(f"before.{part}"),
            normalize_alphanumeric(f"after.{part}"),
        )
        for part in ADDRESS_PARTS
        if part != "written_type"
    }
    return parsed_df.select(
        *changes_df.columns,
        all_matching_labels(change_conditions).alias("changed_parts"),
    )


def address_part_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down street changes by part, to distinguish a new house number from a new street."""
    return changed_parts(VERSIONS.load(spark, data_dir))


def _extract_parts(df: DataFrame, pattern: str, *output_cols: str) -> DataFrame:
    """Remove the first `pattern` match from `_rest` and put its capture groups in `output_cols`."""
    groups = {
        name: regexp_extract("_rest", pattern, n)
        for n, name in enumerate(output_cols, start=1)
    }
    remainder = regexp_replace("_rest", f"{pattern}(?<after>(?s:.*))", ",${after}")
    return df.withColumns(groups | {"_rest": btrim(remainder, lit(" ,\n"))})


def _extract_extra_lines(df: DataFrame) -> DataFrame:
    """Keep only the street line in `_rest` and move the other lines to the delivery notes.

    If the address has a PO box and `_rest` contains no digits, all lines become notes.
    """
    before, street, after = (
        regexp_extract("_rest", _STREET_LINE_PATTERN, n) for n in (1, 2, 3)
    )
    is_box_only = (col("_box_number") != "") & ~col("_rest").rlike("[0-9]")
    extra_lines = when(is_box_only, col("_rest")).otherwise(concat(before, after))
    notes = array_remove(concat("_notes", split(extra_lines, "\n")), "")
    remainder = when(is_box_only, "").otherwise(street)
    normalized_df = df.withColumn(
        "_rest", regexp_replace("_rest", r"[ ,]*+\n[ ,\n]*", "\n")
    )
    return normalized_df.withColumns(
        {"_delivery_notes": array_join(notes, "; "), "_rest": remainder}
    )


def _extract_misspelled_keyword(df: DataFrame) -> DataFrame:
    """Parse `_rest` as a PO box or unit if it is a fuzzy-matched keyword followed by a number."""
    keyword = normalize_alphanumeric(
        regexp_extract("_rest", _WORD_AND_NUMBER_PATTERN, 1)
    )
    number = regexp_extract("_rest", _WORD_AND_NUMBER_PATTERN, 2)
    corrected_keyword = _fuzzy_lookup(
        col("_keyword"), UNIT_TYPES | {"pobox": "box"}, min_letters=3
    )
    is_box = col("_meant") == "box"
    is_unit = col("_meant") != "box"
    canonical_unit_type = _exact_lookup(lower("_unit_type"), UNIT_TYPES)
    return (
        df.withColumn("_keyword", keyword)
        .withColumn("_meant", corrected_keyword)
        .withColumns(
            {
                "_box_number": when(is_box, number).otherwise(
                    normalize_alphanumeric("_box_number")
                ),
                "_unit_type": when(is_unit, col("_meant")).otherwise(
                    canonical_unit_type
                ),
                "_unit_number": when(is_unit, number).otherwise(col("_unit_number")),
                "_rest": when(isnull("_meant"), col("_rest")).otherwise(""),
            }
        )
    )


def _extract_street(df: DataFrame) -> DataFrame:
    """Split `_rest` into a street name and, if the last word matches one, a street type."""
    normalized_line = regexp_replace("_rest", _JOINED_STREET_TYPE_PATTERN, " ")
    street_name = regexp_replace("_rest", r",? [^ ]+$", "")
    raw_suffix = regexp_extract("_rest", r" ([^ ]+)$", 1)
    is_fuzzy_match = isnotnull("_street_type") & ~col("_last_word").isin(*STREET_TYPES)
    return (
        df.withColumn("_rest", normalized_line)
        .withColumn("_last_word", normalize_alphanumeric(raw_suffix))
        .withColumn(
            "_street_type",
            _fuzzy_lookup(col("_last_word"), STREET_TYPES, min_letters=6),
        )
        .withColumn("_written_type", when(is_fuzzy_match, raw_suffix))
        .withColumn("_street_name", nvl2("_street_type", street_name, "_rest"))
    )


def _fuzzy_lookup(word: Column, vocabulary: dict[str, str], min_letters: int) -> Column:
    """Look up `word` in `vocabulary`, falling back to a match with one typo.

    Transposed, doubled or dropped letters are accepted for entries longer than two letters. Other
    edits can turn short entries into real words, such as "bay" and "palace", so they are only
    accepted for entries with at least `min_letters` letters.
    """
    typo_lookup = {
        typo: canonical
        for entry, canonical in vocabulary.items()
        for typo in _generate_typos(entry)
        if len(entry) > 2
    }
    edit_distance_matches = [
        when(bounded_edit_distance(word, lit(entry), 1).isNotNull(), canonical)
        for entry, canonical in vocabulary.items()
        if len(entry) >= min_letters
    ]
    return when(
        word != "",
        coalesce(_exact_lookup(word, typo_lookup | vocabulary), *edit_distance_matches),
    )


def _generate_typos(word: str) -> Iterator[str]:
    for i, letter in enumerate(word):
        head, tail = word[:i], word[i + 1 :]
        yield from (
            head + tail[:1] + letter + tail[1:],
            head + 2 * letter + tail,
            head + tail,
        )


def _exact_lookup(word: Column, vocabulary: dict[str, str]) -> Column:
    lookup_map = str_to_map(lit(",".join(map(":".join, vocabulary.items()))))
    return try_element_at(lookup_map, word)
