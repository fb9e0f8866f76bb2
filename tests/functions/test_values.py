"""Tests for dates, text normalization, CSV parsing and change flags. Bad inputs are synthetic."""

import bisect
import datetime
from itertools import product

from pyspark.sql.functions import col

from domicile.functions.csv_records import parse_record
from domicile.functions.logic import any_column_differs
from domicile.functions.search import long_array, search_sorted
from domicile.functions.text import json_object, squeezed, standard_form
from domicile.functions.times import strict_date, strict_time, time_text, whole_seconds
from domicile.operators.timelines import with_previous
from tests.support import OPEN_END_TS, make_df, time


def apply_to_values(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


def test_strict_date_parses_only_valid_dates_in_exact_format(spark):
    invalid_values = [
        "2023-02-29",
        "2024-2-1",
        "2024-02-01 ",
        "2024-02-01\n",
        "0000-01-01",
        "",
        None,
    ]
    expected = dict.fromkeys(invalid_values) | {
        "2024-02-29": datetime.date(2024, 2, 29)
    }
    assert apply_to_values(spark, strict_date, expected) == expected


def test_strict_time_parses_only_valid_timestamps_in_exact_format(spark):
    invalid_values = [
        "5999-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
        "2024-02-30 00:00:00",
    ]
    expected = dict.fromkeys(invalid_values) | {"5999-01-01 00:00:00": OPEN_END_TS}
    assert apply_to_values(spark, strict_time, expected) == expected


def test_timestamp_functions_ignore_session_dst(skewed_spark):
    dst_gap_ts = time("2024-03-10 02:30:00.9")
    pre_epoch_ts = time("1969-12-31 23:59:59.5")
    formatted = apply_to_values(skewed_spark, time_text, [dst_gap_ts], "timestamp_ntz")
    epoch_seconds = apply_to_values(
        skewed_spark, whole_seconds, [dst_gap_ts, pre_epoch_ts], "timestamp_ntz"
    )
    assert formatted == {dst_gap_ts: "2024-03-10 02:30:00"}
    assert epoch_seconds == {dst_gap_ts: 1_710_037_800, pre_epoch_ts: -1}


def test_squeezed_collapses_only_ascii_whitespace(spark):
    expected = {" 1\t MILL\r\nSt ": "1 mill st", "1\u00a0Mill": "1\u00a0mill", "\n": ""}
    assert apply_to_values(spark, squeezed, expected) == expected


def test_standard_form_composes_accents_and_expands_whole_word_abbreviations(spark):
    expected = {
        "7, Cafe\u0301  RD.": "7 caf\u00e9 road",
        "St St 1st Stone": "street street 1st stone",
        "-": "",
    }
    assert apply_to_values(spark, standard_form, expected) == expected


def test_json_is_compact_with_explicit_nulls(spark):
    expected = {'\u0416"\\/\t': '{"value":"\u0416\\"\\\\/\\t"}', None: '{"value":null}'}
    assert apply_to_values(spark, json_object, expected) == expected


def test_csv_parser_enforces_strict_grammar(spark):
    long_text = 'x"' * 20_000
    expected = {
        'a,"b,c"': ("a", "b,c"),
        '"""a"""," b\\"': ('"a"', " b\\"),
        '"",': (None, None),
        " , ": (" ", " "),
        "#a,b": ("#a", "b"),
        '"' + long_text.replace('"', '""') + '",b': (long_text, "b"),
    } | dict.fromkeys(["a", "a,b,c", 'a"b,c', '"a"b,c', ' "a",b', '"a,b', ""])
    assert (
        apply_to_values(
            spark, lambda line: parse_record(line, ["one", "two"]), expected
        )
        == expected
    )


def test_short_csv_fields_round_trip(spark):
    def quote_field(text):
        return '"' + text.replace('"', '""') + '"'

    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product('a",\\ \r', repeat=size)
    ]
    expected = {
        f"{quote_field(text)},{quote_field(text)}": (text, text) for text in texts
    }
    expected |= {
        f"{text},{text}": (text, text) for text in texts if not set(text) & set('",')
    }
    assert (
        apply_to_values(
            spark, lambda line: parse_record(line, ["one", "two"]), expected
        )
        == expected
    )


def test_search_sorted_matches_bisect_right(spark):
    for boundaries in ([], [3], [0, 2, 2, 5], list(range(7))):
        expected = {
            value: bisect.bisect_right(boundaries, value) for value in range(-1, 8)
        }
        rank = search_sorted(long_array(boundaries), len(boundaries), col("id"))
        assert dict(spark.range(-1, 8).select("id", rank).collect()) == expected


def test_changes_to_and_from_null_are_detected_only_when_null_safe(spark):
    lines = ["A", "A", "B", None, "B", "A"]
    df = make_df(
        spark, "id int, n int, line string", [(1, *row) for row in enumerate(lines)]
    )
    lagged_df = with_previous(df, ["id"], ["n", "line"], ["line"]).orderBy("n")
    flags_df = lagged_df.select(
        any_column_differs(["line"]), any_column_differs(["line"], null_safe=True)
    )
    default_flags, null_safe_flags = zip(*flags_df.collect())
    assert default_flags == (False, False, True, False, False, True)
    assert null_safe_flags == (False, False, True, True, True, True)
