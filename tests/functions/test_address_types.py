import pytest

from domicile.functions.address_types import (
    ANY_MAILING_RULE,
    DEFAULT_ORGANIZATION_RULE,
    STRICT_RULE,
    code_for_kind,
)
from domicile.plans.history.typed import explode_addresses
from tests.support import to_multiset, make_df

VERSION_SCHEMA = (
    "customer_type_desc string, street_address_1 string, mailing_address_1 string"
)

# Party type, street line, mailing line, and the expected code for each rule in RULES.
TRUTH_TABLE = [
    ("individual", "s", "m", "HOM", "HOM", "HOM"),
    ("INDIVIDUAL", "", None, "HOM", "HOM", "HOM"),
    ("Individual", None, "m", "COM", "COM", "COM"),
    ("organization", "s", "m", "ROA", "ROA", "ROA"),
    ("ORGANIZATION", "s", None, "ROA", "ROA", "ROA"),
    ("Organization", None, "", "COM", "COM", "COM"),
    ("individual ", "s", "m", "UNKNOWN", "COM", "ROA"),
    (None, "s", None, "UNKNOWN", None, "ROA"),
    ("TRUST", None, "m", "UNKNOWN", "COM", "COM"),
    ("individual", None, None, "UNKNOWN", None, None),
]
RULES = (STRICT_RULE, ANY_MAILING_RULE, DEFAULT_ORGANIZATION_RULE)


def test_rules_match_truth_table(spark):
    versions_df = make_df(spark, VERSION_SCHEMA, [row[:3] for row in TRUTH_TABLE])
    assert to_multiset(
        versions_df.select("*", *[rule.code() for rule in RULES])
    ) == to_multiset(TRUTH_TABLE)


def test_exact_rules_are_case_sensitive(spark):
    expected = [
        ("individual", "s", None, "HOM", None, "ROA"),
        ("INDIVIDUAL", "s", None, "UNKNOWN", "HOM", "ROA"),
        ("Individual", "s", None, "UNKNOWN", None, "HOM"),
    ]
    versions_df = make_df(spark, VERSION_SCHEMA, [row[:3] for row in expected])
    assert to_multiset(
        versions_df.select("*", *[rule.exact().code() for rule in RULES])
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (STRICT_RULE, ("UNKNOWN", "UNKNOWN", None)),
        (DEFAULT_ORGANIZATION_RULE, (None, None, None)),
    ],
)
def test_version_without_address_returns_non_null_struct(spark, rule, expected):
    versions_df = make_df(spark, VERSION_SCHEMA, [("individual", None, None)])
    assert tuple(versions_df.select(rule.address()).first()[0]) == expected


def test_explode_addresses_keeps_both_addresses_for_known_party_types(spark):
    versions = [
        ("individual", "a", "b"),
        ("Organization", "", None),
        ("TRUST", "c", "d"),
    ]
    addresses_df = explode_addresses(make_df(spark, VERSION_SCHEMA, versions))
    assert to_multiset(addresses_df.select(addresses_df.columns[3:])) == to_multiset(
        [
            ("HOM", "Home", "a"),
            ("COM", "Communication Address", "b"),
            ("ROA", "Registered office address", ""),
        ]
    )


def test_address_kind_is_case_sensitive_but_party_type_is_not(spark):
    expected = [
        ("INDIVIDUAL", "street_address", "HOM"),
        ("individual", "mail_address", "COM"),
        ("ORGANIZATION", "street_address", "ROA"),
        ("Organization", "mail_address", "COM"),
        ("INDIVIDUAL", "STREET_ADDRESS", None),
        (None, "mail_address", None),
    ]
    notices_df = make_df(spark, "party_type string, address_kind string", expected)
    assert to_multiset(notices_df.select("*", code_for_kind())) == to_multiset(expected)


def test_first_matching_inline_rule_applies_without_duplicating_rows(spark):
    notices_df = make_df(
        spark, "party_type string, address_kind string", [("Trust", "seat")]
    )
    rules = [("trust", "seat", "ROA"), ("trust", "seat", "COM")]
    assert to_multiset(notices_df.select(code_for_kind(rules=rules))) == to_multiset(
        [("ROA",)]
    )
