"""Address types: home (HOM), registered office (ROA) and communication address (COM).

A customer version has both street and mailing address columns. A `Rule` selects one of them;
`typed_address_array` keeps both. A notice has a single address and an address kind, and is
classified by `code_for_kind`. Empty address lines count as present; party types are never trimmed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, isnotnull, lit, struct, when

from domicile.functions.logic import (
    ColumnOrName,
    to_column,
    first_matching_label,
    holds,
)

HOME = "HOM"
REGISTERED_OFFICE = "ROA"
COMMUNICATION = "COM"
INDIVIDUAL = "INDIVIDUAL"
ORGANIZATION = "ORGANIZATION"
STREET_KIND = "street_address"
MAIL_KIND = "mail_address"

# Output label for each address type code.
LABELS = {
    HOME: "Home",
    REGISTERED_OFFICE: "Registered office address",
    COMMUNICATION: "Communication Address",
}

# Each rule is (party type, address kind, resulting address type code).
KindRules = Sequence[tuple[str, str, str]]
KIND_RULES: KindRules = (
    (INDIVIDUAL, STREET_KIND, HOME),
    (INDIVIDUAL, MAIL_KIND, COMMUNICATION),
    (ORGANIZATION, STREET_KIND, REGISTERED_OFFICE),
    (ORGANIZATION, MAIL_KIND, COMMUNICATION),
)

TYPED_ADDRESS_COLUMNS = ["address_type_code", "address_type", "address_line_1_text"]


def party_type(type_desc: ColumnOrName = "customer_type_desc") -> Column:
    """Return INDIVIDUAL or ORGANIZATION, matched case-insensitively, or null for other types."""
    upper = F.upper(type_desc)
    return when(upper.isin(INDIVIDUAL, ORGANIZATION), upper)


def match_party_type(type_desc: ColumnOrName, allowed_types: Sequence[str]) -> Column:
    """Return the party type if it exactly matches an allowed type or none are given, else null."""
    type_col = to_column(type_desc)
    return when(type_col.isin(*allowed_types), type_col) if allowed_types else type_col


def is_organization(type_desc: ColumnOrName = "customer_type_desc") -> Column:
    return F.upper(type_desc).eqNullSafe(ORGANIZATION)


def label_for_code(code: ColumnOrName, default: str | None = None) -> Column:
    conditions = {
        label: to_column(code).isin(type_code) for type_code, label in LABELS.items()
    }
    return first_matching_label(conditions, default)


def line_for_code(
    code: ColumnOrName,
    street: ColumnOrName = "street_address_1",
    mailing: ColumnOrName = "mailing_address_1",
) -> Column:
    """Return the street value for HOM and ROA, the mailing value for COM, and null otherwise."""
    uses_street = to_column(code).isin(HOME, REGISTERED_OFFICE)
    return when(uses_street, to_column(street)).when(
        to_column(code) == COMMUNICATION, to_column(mailing)
    )


def code_for_kind(
    type_desc: ColumnOrName = "party_type",
    kind: ColumnOrName = "address_kind",
    rules: KindRules = KIND_RULES,
) -> Column:
    """Return the address type code of the first matching rule, or null.

    Party types match case-insensitively and kinds exactly. The rules compile to an expression
    rather than a join, so no rows are shuffled, dropped or duplicated.
    """
    candidate_codes = [
        when(
            (F.upper(type_desc) == rule_type.upper()) & (to_column(kind) == rule_kind),
            code,
        )
        for rule_type, rule_kind, code in rules
    ]
    return coalesce(*candidate_codes, lit(None).cast("string"))


@dataclass(frozen=True)
class Rule:
    """Rule for selecting one address per customer version. Street takes precedence over mailing.

    Rules treat individuals and organizations alike and differ in how they handle other party types.
    """

    individual: str
    organization: str
    others_use_mailing: bool = False
    others_are_organizations: bool = False
    unclassified: str | None = None
    any_case: bool = True

    def exact(self) -> "Rule":
        """Return a copy of this rule that matches party types case-sensitively."""
        return replace(self, any_case=False)

    def code(
        self,
        type_desc: ColumnOrName = "customer_type_desc",
        street: ColumnOrName = "street_address_1",
        mailing: ColumnOrName = "mailing_address_1",
    ) -> Column:
        is_individual = self._is(type_desc, self.individual)
        is_org = self._is(type_desc, self.organization)
        if self.others_are_organizations:
            is_org = ~is_individual
        allows_mailing = is_individual | is_org | lit(self.others_use_mailing)
        conditions = {
            HOME: is_individual & isnotnull(street),
            REGISTERED_OFFICE: is_org & isnotnull(street),
            COMMUNICATION: allows_mailing & isnotnull(mailing),
        }
        return first_matching_label(conditions, self.unclassified)

    def address(
        self,
        type_desc: ColumnOrName = "customer_type_desc",
        street: ColumnOrName = "street_address_1",
        mailing: ColumnOrName = "mailing_address_1",
    ) -> Column:
        """Return a non-null struct of code, label and address line. Its fields may be null."""
        code = self.code(type_desc, street, mailing)
        return _typed_address_struct(
            code, line_for_code(code, street, mailing), self.unclassified
        )

    def _is(self, type_desc: ColumnOrName, expected_type: str) -> Column:
        if self.any_case:
            return holds(F.upper(type_desc) == expected_type.upper())
        return holds(to_column(type_desc) == expected_type)


STRICT_RULE = Rule("individual", "organization", unclassified="UNKNOWN")
ANY_MAILING_RULE = Rule("INDIVIDUAL", "ORGANIZATION", others_use_mailing=True)
DEFAULT_ORGANIZATION_RULE = Rule(
    "Individual", "Organization", others_are_organizations=True
)


def typed_address_array(
    type_desc: ColumnOrName = "customer_type_desc",
    street: ColumnOrName = "street_address_1",
    mailing: ColumnOrName = "mailing_address_1",
) -> Column:
    """Return the street and mailing addresses as an array of two typed address structs.

    The address line is null if the address is missing or the party is neither an individual
    nor an organization.
    """
    is_known_party = party_type(type_desc).isNotNull()
    street_code = when(is_organization(type_desc), REGISTERED_OFFICE).otherwise(HOME)
    return array(
        _typed_address_struct(street_code, when(is_known_party, to_column(street))),
        _typed_address_struct(
            lit(COMMUNICATION), when(is_known_party, to_column(mailing))
        ),
    )


def _typed_address_struct(
    code: Column, line: Column, default_label: str | None = None
) -> Column:
    fields = (code, label_for_code(code, default_label), line)
    return struct(
        *[field.alias(name) for field, name in zip(fields, TYPED_ADDRESS_COLUMNS)]
    )
