"""Strict parsing of single CSV lines.

Spark's CSV parser tolerates unescaped quotes, but ingestion must reject such lines, so each
line is validated against the CSV grammar before it is parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, when

from domicile.functions.logic import ColumnOrName, to_column

# A field is either fully quoted with inner quotes doubled, or has no commas or quotes. Possessive
# quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^,"]*+)'

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_record(line: ColumnOrName, columns: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of strings, or null if its quoting or field count is invalid.

    Whitespace is preserved, backslashes are literal, and empty fields become null.
    """
    well_formed = to_column(line).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}\z"
    )
    schema = ", ".join(f"`{name}` string" for name in columns)
    return when(well_formed, from_csv(line, schema, _CSV_OPTIONS))
