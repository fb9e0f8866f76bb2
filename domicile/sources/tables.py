"""Input table definitions and schemas.

Every column is nullable and no key is assumed to be unique. A data directory stores each table as
`<name>.parquet`, which may be a single file or a directory of files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from domicile.sources import files

TEXT = StringType()
TIME = TimestampNTZType()
LONG = LongType()
INT = IntegerType()


@dataclass(frozen=True)
class Table:
    """A named table with a declared schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def columns_led_by(self, *leading_columns: str) -> list[str]:
        """Return all column names, with `leading_columns` first."""
        return [
            *leading_columns,
            *(name for name in self.columns if name not in leading_columns),
        ]

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return files.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read Parquet with the declared schema (case-insensitive). Missing columns are null."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return self.read(spark, self.path(data_dir))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns of `df`, filling missing columns with nulls."""
        missing_columns = {
            name: lit(None) for name in self.columns if name not in df.columns
        }
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        return df.withColumns(missing_columns).select(*typed_columns)


def _declare_table(name: str, **columns: DataType) -> Table:
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


# One row per customer and validity period. The end is exclusive, or the open-ended sentinel.
VERSIONS = _declare_table(
    "party_versions",
    customer_id=TEXT,
    record_start_ts=TIME,
    record_end_ts=TIME,
    customer_type_desc=TEXT,
    street_address_1=TEXT,
    street_address_2=TEXT,
    street_city_name=TEXT,
    street_state_code=TEXT,
    street_state_name=TEXT,
    street_postal_code=TEXT,
    street_country_code=TEXT,
    street_country_name=TEXT,
    mailing_address_1=TEXT,
    mailing_address_2=TEXT,
    mailing_city_name=TEXT,
    mailing_state_code=TEXT,
    mailing_state_name=TEXT,
    mailing_postal_code=TEXT,
    mailing_country_code=TEXT,
    mailing_country_name=TEXT,
    residence_country_code=TEXT,
    residence_country_name=TEXT,
)

# Column groups of VERSIONS: validity bounds, free-text address lines and all address fields.
VERSION_PERIOD = ["record_start_ts", "record_end_ts"]
ADDRESS_LINES = [
    "street_address_1",
    "street_address_2",
    "mailing_address_1",
    "mailing_address_2",
]
ADDRESS_FIELDS = [
    name
    for name in VERSIONS.columns
    if name.startswith(("street_", "mailing_", "residence_"))
]

# The address register: any number of effective-dated addresses per party.
REGISTER = _declare_table(
    "party_addresses",
    party_entity_number=TEXT,
    address_line_1_text=TEXT,
    address_line2_text=TEXT,
    city_name=TEXT,
    state_code=TEXT,
    state_name=TEXT,
    postal_code=TEXT,
    org_country_of_business_code=TEXT,
    org_country_of_business_name=TEXT,
    country_code=TEXT,
    country_name=TEXT,
    address_start_date=TIME,
    address_end_date=TIME,
)

# An export of customer versions in which every column is a string.
CUSTOMER_EXTRACT = _declare_table(
    "customer_extract",
    party_number=TEXT,
    customer_type_desc=TEXT,
    street_address_1=TEXT,
    street_address_2=TEXT,
    mailing_address_1=TEXT,
    mailing_address_2=TEXT,
    change_begin_date=TEXT,
    change_end_date=TEXT,
    record_end_ts=TEXT,
)

# Register CSV files pending ingestion, one row per line. Line 1 is the header.
CSV_LINES = _declare_table(
    "address_csv_lines", file_name=TEXT, line_no=LONG, line_text=TEXT
)

# One row per address and period. Both dates are strings, and both are inclusive.
PERIODS = _declare_table(
    "address_periods",
    customer_id=LONG,
    address1=TEXT,
    address2=TEXT,
    area=TEXT,
    pincode=TEXT,
    state_code=TEXT,
    state_name=TEXT,
    country_code=TEXT,
    country_name=TEXT,
    address_start_date=TEXT,
    address_end_date=TEXT,
)

# Customer-reported addresses. Rows with the same notice_id are exact duplicates.
NOTICES = _declare_table(
    "address_notices",
    notice_id=LONG,
    customer_id=TEXT,
    party_name=TEXT,
    party_type=TEXT,
    address_kind=TEXT,
    address_line=TEXT,
    postal_code=TEXT,
    country_code=TEXT,
    effective_ts=TIME,
    received_ts=TIME,
)

# CDC row images, one per record and commit. Rows with the same id and scn are exact duplicates.
ALERTS = _declare_table(
    "alerts",
    alert_id=LONG,
    scn=LONG,
    common_key_column=LONG,
    original_column_alert=INT,
    customer_id=TEXT,
    scenario_code=TEXT,
    alert_status=TEXT,
    changed_ts=TIME,
    narrative=TEXT,
)
CASES = _declare_table(
    "cases",
    case_id=LONG,
    scn=LONG,
    common_key_column=LONG,
    original_column_case=INT,
    case_status=TEXT,
    changed_ts=TIME,
)

# The keyed target table updated by the alert and case sync.
SYNC_TARGET = _declare_table(
    "sync_target",
    key_col=LONG,
    column1=LONG,
    column2=LONG,
    scn=LONG,
    processed_scn=LONG,
)

# Snapshots of the source database's current system change number (SCN).
SCN_MARKS = _declare_table("scn_marks", read_ts=TIME, current_scn=LONG)

# One row per batch attempt. Bounds are inclusive and `stats` is JSON.
BATCH_AUDIT = _declare_table(
    "batch_audit",
    job_id=TEXT,
    object_name=TEXT,
    batch_start_scn=LONG,
    batch_end_scn=LONG,
    batch_dttm=TIME,
    stats=TEXT,
    status=TEXT,
)

# Application forms. `address_line` contains the full address, with its components in any order.
APPLICATIONS = _declare_table(
    "account_applications",
    application_id=LONG,
    customer_id=TEXT,
    party_name=TEXT,
    address_line=TEXT,
    postal_code=TEXT,
    country_code=TEXT,
    applied_ts=TIME,
)

ALL_TABLES = (
    VERSIONS,
    REGISTER,
    CUSTOMER_EXTRACT,
    CSV_LINES,
    PERIODS,
    NOTICES,
    ALERTS,
    CASES,
    SYNC_TARGET,
    SCN_MARKS,
    BATCH_AUDIT,
    APPLICATIONS,
)
