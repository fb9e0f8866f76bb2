"""JDBC and file sources of row images ordered by system change number (SCN)."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from domicile.functions.logic import any_of
from domicile.operators.batches import DEFAULT_BATCH_SIZE
from domicile.sources.tables import SCN_MARKS, Table

# Start and end SCN, both inclusive.
ScnRange = tuple[int, int]

# Sentinel high-water mark for a source that has never been read; lower than any valid SCN.
NO_HIGH_WATER_MARK = -1

JDBC_OPTION_PREFIX = "spark.domicile.jdbc.option."
JDBC_TABLE_PREFIX = "spark.domicile.jdbc.table."
JDBC_CONNECTIONS_SETTING = "spark.domicile.jdbc.connections"


@dataclass(frozen=True)
class FileSource:
    """A source backed by a data directory. SCN filters are pushed down to Parquet row groups."""

    spark: SparkSession
    data_dir: str

    def high_water_mark(self) -> int:
        """Return the highest SCN read from the database so far."""
        return _get_high_water_mark(SCN_MARKS.load(self.spark, self.data_dir))

    def read(self, table: Table, *ranges: ScnRange) -> DataFrame:
        """Read the rows of `table` whose SCN is in any of `ranges`, once even if ranges overlap."""
        return table.load(self.spark, self.data_dir).filter(scn_in_ranges(ranges))


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source read over `connections` parallel connections, at most `max_width` SCNs per query.

    `tables` maps logical table names to database names where they differ; `scn_marks` may be any
    table or view with a `current_scn` column. `options` are passed to Spark's JDBC reader.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    tables: dict[str, str] = field(default_factory=dict)
    connections: int = 16
    max_width: int = DEFAULT_BATCH_SIZE + 1

    def high_water_mark(self) -> int:
        """Return the database's current SCN."""
        query = f"(SELECT MAX(current_scn) AS current_scn FROM {self._name(SCN_MARKS)}) marks"
        return _get_high_water_mark(
            self.spark.read.jdbc(self.url, query, properties=self.options)
        )

    def read(self, table: Table, *ranges: ScnRange) -> DataFrame:
        """Read the rows of `table` whose SCN is in any of `ranges`, once even if ranges overlap."""
        query = f"(SELECT MIN(scn) AS oldest FROM {self._name(table)}) images"
        [(min_scn,)] = self.spark.read.jdbc(
            self.url, query, properties=self.options
        ).collect()
        predicates = (
            self.predicates(ranges, int(min_scn)) if min_scn is not None else []
        )
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true"} | self.options
        df = self.spark.read.jdbc(
            self.url,
            self._name(table),
            predicates=predicates or ["1 = 0"],
            properties=options,
        )
        typed_columns = [
            col(c.name).cast(c.dataType).alias(c.name) for c in table.schema
        ]
        return df.select(typed_columns).coalesce(self.connections)

    def predicates(self, ranges: Sequence[ScnRange], oldest: int) -> list[str]:
        """Build one predicate per query, within range bounds, skipping batches that end before `oldest`.

        Each connection reads a contiguous slice of the list, so adjacent ranges are distributed
        round-robin. This spreads a high-volume SCN range across all connections.
        """
        pruned = [
            (_skip_leading_empty_batches(low, oldest, self.max_width), high)
            for low, high in ranges
        ]
        splits = split_ranges(pruned, self.connections, self.max_width)
        groups = (
            splits[offset :: self.connections] for offset in range(self.connections)
        )
        return [
            f"scn BETWEEN {low} AND {high}" for group in groups for low, high in group
        ]

    def _name(self, table: Table) -> str:
        return self.tables.get(table.name, table.name)


ChangeSource = FileSource | JdbcSource


def open_source(
    spark: SparkSession, location: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> ChangeSource:
    """Open a `jdbc:` URL, configured by the `spark.domicile.jdbc.*` settings, or a data directory."""
    if not str(location).startswith("jdbc:"):
        return FileSource(spark, location)
    settings = spark.conf.getAll

    def get_prefixed_settings(prefix: str) -> dict[str, str]:
        return {
            k.removeprefix(prefix): v
            for k, v in settings.items()
            if k.startswith(prefix)
        }

    connections = int(settings.get(JDBC_CONNECTIONS_SETTING, JdbcSource.connections))
    options = get_prefixed_settings(JDBC_OPTION_PREFIX)
    tables = get_prefixed_settings(JDBC_TABLE_PREFIX)
    return JdbcSource(spark, location, options, tables, connections, batch_size + 1)


def scn_in_ranges(ranges: Sequence[ScnRange]) -> Column:
    """Build a predicate that is true when a row's `scn` is in any of `ranges`."""
    return any_of(
        [lit(False), *(col("scn").between(*bounds) for bounds in merge_ranges(ranges))]
    )


def merge_ranges(ranges: Sequence[ScnRange]) -> list[ScnRange]:
    """Merge overlapping or adjacent ranges and return them sorted."""
    merged: list[ScnRange] = []
    for low, high in sorted((low, high) for low, high in ranges if low <= high):
        if merged and low <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], high))
        else:
            merged.append((low, high))
    return merged


def split_ranges(
    ranges: Sequence[ScnRange], num_splits: int, max_width: int
) -> list[ScnRange]:
    """Split `ranges` into roughly `num_splits` or more sorted, disjoint ranges.

    Each range is split into batches of at most `max_width` SCNs, which are subdivided if too few.
    """
    batches, last_end = [], None
    for low, high in sorted(ranges):
        batches += _cut(
            low if last_end is None else max(low, last_end + 1), high, max_width
        )
        last_end = batches[-1][1] if batches else None
    width = -(-sum(high - low + 1 for low, high in batches) // num_splits)
    return [split for batch in batches for split in _cut(*batch, width)]


def _cut(low: int, high: int, width: int) -> list[ScnRange]:
    return [
        (start, min(start + width - 1, high)) for start in range(low, high + 1, width)
    ]


def _skip_leading_empty_batches(low: int, min_scn: int, width: int) -> int:
    """Advance `low` past the whole batches that end before the table's minimum SCN."""
    return low + max(min_scn - low, 0) // width * width


def _get_high_water_mark(scn_marks: DataFrame) -> int:
    max_scn = scn_marks.agg(F.max("current_scn").cast("long")).first()[0]
    return NO_HIGH_WATER_MARK if max_scn is None else max_scn
