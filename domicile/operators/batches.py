"""Assign rows to batches arithmetically by system change number (SCN).

A batch is a label on a row rather than a separate scan of the source, so all batches in a run are
read, joined and aggregated in a single query plan.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, least, lit, when

from domicile.functions.logic import ColumnOrName, to_column, integer_divide

DEFAULT_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class Batches:
    """Inclusive ranges from `start` to min(`start` + `size`, `high`) that cover `low` to `high`.

    Disjoint batches start one past the previous end, so a full batch spans `size` + 1 SCNs.
    With `overlapping`, they start at the previous end, so the boundary SCN is in both batches.
    """

    high: int
    size: int = DEFAULT_BATCH_SIZE
    low: int = 0
    overlapping: bool = False

    def __post_init__(self):
        if self.size < 1:
            raise ValueError(f"batch size must be positive, got {self.size}")

    @property
    def starts(self) -> range:
        if self.overlapping:
            return range(self.low, self.high, self.size)
        return range(self.low, self.high + 1, self.size + 1)

    @property
    def span(self) -> tuple[int, int]:
        """The inclusive SCN range covered by all batches, empty if there are no batches."""
        return self.low, self.high if self.starts else self.low - 1

    def ending_above(self, scn: int | None) -> "Batches":
        """Return the batches that remain after everything up to `scn` has been processed."""
        if scn is None:
            return self
        if scn >= self.high:
            return replace(self, low=self.high + 1)
        num_completed = max(0, (scn - self.low - self.size) // self.starts.step + 1)
        return replace(self, low=self.low + num_completed * self.starts.step)

    def in_groups(self, group_size: int | None) -> list["Batches"]:
        """Split into consecutive groups of `group_size` batches, or one group if it is None."""
        group_size = group_size or max(1, len(self.starts))
        group_span = (group_size - 1) * self.starts.step + self.size
        return [
            replace(self, low=start, high=min(start + group_span, self.high))
            for start in self.starts[::group_size]
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one (`batch_start_scn`, `batch_end_scn`) row per batch."""
        starts = spark.range(self.starts.start, self.starts.stop, self.starts.step)
        return starts.select(
            col("id").alias("batch_start_scn"), self.end_of("id").alias("batch_end_scn")
        )

    def covers(self, scn: ColumnOrName) -> Column:
        return to_column(scn).between(*self.span)

    def start_for(self, scn: ColumnOrName) -> Column:
        """Return the start of the last batch containing an in-range `scn`."""
        step = self.starts.step
        last_start = self.starts[-1] if self.starts else self.low
        aligned_start = (
            integer_divide(to_column(scn) - self.low, step) * step + self.low
        )
        return least(aligned_start, lit(last_start))

    def starts_for(self, scn: ColumnOrName) -> Column:
        """Return an array with the starts of the one or two batches containing an in-range `scn`."""
        start = self.start_for(scn)
        is_boundary = (
            lit(self.overlapping) & (to_column(scn) == start) & (start > self.low)
        )
        return when(is_boundary, array(start - self.size, start)).otherwise(
            array(start)
        )

    def end_of(self, start: ColumnOrName) -> Column:
        return least(to_column(start) + self.size, lit(self.high))

    def assign(self, df: DataFrame, scn: str = "scn") -> DataFrame:
        """Filter to in-range rows and add `batch_start_scn`, with one row per matching batch."""
        start = (
            explode(self.starts_for(scn)) if self.overlapping else self.start_for(scn)
        )
        return df.filter(self.covers(scn)).withColumn("batch_start_scn", start)
