"""Keyed Parquet tables, hash-partitioned so that a small change affects few partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from domicile.functions.logic import ColumnOrName
from domicile.operators.merge import delete_matched
from domicile.sources import files
from domicile.sources.stored import MicroBatch, StoredTable

BUCKET_COLUMN = "key_bucket"


class BucketedTable(StoredTable):
    """A stored table partitioned by `key_bucket`, a hash of the columns or expressions in `by`.

    As with streaming state, the bucket count is fixed to the number of shuffle partitions at the
    first write. Set `clustered` if new rows are already co-located on `by` and need no shuffle.
    Set `grouped` if they come from an aggregation on `by`, whose hash partitioning matches the
    buckets. These also skip the shuffle, but rewritten rows are still compacted into few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[ColumnOrName],
        initial: str | None = None,
        clustered: bool = False,
        hidden: Sequence[str] = (),
        grouped: bool = False,
    ):
        super().__init__(spark, path, initial)
        self._by = by
        self._clustered = clustered
        self._hidden = [BUCKET_COLUMN, *hidden]
        self._by_names = [str(column) for column in by]
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        self._buckets = self.progress("buckets") or int(shuffle_partitions)
        self._grouped = grouped and self._buckets == int(shuffle_partitions)

    def near(self, df: DataFrame, or_empty: StructType | None = None) -> DataFrame:
        """Read only the buckets that the rows of `df` hash to."""
        if not self.exists():
            return self.read(or_empty)
        self._adopt()
        return self._read_buckets(self._folders_for(df))

    def add(self, df: DataFrame, delivery: MicroBatch | None = None) -> None:
        """Append rows to their buckets."""
        self._adopt()
        self.append(self._dealt(df, self._grouped), delivery=delivery, **self._layout())

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        clear: DataFrame | None = None,
        delivery: MicroBatch | None = None,
        progress: dict | None = None,
    ) -> None:
        """Delete stored rows matching the keys in `df`, or in `clear` if given, and insert `df`.

        The key must determine the bucket, and null keys never match. Only buckets with deleted rows
        are rewritten. The keys are evaluated several times, so they should be cheap to compute.
        """
        if self.has_taken(delivery):
            return
        stale_buckets = []
        bucketed = self._dealt(df, self._grouped)
        if self.exists():
            keys = (df if clear is None else clear).select(*key_columns).distinct()
            stale_buckets = self._folders_for(
                self.near(keys).join(keys, list(key_columns), "semi")
            )
            unmatched = delete_matched(
                self._read_buckets(stale_buckets), keys, key_columns
            )
            if self._grouped:
                bucketed = bucketed.unionByName(self._dealt(unmatched))
            else:
                bucketed = self._dealt(unmatched.unionByName(df))
        self.append(
            bucketed,
            replacing=stale_buckets,
            delivery=delivery,
            **self._layout(progress),
        )

    def _adopt(self) -> None:
        """Rewrite the table into buckets if it is unbucketed or bucketed by other columns.

        A table without `bucketed_by` metadata is assumed to be bucketed by the first `by` column.
        """
        if not self.exists():
            return
        if not self.progress("buckets"):
            self.replace(self._dealt(self.read()), **self._layout())
        elif (self.progress("bucketed_by") or self._by_names[:1]) != self._by_names:
            self.replace(self._dealt(self._read_folders([self.path])), **self._layout())

    def _layout(self, progress: dict | None = None) -> dict:
        metadata = (progress or {}) | {
            "buckets": self._buckets,
            "bucketed_by": self._by_names,
        }
        return {
            "partition_by": [BUCKET_COLUMN],
            "hidden": self._hidden,
            "progress": metadata,
        }

    def _bucket(self) -> Column:
        return pmod(F.hash(*self._by), lit(self._buckets))

    def _dealt(self, df: DataFrame, skip_shuffle: bool = False) -> DataFrame:
        bucketed = df.withColumn(BUCKET_COLUMN, self._bucket())
        return (
            bucketed
            if skip_shuffle or self._clustered
            else bucketed.hint("rebalance", BUCKET_COLUMN)
        )

    def _folders_for(self, df: DataFrame) -> list[str]:
        folders = {
            f"{BUCKET_COLUMN}={n}"
            for (n,) in df.select(self._bucket()).distinct().collect()
        }
        return sorted(folders & files.list_names(self.spark, self.path))

    def _read_buckets(self, folders: list[str]) -> DataFrame:
        return self._read_folders(
            [files.join(self.path, name) for name in folders]
        ).drop(BUCKET_COLUMN)
