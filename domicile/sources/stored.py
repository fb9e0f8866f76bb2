"""Atomic writes to plain Parquet tables, so a job can overwrite its input and recover from failure.

Spark's overwrite mode deletes the directory first. Here data is staged under `<path>.staging` and
then renamed into place together with the job's progress. The renames are recorded in a write-ahead
log, and an interrupted commit is completed the next time the table is opened, so writes are
atomic. Replaced files remain in the staging directory, which can be emptied after any completed
run. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from domicile.sources import files

# Stores the schema and progress metadata. Parquet readers skip names with a leading underscore.
PROGRESS_FILE = "_progress.json"

log = logging.getLogger(__name__)


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch, so a table commits it only once even if it is replayed."""

    stream_id: str
    number: int


def read_table(
    spark: SparkSession, *, table: str, format: str = "parquet"
) -> DataFrame:
    """Read the table at a path, in any format the session supports, such as Delta."""
    return spark.read.format(format).load(table)


class StoredTable:
    """A Parquet table at `path` that falls back to `initial` while `path` is missing or empty.

    Write methods return the written rows, read back from the files. `progress` is a dict of
    markers, such as the last applied change number, that is committed together with the data.
    `hidden` columns, such as lineage columns, are written but excluded by `read`.
    """

    def __init__(self, spark: SparkSession, path: str, initial: str | None = None):
        self.spark = spark
        self.path = files.join(path)
        self.initial = initial
        self._pending = f"{self.path}.staging/pending.json"
        self._finish_renames()

    def exists(self) -> bool:
        return self._location() is not None

    def progress(self, name: str):
        """Return the last committed value of the progress marker `name`, or None."""
        return self._notes().get("progress", {}).get(name)

    def has_taken(self, delivery: MicroBatch | None) -> bool:
        last_batch_id = delivery and self.progress(delivery.stream_id)
        return last_batch_id is not None and last_batch_id >= delivery.number

    def read(self, or_empty: StructType | None = None) -> DataFrame:
        """Read the table. If it is missing, return no rows with schema `or_empty`, or raise if unset."""
        if metadata := self._notes():
            return self._read_folders([self.path]).drop(*metadata["hidden"])
        if location := self._location():
            return read_table(self.spark, table=location)
        if or_empty is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._read_files([], or_empty)

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        hidden: Sequence[str] = (),
        progress: dict | None = None,
    ) -> DataFrame:
        """Overwrite the entire table with `df`."""
        staging_dir = self._stage(df, partition_by, hidden, progress)
        backup_renames = (
            [(self.path, f"{staging_dir}.replaced")]
            if files.exists(self.spark, self.path)
            else []
        )
        self._rename(staging_dir, [*backup_renames, (staging_dir, self.path)])
        return self._read_files([self.path], df.schema)

    def append(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        replacing: Sequence[str] = (),
        hidden: Sequence[str] = (),
        progress: dict | None = None,
        delivery: MicroBatch | None = None,
    ) -> DataFrame:
        """Append `df` to the table, replacing the partition directories listed in `replacing`."""
        if self.has_taken(delivery):
            return self._read_files([], df.schema)
        progress = (progress or {}) | dict([delivery] if delivery else [])
        if not self.exists():
            return self.replace(
                df, partition_by=partition_by, hidden=hidden, progress=progress
            )
        staging_dir = self._stage(df, partition_by, hidden, progress)
        if not self._notes():
            # An externally created table is rewritten once to migrate it to this layout.
            self.replace(self.read(), partition_by=partition_by)
        new_files = files.list_data_files(self.spark, staging_dir)
        table_dir = self.path
        replaced_names = [
            name
            for name in (*replacing, PROGRESS_FILE)
            if files.exists(self.spark, f"{table_dir}/{name}")
        ]
        backup_renames = [
            (f"{table_dir}/{name}", f"{staging_dir}.replaced/{name}")
            for name in replaced_names
        ]
        self._rename(
            staging_dir,
            backup_renames
            + [
                (f"{staging_dir}/{n}", f"{table_dir}/{n}")
                for n in (*new_files, PROGRESS_FILE)
            ],
        )
        return self._read_files(
            [f"{table_dir}/{name}" for name in new_files], df.schema
        )

    def _stage(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        hidden: Sequence[str],
        progress: dict | None,
    ) -> str:
        staging_dir = f"{self.path}.staging/{uuid.uuid4().hex}"
        df.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
        progress = self._notes().get("progress", {}) | (progress or {})
        metadata = {
            "schema": df.schema.jsonValue(),
            "hidden": hidden,
            "progress": progress,
        }
        files.create_text(
            self.spark, files.join(staging_dir, PROGRESS_FILE), json.dumps(metadata)
        )
        return staging_dir

    def _rename(self, staging_dir: str, renames: list[tuple[str, str]]) -> None:
        steps = [*renames, (self._pending, f"{staging_dir}.done")]
        relative_steps = [
            [path.removeprefix(self.path) for path in step] for step in steps
        ]
        files.create_text(self.spark, self._pending, json.dumps(relative_steps))
        self._finish_renames()
        log.info("published %s", self.path)

    def _finish_renames(self) -> None:
        """Resume the logged renames after the last completed one. The final step archives the log."""
        if not files.exists(self.spark, self._pending):
            return
        pending_renames = []
        for step in reversed(json.loads(files.read_text(self.spark, self._pending))):
            source, target = (self.path + suffix for suffix in step)
            if not files.exists(self.spark, source):
                break
            pending_renames.append((source, target))
        for source, target in reversed(pending_renames):
            files.rename(self.spark, source, target)

    def _location(self) -> str | None:
        return self.path if files.list_names(self.spark, self.path) else self.initial

    def _notes(self) -> dict:
        spark = self.spark
        path = files.join(self.path, PROGRESS_FILE)
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )

    def _read_folders(self, folders: list[str]) -> DataFrame:
        return self._read_files(folders, StructType.fromJson(self._notes()["schema"]))

    def _read_files(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)
