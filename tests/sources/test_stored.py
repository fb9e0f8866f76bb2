from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest

from domicile.operators.lineage import intermediates
from domicile.plans.history.nested import store_outgoing_addresses
from domicile.sources import files
from domicile.sources.buckets import BucketedTable
from domicile.sources.stored import MicroBatch, StoredTable, read_table
from domicile.sources.tables import VERSIONS
from tests.support import to_multiset, make_df, stopped_before_commit


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key string, value int", values)


@pytest.fixture
def table(spark, at):
    return StoredTable(spark, at("table"))


def test_reading_missing_table_raises_unless_fallback_schema_is_given(table, rows):
    assert table.read(or_empty=rows().schema).columns == ["key", "value"]
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_accepts_dataframe_derived_from_same_table(table, rows):
    table.replace(rows(("a", 1)))
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert to_multiset(table.read()) == to_multiset([("a", 2)])


def test_uncommitted_write_leaves_rows_and_progress_unchanged(table, rows):
    table.append(rows(("a", 1)), progress={"scn": 10})
    with stopped_before_commit(table.path):
        table.append(rows(("b", 2)), progress={"scn": 20})
    assert to_multiset(table.read()) == to_multiset([("a", 1)])
    assert table.progress("scn") == 10


def test_committed_table_is_readable_as_plain_parquet(spark, table, rows):
    table.replace(rows(("old", 0)))
    table.replace(rows(("a", 1)))
    assert to_multiset(table.append(rows(("b", 2)))) == to_multiset([("b", 2)])
    expected = to_multiset([("a", 1), ("b", 2)])
    assert (
        to_multiset(spark.read.parquet(table.path))
        == to_multiset(pq.read_table(table.path))
        == expected
    )


def test_plain_parquet_directory_supports_read_and_append(spark, at, rows):
    rows(("a", 1)).write.parquet(at("plain"))
    table = StoredTable(spark, at("plain"))
    table.append(table.read().selectExpr("'b' AS key", "value + 1 AS value"))
    assert to_multiset(read_table(spark, table=at("plain"))) == to_multiset(
        [("a", 1), ("b", 2)]
    )


@pytest.mark.parametrize("renames_done", range(7))
def test_commit_interrupted_between_renames_completes_on_next_access(
    spark, at, rows, renames_done
):
    def open_table():
        return BucketedTable(spark, at("table"), ["key"])

    open_table().add(rows(("a", 1), ("b", 2), ("c", 3)))
    allowed_renames = iter([files.rename] * renames_done)
    with mock.patch.object(files, "rename", lambda *args: next(allowed_renames)(*args)):
        with suppress(StopIteration):
            open_table().upsert(rows(("a", 4), ("c", 5)), ["key"], progress={"scn": 20})
    assert open_table().progress("scn") == 20
    assert to_multiset(open_table().read()) == to_multiset(
        [("a", 4), ("b", 2), ("c", 5)]
    )


def test_upsert_replaces_or_deletes_all_rows_per_key_in_seeded_table(spark, at, rows):
    rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)).write.parquet(at("plain"))
    initial_files = sorted(Path(at("plain")).iterdir())
    table = BucketedTable(spark, at("table"), ["key"], initial=at("plain"))
    updates_df = rows(("a", 6), ("d", 7), ("d", 7))
    table.upsert(updates_df, ["key"], clear=updates_df.union(rows(("b", 0), (None, 0))))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 6), ("c", 4), ("d", 7), ("d", 7), (None, 5)]
    )
    assert sorted(Path(at("plain")).iterdir()) == initial_files


def test_upsert_rewrites_only_buckets_with_matched_rows(spark, at, rows):
    table = BucketedTable(spark, at("table"), ["key"])
    table.add(rows(*[(str(n), n) for n in range(100)]))
    files_before = set(table.read().inputFiles())
    table.upsert(rows(("7", -1), *[(f"new {n}", n) for n in range(20)]), ["key"])
    assert len(files_before - set(table.read().inputFiles())) == 1 < len(files_before)
    assert table.read().count() == 120


def test_replayed_micro_batch_is_appended_once_per_stream(table, rows):
    for micro_batch in (
        MicroBatch("first", 0),
        MicroBatch("first", 0),
        MicroBatch("second", 0),
    ):
        table.append(rows(("a", 1)), delivery=micro_batch)
    assert table.read().count() == 2


def test_intermediate_tables_are_deleted_on_context_exit(spark, rows):
    with intermediates(spark, "test") as materialize:
        [path] = materialize(rows(("a", 1)).coalesce(1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_job_cleans_up_checkpoint_dir(spark, awkward_dir, at):
    paths = {
        "versions": VERSIONS.path(awkward_dir),
        "output": at("lists"),
        "records": at("json"),
    }
    with mock.patch.object(
        files, "work_folder", lambda _, label: at(f"shared/{label}")
    ):
        output_df = store_outgoing_addresses(spark, **paths)
    assert output_df.count() > 0
    assert not list(Path(at("shared")).iterdir())


def test_create_text_does_not_overwrite_existing_file(spark, at):
    files.create_text(spark, at("version.json"), "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, at("version.json"), "second")
    assert files.read_text(spark, at("version.json")) == "first"


def test_work_folders_are_unique_and_under_session_checkpoint_dir(spark):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared/"}, sparkContext=None
    )
    assert files.work_folder(session, "edges").startswith(
        "hdfs:/shared/domicile/edges-"
    )
    assert files.work_folder(spark, "edges") != files.work_folder(spark, "edges")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "edges")
