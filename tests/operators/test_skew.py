"""With the default settings, a key that holds a third of the rows is spread over many tasks."""

import pytest
from pyspark.sql.functions import col, floor, lpad, spark_partition_id, when

from domicile.operators import skew
from domicile.operators.joins import lookup_join
from domicile.operators.skew import find_slice_boundaries, find_hot_keys
from domicile.operators.timelines import with_previous

ROWS = 600_000
PARTITIONS = 16


@pytest.fixture(scope="module")
def skewed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", PARTITIONS)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    key = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 10))
    return session.range(ROWS, numPartitions=32).withColumn("key", key)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_only_dominant_key_is_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert skewed.filter(hot_keys.is_hot()).select("key").distinct().collect() == [
        (-1,)
    ]
    assert not find_hot_keys(skewed, ["id"])


def test_window_over_hot_key_has_balanced_partitions(skewed):
    lagged_df = with_previous(skewed, ["key"], ["id"], ["id"]).filter(
        "previous.id < id"
    )
    assert largest_task_share(lagged_df) < 2.5 / PARTITIONS


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "copies"]
)
def test_join_on_hot_key_has_balanced_partitions(skewed, columns):
    joined_df = lookup_join(
        skewed.select(*columns), skewed.groupBy("key").count(), ["key"], "inner"
    )
    assert largest_task_share(joined_df) < 2.5 / PARTITIONS


def test_wide_rows_use_fewer_slice_boundaries_with_same_result(
    skewed_spark, monkeypatch
):
    width, max_bytes = 2000, 16_000
    monkeypatch.setattr(skew, "MAX_CUT_BYTES", max_bytes)
    columns = {"key": col("id") * 0, "line": lpad("id", width, "0")}
    df = skewed_spark.range(1000).withColumns(columns)
    assert (
        0
        < find_slice_boundaries(df, find_hot_keys(df, ["key"]), ["line"]).count * width
        < 2 * max_bytes
    )
    lagged_df = with_previous(df, ["key"], ["line"], ["line"])
    assert lagged_df.filter("int(previous.line) = int(line) - 1").count() == 999
