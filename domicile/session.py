"""Spark session setup for the CLI.

The library works in any session: its results depend neither on these settings nor on the
session's time zone.
"""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Iterative and streaming jobs repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streaming queries never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "domicile", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session. `settings` and spark-submit options override `DEFAULT_SPARK_CONF`."""
    conf = SparkConf().setAppName(name).setAll(list((settings or {}).items()))
    active_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SPARK_CONF.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()
