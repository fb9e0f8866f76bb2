"""Helpers for loading a corpus and adding derived columns while preserving existing ones."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    udf,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import domicile
from domicile.llm.arrays import iter_chunk_bounds
from domicile.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Approximate amount of text that a Python worker processes at a time.
SLICE_BYTES = 1 << 21

_SHIPPING = threading.Lock()
_SUPPLIED = weakref.WeakSet()


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of `df`."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return only the original columns of `docs`.

    Only `DOCUMENT_COLUMNS` can be modified. All other columns are temporarily aliased so that
    operator output columns cannot overwrite them.
    """
    aliases = [
        name if name.lower() in DOCUMENT_COLUMNS else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def with_arrow_columns(
    df: DataFrame, compute: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` by calling `compute` on the `inputs` as Arrow arrays.

    The first input must be a non-null string or list column. Batches are sliced so that its value
    lengths sum to about `SLICE_BYTES` per call. Columns other than the inputs stay in the JVM.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first_input = batch.field(0)
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(first_input.type)
                else pc.binary_length
            )
            for start, stop in iter_chunk_bounds(
                length_fn(first_input).to_numpy(), SLICE_BYTES
            ):
                columns = compute(*batch[start:stop].flatten())
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its output.
    compute_udf = arrow_udf(compute_in_slices, output_schema).asNondeterministic()
    (struct_col,) = temp_column_names(df, "computed")
    result_df = df.withColumn(struct_col, compute_udf(struct(*inputs)))
    return result_df.withColumns(
        {field: col(struct_col)[field] for field in output_schema.names}
    ).drop(struct_col)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors if they cannot import it, once per application."""
    sc = spark.sparkContext
    package_dir = Path(domicile.__file__).parent
    with _SHIPPING:
        if sc not in _SUPPLIED and not _executors_can_import(spark, package_dir.name):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in package_dir.rglob("*.py"):
                    archive.write(module, module.relative_to(package_dir.parent))
            path = files.qualify_path(spark, f"{files.work_folder(spark, 'code')}.zip")
            files.create_file(spark, path, buffer.getvalue())
            sc.addPyFile(path)
        _SUPPLIED.add(sc)


def _executors_can_import(spark: SparkSession, package: str) -> bool:
    # A plain directory with the same name, such as the work directory, resolves as a namespace
    # package, which has a spec but no origin.
    can_import_udf = udf(
        lambda: getattr(find_spec(package), "origin", None) is not None, "boolean"
    )
    return spark.range(1, numPartitions=1).select(can_import_udf()).first()[0]
