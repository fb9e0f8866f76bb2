"""Cutting lineage in a way that survives the loss of executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from domicile.sources import files

CheckpointFn = Callable[[DataFrame], DataFrame]

_JOB_SCRATCH: ContextVar[str | None] = ContextVar("job_scratch", default=None)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once, into Parquet in the session's shared checkpoint folder.

    Unlike `checkpoint()`, this lets later steps prune columns and gives the optimizer true sizes.
    The files stay for whoever reads the result, unless a job that `releases_intermediates` runs.
    """
    path = files.work_folder(rows.sparkSession, label)
    scratch = _JOB_SCRATCH.get()
    return _checkpoint_to_parquet(
        rows, files.join(scratch, path.rpartition("/")[2]) if scratch else path
    )


def releases_intermediates(job: Callable) -> Callable:
    """Decorates a job that returns only stored rows: what it materialized goes when it ends."""

    @wraps(job)
    def run(spark: SparkSession, **options):
        with files.scratch_folder(spark, job.__name__) as folder:
            outer = _JOB_SCRATCH.set(folder)
            try:
                return job(spark, **options)
            finally:
                _JOB_SCRATCH.reset(outer)

    return run


@contextmanager
def intermediates(spark: SparkSession, label: str) -> Iterator[CheckpointFn]:
    """Gives a function like `materialize`, whose tables are removed when the block ends."""
    numbers = count()
    with files.scratch_folder(spark, label) as folder:
        yield lambda rows: _checkpoint_to_parquet(
            rows, files.join(folder, str(next(numbers)))
        )


def _checkpoint_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
