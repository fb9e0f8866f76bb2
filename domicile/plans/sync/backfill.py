"""Backfill gaps in the audit log and record the status of every attempt."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    element_at,
    explode,
    from_json,
    inline,
    lit,
    sequence,
    when,
)

from domicile.functions.logic import holds, integer_divide
from domicile.functions.search import long_array, search_sorted
from domicile.operators.batches import DEFAULT_BATCH_SIZE
from domicile.operators.lineage import intermediates
from domicile.plans.sync.audited import (
    END,
    FAILED,
    START,
    build_audit_rows,
    get_completion_status,
    logging_failure,
    new_job_id,
    find_uncovered_ranges,
)
from domicile.plans.sync.images import SOURCE_OBJECTS, SourceObject, source_object
from domicile.sources import files
from domicile.sources.buckets import BucketedTable
from domicile.sources.changes import ChangeSource, ScnRange, open_source
from domicile.sources.stored import StoredTable
from domicile.sources.tables import BATCH_AUDIT

# The destination stores measures as signed 32-bit integers.
MEASURE_RANGE = (-(2**31), 2**31 - 1)

# Schema of the JSON that this job writes to the audit table's `stats` column.
STATS_SCHEMA = "attempt_no int, row_count long, stored_rows long, processed_sum long"


def backfill_gaps(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    quarantine: str,
    audit: str,
    initial_audit: str | None = None,
    subjects: Sequence[str | SourceObject] = tuple(SOURCE_OBJECTS),
    job_id: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    batches_per_commit: int = 256,
) -> DataFrame:
    """Process all SCNs not covered by a completed batch and return the logged attempts.

    Each source object is written to a table of the same name under `output` and `quarantine`. A
    batch with out-of-range measures fails its first attempt, and the retry writes the valid rows.
    Rows are upserted by SCN and then audited, `batches_per_commit` batches at a time. Any error
    logs those batches as FAILED and aborts the run; the next run retries them.
    """
    change_source = open_source(spark, source, batch_size)
    audit_log = StoredTable(spark, audit, initial_audit)
    max_scn = change_source.high_water_mark()
    job_id = job_id or new_job_id()

    for subject in map(source_object, subjects):
        gaps = find_uncovered_ranges(
            audit_log.read(or_empty=BATCH_AUDIT.schema), max_scn, [subject.name]
        )
        for batches in _iter_batch_groups(gaps, batch_size, batches_per_commit):
            _backfill_batches(
                subject, batches, change_source, (output, quarantine), audit_log, job_id
            )

    audit_rows = audit_log.read(or_empty=BATCH_AUDIT.schema).filter(
        col("job_id") == job_id
    )
    parsed = audit_rows.withColumn("stats", from_json("stats", STATS_SCHEMA))
    return parsed.select("object_name", START, END, "stats.*", "status")


def audited_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every alert and case gap in the audit log and return the attempts."""
    attempts = backfill_gaps(
        spark,
        source=data_dir,
        output=files.work_folder(spark, "backfilled"),
        quarantine=files.work_folder(spark, "unfit-rows"),
        audit=files.work_folder(spark, "batch-audit"),
        initial_audit=BATCH_AUDIT.path(data_dir),
    )
    stats_columns = ["row_count", "stored_rows", "processed_sum"]
    return attempts.select(
        "object_name", START, END, "attempt_no", "status", *stats_columns
    )


def _backfill_batches(
    subject: SourceObject,
    batches: list[ScnRange],
    change_source: ChangeSource,
    destinations: tuple[str, str],
    audit_log: StoredTable,
    job_id: str,
) -> None:
    """Read the batches once, write valid rows, quarantine invalid rows and log the attempts."""
    spark, (name, table, transform, measure) = audit_log.spark, subject
    starts, ends = (long_array(bounds) for bounds in zip(*batches))
    bounds = inline(arrays_zip(starts, ends)).alias(START, END)
    pending_batches = spark.range(1, numPartitions=1).select(bounds)
    batch_start = element_at(starts, search_sorted(starts, len(batches), col("scn")))
    is_invalid = holds(~col(measure).between(*MEASURE_RANGE))
    bucket_key = integer_divide("scn", DEFAULT_BATCH_SIZE)

    with intermediates(spark, "backfill") as materialize:
        with logging_failure(
            audit_log, pending_batches.withColumn("attempt_no", lit(1)), name, job_id
        ):
            df = materialize(
                transform(change_source.read(table, *batches)).withColumn(
                    START, batch_start
                )
            )
            rejected = df.filter(is_invalid).withColumn("object_name", lit(name))
            for folder, output_df in zip(
                destinations, (df.filter(~is_invalid), rejected)
            ):
                sink = BucketedTable(
                    spark, files.join(folder, name), [bucket_key], clustered=True
                )
                sink.upsert(output_df, ["scn"], clear=df)
        flagged = df.select(
            START, col(measure).alias("value"), is_invalid.alias("unfit")
        )
        is_failed = (col("attempt_no") == 1) & (col("stored_rows") < col("row_count"))
        status = when(is_failed, FAILED).otherwise(get_completion_status())
        audit_log.append(
            build_audit_rows(
                _compute_attempt_stats(pending_batches, flagged), name, job_id, status
            )
        )


def _iter_batch_groups(
    gaps: DataFrame, batch_size: int, group_size: int
) -> Iterator[list[ScnRange]]:
    """Yield groups of batches covering the gaps in SCN order, fetching `group_size` gaps at a time."""
    with intermediates(gaps.sparkSession, "gaps") as materialize:
        gaps, last_scn = (
            materialize(gaps.drop("object_name")).orderBy("gap_start_scn"),
            -1,
        )
        while next_gaps := gaps.filter(col("gap_end_scn") > last_scn).take(group_size):
            batches = (
                (start, min(start + batch_size, high))
                for low, high in next_gaps
                for start in range(max(low, last_scn + 1), high + 1, batch_size + 1)
            )
            group = list(islice(batches, group_size))
            yield group
            last_scn = group[-1][1]


def _compute_attempt_stats(pending_batches: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return stats per attempt: one attempt for each batch, or two if it has invalid rows."""
    stats = flagged.groupBy(START).agg(
        count("*").alias("row_count"),
        count_if(~col("unfit")).alias("fit_rows"),
        F.sum(when(~col("unfit"), col("value"))).alias("fit_sum"),
    )
    num_attempts = when(col("fit_rows") < col("row_count"), 2).otherwise(1)
    is_last = col("attempt_no") == num_attempts
    batch_stats = pending_batches.join(stats, START, "left").fillna(
        0, ["row_count", "fit_rows"]
    )
    return batch_stats.withColumn(
        "attempt_no", explode(sequence(lit(1), num_attempts))
    ).select(
        START,
        END,
        "attempt_no",
        "row_count",
        when(is_last, col("fit_rows")).otherwise(0).alias("stored_rows"),
        when(is_last, col("fit_sum")).alias("processed_sum"),
    )
