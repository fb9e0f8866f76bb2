"""Process a source table in disjoint batches, with an audit log for resuming after a restart."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    from_json,
    greatest,
    least,
    lit,
    localtimestamp,
)

from domicile.functions.logic import first_matching_label, holds, integer_divide
from domicile.functions.text import json_object
from domicile.operators.as_of import step_lookup
from domicile.operators.batches import DEFAULT_BATCH_SIZE, Batches
from domicile.operators.intervals import with_covered_until
from domicile.operators.lineage import materialize
from domicile.plans.sync.images import (
    ALERT_OBJECT,
    CASE_OBJECT,
    JOIN_KEY,
    SOURCE_OBJECTS,
    SourceObject,
    source_object,
)
from domicile.sources.buckets import BucketedTable
from domicile.sources.changes import (
    ChangeSource,
    FileSource,
    ScnRange,
    open_source,
    scn_in_ranges,
)
from domicile.sources.files import work_folder
from domicile.sources.stored import StoredTable
from domicile.sources.tables import ALERTS, BATCH_AUDIT, CASES

START, END = "batch_start_scn", "batch_end_scn"
SUCCESS = "SUCCESS"
EMPTY = "EMPTY"
FAILED = "FAILED"

# Schema of the JSON this job writes to the audit table's `stats` column.
STATS_SCHEMA = "row_count long, min_scn long, max_scn long, processed_sum long"

# Maximum number of SCN ranges used to read pending batches from the source.
MAX_READ_RANGES = 64


def get_completed_attempts(audit: DataFrame) -> DataFrame:
    """Return the attempts with status SUCCESS or EMPTY."""
    return audit.filter(col("status").isin(SUCCESS, EMPTY))


def filter_pending_rows(
    df: DataFrame, batches: Batches, attempts: DataFrame
) -> DataFrame:
    """Keep rows whose assigned batch is not fully covered by any single completed attempt."""
    completed_ranges = get_completed_attempts(attempts).select(
        START, col(END).alias("_done_until")
    )
    is_done = holds(col("_done_until") >= batches.end_of(START))
    return (
        step_lookup(df, completed_ranges, START, "_done_until")
        .filter(~is_done)
        .drop("_done_until")
    )


def build_audit_rows(
    batches: DataFrame, object_name: str, job_id: str, status: Column
) -> DataFrame:
    """Build one audit row per batch, serializing all columns except the SCN bounds into `stats`."""
    stats_columns = batches.drop(START, END).columns
    audit_columns = {
        "job_id": lit(job_id),
        "object_name": lit(object_name),
        "batch_dttm": localtimestamp(),
        "stats": json_object(*stats_columns),
        "status": status,
    }
    return BATCH_AUDIT.conform(batches.withColumns(audit_columns))


def get_completion_status() -> Column:
    """Return the status of a written batch: EMPTY if `row_count` is 0, otherwise SUCCESS."""
    return first_matching_label({EMPTY: col("row_count") == 0}, SUCCESS)


@contextmanager
def logging_failure(
    log: StoredTable, batches: DataFrame, object_name: str, job_id: str
) -> Iterator[None]:
    """On error, log all `batches` as FAILED so they are visible and get retried, then re-raise."""
    try:
        yield
    except Exception as error:
        # Log only the exception type, since the message may contain row data or credentials.
        failed = batches.withColumn("error", lit(type(error).__name__))
        log.append(build_audit_rows(failed, object_name, job_id, lit(FAILED)))
        raise


def new_job_id() -> str:
    return f"run-{uuid.uuid4().hex[:8]}"


def with_stats_columns(audit: DataFrame) -> DataFrame:
    """Parse the `stats` JSON of each audit row and flatten it into columns."""
    parsed = audit.withColumn("stats", from_json("stats", STATS_SCHEMA))
    return parsed.select(
        "job_id", "object_name", START, END, "batch_dttm", "stats.*", "status"
    )


def process_batches(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    audit: str,
    initial_audit: str | None = None,
    job_id: str | None = None,
    resume: bool = True,
    batch_size: int = DEFAULT_BATCH_SIZE,
    start_scn: int = 0,
    subject: str | SourceObject = ALERT_OBJECT,
) -> DataFrame:
    """Process an object up to the high-water mark, then log and return one audit row per batch.

    With `resume`, batches marked complete in the audit log are skipped. Each batch overwrites the
    output of its earlier attempts, and its data is written before its audit row.
    If reading, transforming or writing fails, the batches are logged as FAILED.
    """
    object_name, table, transform, measure = source_object(subject)
    change_source = open_source(spark, source, batch_size)
    audit_log = StoredTable(spark, audit, initial_audit)
    target = BucketedTable(spark, output, [START], clustered=True)
    batch_config = {
        "object_name": object_name,
        "start_scn": start_scn,
        "batch_size": batch_size,
    }
    if target.progress("grid") not in (None, batch_config):
        raise ValueError(f"{output} holds batches cut with {target.progress('grid')}")

    job_id = job_id or new_job_id()
    batches = Batches(change_source.high_water_mark(), batch_size, start_scn)
    pending = batches.to_frame(spark)
    ranges = [batches.span]
    attempts = None
    if resume and audit_log.exists():
        attempts = audit_log.read().filter(col("object_name") == object_name)
        pending = filter_pending_rows(pending, batches, attempts)
        ranges = _get_covering_ranges(pending, batches)
    with logging_failure(audit_log, pending, object_name, job_id):
        df = batches.assign(change_source.read(table, *ranges))
        df = df if attempts is None else filter_pending_rows(df, batches, attempts)
        target.upsert(
            transform(df), [START], clear=pending, progress={"grid": batch_config}
        )

    written = target.read().filter(scn_in_ranges(ranges))
    stats = written.groupBy(START).agg(
        count("*").alias("row_count"),
        F.min("scn").alias("min_scn"),
        F.max("scn").alias("max_scn"),
        F.sum(measure).alias("processed_sum"),
    )
    batch_stats = pending.join(stats, START, "left").fillna({"row_count": 0})
    return audit_log.append(
        build_audit_rows(batch_stats, object_name, job_id, get_completion_status())
    )


def _get_covering_ranges(pending: DataFrame, batches: Batches) -> list[ScnRange]:
    """Return at most `MAX_READ_RANGES` SCN ranges covering all pending batches and few others."""
    bucket_width = max(batches.high - batches.low, 0) // MAX_READ_RANGES + 1
    buckets = pending.groupBy(integer_divide(col(START) - batches.low, bucket_width))
    return [
        (low, high) for _, low, high in buckets.agg(F.min(START), F.max(END)).collect()
    ]


def audited_alert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of all alerts and return its audit rows."""
    output = work_folder(spark, "processed-alerts")
    audit = work_folder(spark, "batch-audit")
    return with_stats_columns(
        process_batches(spark, source=data_dir, output=output, audit=audit)
    )


def audited_alert_batches_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the audit log and return the processed batches with prior attempt counts."""
    audit_rows = process_batches(
        spark,
        source=data_dir,
        output=work_folder(spark, "processed-alerts"),
        audit=work_folder(spark, "batch-audit"),
        initial_audit=BATCH_AUDIT.path(data_dir),
    )
    prior_audit = BATCH_AUDIT.load(spark, data_dir).filter(
        col("object_name") == ALERT_OBJECT
    )
    attempts = (
        prior_audit.distinct().groupBy(START).agg(count("*").alias("earlier_attempts"))
    )
    return (
        with_stats_columns(audit_rows)
        .join(attempts, START, "left")
        .fillna({"earlier_attempts": 0})
        .select(START, END, "earlier_attempts", "row_count", "processed_sum", "status")
    )


def find_uncovered_ranges(
    audit: DataFrame, max_scn: int, object_names: Sequence[str]
) -> DataFrame:
    """Find each object's SCN ranges from 0 to `max_scn` that no completed attempt covers."""
    start, end = col(START), col(END)
    covered = get_completed_attempts(audit).filter(
        col("object_name").isin(*object_names) & (start <= end) & (start <= max_scn)
    )
    sentinel_rows = audit.sparkSession.range(
        max_scn + 1, max_scn + 2, numPartitions=1
    ).select(explode(lit(list(object_names))), "id", "id")
    spans = covered.select("object_name", START, least(end, lit(max_scn)).alias(END))
    with_coverage = with_covered_until(
        spans.union(sentinel_rows), ["object_name"], START, END
    )
    candidate_gaps = with_coverage.select(
        "object_name",
        greatest(col("covered_until") + 1, lit(0)).alias("gap_start_scn"),
        (start - 1).alias("gap_end_scn"),
    )
    return candidate_gaps.filter("gap_start_scn <= gap_end_scn")


def count_gap_backlog(audit: DataFrame, source: ChangeSource) -> DataFrame:
    """Count the unprocessed source rows and distinct join keys in each uncovered SCN range."""
    max_scn = source.high_water_mark()
    gaps = materialize(
        find_uncovered_ranges(audit, max_scn, list(SOURCE_OBJECTS)), "audit-gaps"
    )

    def get_backlog_rows(name: str, df: DataFrame) -> DataFrame:
        object_gaps = gaps.filter(col("object_name") == name).withColumnRenamed(
            "gap_start_scn", "scn"
        )
        with_gap_end = step_lookup(
            df.select("scn", JOIN_KEY), object_gaps, "scn", "gap_end_scn"
        )
        return with_gap_end.filter("scn <= gap_end_scn").withColumn(
            "object_name", lit(name)
        )

    counts = (
        get_backlog_rows(ALERT_OBJECT, source.read(ALERTS, (0, max_scn)))
        .unionByName(get_backlog_rows(CASE_OBJECT, source.read(CASES, (0, max_scn))))
        .groupBy("object_name", "gap_end_scn")
        .agg(
            count("*").alias("waiting_rows"),
            count_distinct(JOIN_KEY).alias("waiting_keys"),
        )
    )
    gap_backlog = gaps.join(counts, ["object_name", "gap_end_scn"], "left").fillna(0)
    return gap_backlog.select(*gaps.columns, "waiting_rows", "waiting_keys")


def batch_audit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SCN ranges not covered by a completed batch, with the backlog in each."""
    return count_gap_backlog(
        BATCH_AUDIT.load(spark, data_dir), FileSource(spark, data_dir)
    )
