"""Exact earliest-deadline-first (EDF) scheduling of a source mix, parallelized over spans of slots.

Sources with equal shares have the same release times and deadlines, so they form a tier whose turns
are assigned round-robin. The scheduler state at any slot is the turn count of each tier.

The first pass schedules each span assuming no backlog. That is enough to derive the exact state at
every span boundary (Dekel and Sahni, 1983), from which a second pass reschedules the spans.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from domicile.llm.frames import ship_package

# Number of slots a task holds in memory at once. Does not affect results.
BATCH_SLOTS = 1 << 14

_SCHEDULE_COLUMNS = ["tier", "turn", "release", "deadline", "slot"]

Counts = Sequence[int]


def schedule(
    spark: SparkSession, shares: Counts, members: Counts, length: int
) -> DataFrame:
    """Return (`tier`, `turn`, `release`, `deadline`, `slot`) rows for the first `length` slots.

    Tier t has `members[t]` sources, each with share `shares[t]`. Block j of its i-th source is turn
    j * `members[t]` + i.
    """
    ship_package(spark)
    sc = spark.sparkContext
    period = sum(map(mul, shares, members))
    num_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), length // BATCH_SLOTS + 1
    )
    spans = [
        range(*bounds)
        for bounds in pairwise(length * n // num_tasks for n in range(num_tasks + 1))
    ]

    def count_turns_without_backlog(span: range) -> Counts:
        turns = [
            -(-span.start * share // period) * size
            for share, size in zip(shares, members)
        ]
        for start_turns, slots in _iter_schedule_batches(shares, members, turns, span):
            turns = _advance_turn_counts(start_turns, slots)
        return turns

    states = [[0] * len(shares)]
    if num_tasks > 1:
        estimates = (
            sc.parallelize(spans[:-1], num_tasks - 1)
            .map(count_turns_without_backlog)
            .collect()
        )
        for span, turns in zip(spans, estimates):
            states.append(
                _adjust_for_backlog(shares, members, states[-1], turns, span.stop)
            )
    states_bc = sc.broadcast(states)

    def schedule_partition(
        id_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for n in (n for batch in id_batches for n in batch["id"].to_pylist()):
            for start_turns, slots in _iter_schedule_batches(
                shares, members, states_bc.value[n], spans[n]
            ):
                rows = [
                    (
                        tier,
                        turn,
                        *_window(turn // members[tier], shares[tier], period),
                        slot,
                    )
                    for tier, tier_slots in enumerate(slots)
                    for turn, slot in enumerate(tier_slots, start_turns[tier])
                ]
                yield pa.record_batch(
                    [pa.array(column, "int64") for column in zip(*rows)],
                    _SCHEDULE_COLUMNS,
                )

    schema = ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        schedule_partition, schema
    )


def earliest_deadline_first(
    shares: Counts, members: Counts = (), turns: Counts = (), span: range | None = None
) -> list[list[int]]:
    """Return each tier's slots in `span`, starting from the turn counts in `turns`.

    Ties go to the lowest tier. By default each tier has one source and `span` is the first period.
    """
    members, turns = members or [1] * len(shares), list(turns or [0] * len(shares))
    period = sum(map(mul, shares, members))
    slots = [[] for _ in shares]

    def get_next_turn(tier: int) -> tuple[int, int, int]:
        return *_window(turns[tier] // members[tier], shares[tier], period), tier

    waiting = sorted(get_next_turn(tier) for tier, share in enumerate(shares) if share)
    ready = []
    for slot in range(period) if span is None else span:
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        if ready:
            _, tier = heapq.heappop(ready)
            slots[tier].append(slot)
            turns[tier] += 1
            heapq.heappush(waiting, get_next_turn(tier))
    return slots


def _window(block: int, share: int, period: int) -> tuple[int, int]:
    return block * period // share, -(-(block + 1) * period // share)


def _advance_turn_counts(turns: Counts, slots: list[list[int]]) -> Counts:
    return [count + len(tier_slots) for count, tier_slots in zip(turns, slots)]


def _iter_schedule_batches(
    shares: Counts, members: Counts, turns: Counts, span: range
) -> Iterator[tuple[Counts, list[list[int]]]]:
    """Yield the starting turn counts and each tier's slots for every batch in the span."""
    for start in range(0, len(span), BATCH_SLOTS):
        slots = earliest_deadline_first(
            shares, members, turns, span[start : start + BATCH_SLOTS]
        )
        yield turns, slots
        turns = _advance_turn_counts(turns, slots)


def _adjust_for_backlog(
    shares: Counts, members: Counts, start_turns: Counts, estimate: Counts, stop: int
) -> Counts:
    """Return the exact turn counts at `stop` from a span's `start_turns` and no-backlog `estimate`.

    Backlogged blocks can take any slot in the span, so they displace those with the latest deadlines.
    Since no deadline is missed, a tier only loses turns from its last block.
    """
    period = sum(map(mul, shares, members))
    turns = list(estimate)
    excess = sum(estimate) - stop
    last_blocks = {
        tier: (n - 1) // members[tier]
        for tier, n in enumerate(estimate)
        if n > start_turns[tier]
    }
    deadlines = [
        (_window(block, shares[tier], period)[1], tier)
        for tier, block in last_blocks.items()
    ]
    for _, tier in sorted(deadlines, reverse=True):
        turns[tier] = max(
            estimate[tier] - excess,
            start_turns[tier],
            last_blocks[tier] * members[tier],
        )
        excess -= estimate[tier] - turns[tier]
    return turns
