import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from domicile.llm import fair_schedule, mixing
from domicile.llm.mixing import mix_sources, tempered_weights
from tests.llm.corpora import documents
from tests.support import to_multiset


def corpus(spark, sizes, partitions=3):
    sources = Counter(sizes).elements()
    return documents(
        spark,
        [(n, f"text {n}", source) for n, source in enumerate(sources)],
        partitions,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), max_size=12))
def test_schedule_keeps_each_source_within_one_block_of_its_share(shares):
    period = sum(shares)
    slots = fair_schedule.earliest_deadline_first(shares)
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    times = np.arange(1, period + 1)
    for share, source_slots in zip(shares, slots):
        assert all(
            abs(np.searchsorted(source_slots, times) * period - share * times) < period
        )


@pytest.mark.parametrize("seed", range(3))
def test_parallel_schedule_matches_sequential_schedule(spark, monkeypatch, seed):
    monkeypatch.setattr(fair_schedule, "BATCH_SLOTS", 7)
    rng = np.random.default_rng(seed)
    shares = [1, 2, *rng.integers(3, 90, 5).tolist()]
    tier_sizes = rng.integers(1, 9, 7).tolist()
    sources = [
        (tier, member) for tier, size in enumerate(tier_sizes) for member in range(size)
    ]
    slots = fair_schedule.earliest_deadline_first([shares[tier] for tier, _ in sources])
    expected = [
        (tier, block * tier_sizes[tier] + member, slot)
        for (tier, member), source_slots in zip(sources, slots)
        for block, slot in enumerate(source_slots)
    ]
    schedule_df = fair_schedule.schedule(spark, shares, tier_sizes, len(expected))
    assert to_multiset(schedule_df.select("tier", "turn", "slot")) == to_multiset(
        expected
    )


def test_weights_convert_to_exact_integer_shares():
    assert mixing.to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert mixing.to_integer_shares([0, 0]) == [0, 0]
    shares = mixing.to_integer_shares([2**0.5, 1, 10**-9])
    assert (shares[0] / shares[1], shares[2] / shares[1]) == (2**0.5, 10**-9)
    assert mixing.to_integer_shares([12_000_001, 240]) == [12_000_001, 240]


@pytest.mark.parametrize("block_rows", [1, 4])
def test_every_mix_prefix_follows_weights_until_a_source_is_exhausted(
    spark, block_rows
):
    weights = {"web": 0.5, "books": 0.3, "code": 0.2}
    docs = corpus(spark, {"web": 900, "books": 120, "code": 200, "spam": 30})
    result = mix_sources(docs, weights, block_rows).collect()
    mixed = sorted((row for row in result if row.in_mix), key=lambda row: row.position)

    assert len(result) == 1250
    assert {(row.slot, row.in_mix) for row in result if row.source == "spam"} == {
        (None, False)
    }
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert sum(row.source == "books" for row in mixed) == 120
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    for source, weight in weights.items():
        running_count = np.cumsum([row.source == source for row in mixed])
        assert all(
            abs(running_count - weight * np.arange(1, len(mixed) + 1)) < block_rows
        )


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    def get_positions(partitions, seed):
        docs = corpus(spark, {"a": 40, "b": 40}, partitions)
        return to_multiset(
            mix_sources(docs, {"a": 1, "b": 1}, seed=seed).select("doc_id", "position")
        )

    assert get_positions(1, 0) == get_positions(7, 0) != get_positions(7, 1)


def test_unlisted_sources_share_default_weight_and_missing_sources_are_ignored(spark):
    docs = corpus(spark, {"a": 30, None: 4, "tiny": 6})
    mixed = mix_sources(docs, {"a": 2, None: 1, "absent": 5}).where("in_mix")
    assert dict(mixed.groupBy("source").count().collect()) == {
        "a": 21,
        None: 4,
        "tiny": 6,
    }


def assert_fair_mix_and_count(mixed):
    """Assert that the mix has no gaps or missed deadlines and return document counts by source."""
    rows = mixed.where("in_mix").orderBy("position").toPandas()
    assert list(rows.position) == list(range(len(rows)))
    assert all((rows.release <= rows.slot) & (rows.slot < rows.deadline))
    assert all(rows.block == rows.groupby("source", dropna=False).cumcount())
    assert all(rows.weight * rows.slot - rows.block < 1)
    assert all(rows.weight * (rows.slot + 1) > rows.block)
    return Counter(rows.source)


def test_tempered_weights_downweight_large_sources_and_preserve_small_ones(spark):
    docs = corpus(spark, {"hot": 324, "a": 40, "b": 30, "c": 2, None: 4})
    assert dict(tempered_weights(docs).collect()) == {
        "hot": 161,
        "a": 40,
        "b": 30,
        "c": 2,
        None: 4,
    }


def test_single_document_source_gets_its_own_slot(spark):
    docs = corpus(spark, {"a": 100, "b": 99, None: 1})
    weights = tempered_weights(docs)
    assert mix_sources(docs, weights).where("in_mix").count() == 200
    assert dict(weights.collect()) == {"a": 82, "b": 82, None: 1}


def test_empty_string_and_null_sources_are_distinct(spark):
    docs = corpus(spark, {"a": 100, "b": 98, "": 1, None: 1})
    weights = tempered_weights(docs, exponent=1)
    assert mix_sources(docs, weights).where("in_mix").count() == 200
    assert dict(weights.collect()) == {"a": 100, "b": 98, "": 1, None: 1}


def test_many_small_sources_are_fully_retained_in_skewed_corpus(spark):
    small_sources = {f"site {n}": 4 + n % 3 for n in range(2100)}
    docs = corpus(spark, {"hot": 5250} | small_sources)
    mean_size = 15_750 / 2101
    counts = assert_fair_mix_and_count(mix_sources(docs, tempered_weights(docs)))
    assert counts.pop("hot") - math.ceil(math.sqrt(mean_size * 5250)) in (0, 1)
    assert counts == small_sources


def test_long_schedule_period_drops_no_documents(spark):
    sizes = {"a": 40_001, "b": 40_000, "c": 39_000, "rare": 3}
    assert assert_fair_mix_and_count(mix_sources(corpus(spark, sizes), sizes)) == sizes


def test_very_small_weight_is_not_rounded(spark):
    mixed = mix_sources(
        corpus(spark, {"web": 5, "rare": 5}), {"web": 1, "rare": 10**-9}
    )
    assert assert_fair_mix_and_count(mixed) == {"web": 5}
    assert [row.weight for row in mixed.where("source = 'rare'").collect()] == [
        1 / (10**9 + 1)
    ] * 5


@pytest.mark.parametrize("weight", [-1, math.nan])
def test_rejects_invalid_weight(spark, weight):
    with pytest.raises(ValueError, match="weight"):
        mix_sources(corpus(spark, {"web": 5, "rare": 5}), {"web": 1, "rare": weight})
