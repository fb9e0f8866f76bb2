"""Check that sketch-based estimates stay within their error bounds of the exact values."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from domicile.plans.quality.profiles import (
    approx_distinct_addresses,
    find_frequent_values,
    hot_join_keys,
)
from domicile.sources.tables import ALERTS, CASES, REGISTER, VERSIONS
from tests.support import read_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, folder):
    address_columns = ["street_country_code", "street_postal_code", "street_address_1"]
    groups = defaultdict(list)
    for row in read_rows(folder, VERSIONS):
        values = [
            row[column]
            for column in ("customer_id", "record_start_ts", *address_columns)
        ]
        if None not in values:
            customer_id, start_ts, country, postal_code, line = values
            address = country.upper(), postal_code, line.lower().strip(" ")
            for key in [
                (c, y) for c in (country.upper(), None) for y in (start_ts.year, None)
            ]:
                groups[key].append((customer_id, address))

    estimates = approx_distinct_addresses(spark, folder).collect()
    assert len(estimates) == len(groups)
    for country, year, version_count, *approx_counts in estimates:
        assert version_count == len(groups[country, year])
        exact_counts = [len(set(values)) for values in zip(*groups[country, year])]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_reports_hot_keys_and_excludes_rare_keys(spark, folder):
    report_rows = hot_join_keys(spark, folder).collect()
    for table, key_index in ((VERSIONS, 0), (REGISTER, 0), (ALERTS, 2), (CASES, 2)):
        keys = [row[table.columns[key_index]] for row in read_rows(folder, table)]
        counts = Counter(str(key) for key in keys if key is not None)
        report_by_key = {
            row.key_value: row for row in report_rows if row.table_name == table.name
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * len(keys)
        } <= report_by_key.keys()
        for key, row in report_by_key.items():
            assert row.table_rows == len(keys) and counts[key] >= 0.005 * len(keys)
            assert row.approx_rows == pytest.approx(counts[key], abs=0.005 * len(keys))


def test_finds_one_percent_key_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    [hot_key] = find_frequent_values(
        spark.range(500_000).withColumn("key", key), "key"
    ).collect()
    assert hot_key.key_value == "-1" and hot_key.approx_rows == pytest.approx(
        5_000, abs=1_000
    )
