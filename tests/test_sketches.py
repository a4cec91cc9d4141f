"""Tests that compare sketch estimates with exact results."""

from collections import Counter

import pytest

from contactweave.jobs.profiling import JOIN_KEYS, NAME_KEYS, FOREIGN_KEYS
from contactweave.operators import sketches
from contactweave.plans import quality
from contactweave.plans.shared_sql import DOCUMENTS, ENTRIES, lower
from tests.helpers import run_sql


@pytest.fixture(params=["larger", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def get_key_values(data_dir: str, key: str) -> list[str]:
    table, column = key.split(".")
    return (
        run_sql(data_dir, f"SELECT {lower(f'CAST({column} AS VARCHAR)')} FROM {table}")[
            0
        ]
        .drop_null()
        .to_pylist()
    )


def test_distinct_key_estimates_are_within_tolerance(spark, data_dir):
    rows = quality.approx_key_profile(spark, data_dir).collect()
    assert sorted(row.key_name for row in rows) == sorted(JOIN_KEYS)
    for row in rows:
        values = get_key_values(data_dir, row.key_name)
        assert row.filled_rows == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.03)


def test_name_overlap_estimates_are_within_tolerance(spark, data_dir):
    names = {key.split(".")[0]: set(get_key_values(data_dir, key)) for key in NAME_KEYS}
    rows = quality.approx_name_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (a, b) for a in names for b in names if a < b
    )
    for left, right, union_estimate, intersection_estimate in rows:
        union_size = len(names[left] | names[right])
        assert union_estimate == pytest.approx(union_size, rel=0.03)
        assert intersection_estimate == pytest.approx(
            len(names[left] & names[right]), abs=0.03 * union_size
        )


def test_frequent_key_estimates_are_within_tolerance(spark, data_dir):
    rows = quality.frequent_join_keys(spark, data_dir).collect()
    for key in FOREIGN_KEYS:
        counts = Counter(get_key_values(data_dir, key))
        estimates = {
            row.key_value: row.rows_estimate for row in rows if row.key_name == key
        }
        total_count = counts.total()
        assert estimates.keys() >= {
            value for value, count in counts.items() if count >= 0.005 * total_count
        }
        for value, estimate in estimates.items():
            assert (
                counts[value] >= 0.004 * total_count
                and abs(estimate - counts[value]) <= 0.001 * total_count
            )


def test_frequent_keys_near_threshold_among_many_rare_keys(spark):
    keys_df = spark.range(0, 1_000_000, numPartitions=30).selectExpr(
        "case when id % 1000 < 5 then -1 when id < 4019 then -2 else id end as key"
    )
    (row,) = sketches.frequent_keys({"keys": keys_df}, 0.0045).collect()
    assert row.key_value == "-1" and abs(row.rows_estimate - 5000) <= 500


def test_fanout_quantiles_are_within_tolerance(spark, data_dir):
    statements = {
        "documents_per_name": f"SELECT count(*) FROM {DOCUMENTS} WHERE username IS NOT NULL GROUP BY name_key",
        "entries_per_document": f"SELECT count(*) FROM {ENTRIES} GROUP BY doc_id",
        "location_length": "SELECT length(location) FROM contact_documents WHERE location IS NOT NULL",
    }
    measures = {
        measure: run_sql(data_dir, statement)[0].to_pylist()
        for measure, statement in statements.items()
    }
    rows = quality.approx_fanout_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (measure, p) for measure in statements for p in (500, 900, 990, 999)
    ]
    for measure, permille, value_count, estimate in rows:
        values = measures[measure]
        assert value_count == len(values) and estimate in (values or [None])
        assert sum(value <= estimate for value in values) >= (
            permille - 1
        ) / 1000 * len(values)
        assert sum(value < estimate for value in values) <= (permille + 1) / 1000 * len(
            values
        )
