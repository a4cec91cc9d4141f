from collections import Counter

import pyarrow as pa
import pytest

from contactweave.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpus import documents, frame, random_text, count_key_shuffles

# Word counts per source: "big" 1000, "mid" 150, "tiny" 10, null 40, "void" 0.
ROWS = [
    *[(seed, random_text(seed, 20), "big") for seed in range(50)],
    *[
        (100 + seed, random_text(seed, 15).replace(" ", " \n\t", 3), "mid")
        for seed in range(10)
    ],
    *[(200, random_text(0, 5), "tiny")] * 2,
    (None, random_text(1, 40), None),
    (300, None, "void"),
    (301, " ", "big"),
]


def weights(spark, weight_by_source: dict):
    return frame(
        spark, weight_by_source.items(), source=pa.string(), weight=pa.float64()
    )


def collect_by_source(plan_df) -> dict:
    rows = plan_df.groupBy("key.source", "source_size", "target").sum("taken").collect()
    return {row[0]: tuple(row[1:]) for row in rows}


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", source) for source in [None, "📍", "￿", "b", "B", "", "b"]]
    )
    assert dict(assign_cyclic_weights(docs_df, (1, 2, 3)).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "￿": 1,
        "📍": 2,
        None: 3,
    }


def test_plan_redistributes_excess_from_capped_sources_and_meets_budgets_exactly(spark):
    docs_df = documents(spark, ROWS)
    weights_df = weights(spark, {"big": 4, "mid": 3, "tiny": 9, None: 1, "void": 9})
    plan_df = plan_mix(docs_df, weights_df)
    assert collect_by_source(plan_df) == {
        "big": (1000, 600, 600),
        "mid": (150, 450, 450),
        "tiny": (10, 30, 30),
        None: (40, 120, 120),
        "void": (0, 0, 0),
    }
    assert plan_df.count() == len(ROWS) and plan_df.filter("taken > 3 * size").isEmpty()
    assert Counter(plan_df.collect()) == Counter(
        plan_mix(docs_df.repartition(7), weights_df).collect()
    )


def test_mix_repeats_documents_and_truncates_one_per_source(spark):
    docs_df = documents(spark, ROWS)
    plan_df = plan_mix(
        docs_df,
        weights(spark, {"big": 2, "mid": 1, "tiny": 0}),
        share=0.5125 + 1 / 1200,
        seed=5,
    )
    assert {
        source: totals[1:]
        for source, totals in collect_by_source(plan_df).items()
        if totals[2]
    } == {
        "big": (pytest.approx(616 * 2 / 3), 411),
        "mid": (pytest.approx(616 / 3), 205),
    }
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns and count_key_shuffles(mixed_df) == 2
    original_texts = {doc_id: text for doc_id, text, _ in ROWS}
    mixed_rows = mixed_df.collect()
    assert all(
        original_texts[row.doc_id].startswith(row.text) and row["size"] == "size"
        for row in mixed_rows
    )
    length_counts = Counter((row.source, len(row.text.split())) for row in mixed_rows)
    assert length_counts == {
        ("big", 20): 20,
        ("big", 11): 1,
        ("mid", 15): 13,
        ("mid", 10): 1,
    }


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert (
        apply_mix(
            docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)))
        ).collect()
        == []
    )
