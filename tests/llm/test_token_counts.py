from collections import Counter

from contactweave.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[random_text(seed % 30, seed % 17) for seed in range(90)],
    "again",
    "again",
]


def test_histogram_reports_statistics_for_every_length(spark, encoder, plain_ids):
    lengths = [len(plain_ids(text)) for text in TEXTS]
    rows = length_histogram(
        documents(spark, [(None, text) for text in TEXTS]), encoder
    ).collect()
    assert {row.n_tokens: row.documents for row in rows} == Counter(lengths)
    for row in rows:
        assert (row.total_documents, row.total_tokens) == (100, sum(lengths))
        assert row.quantile == sum(length <= row.n_tokens for length in lengths) / 100
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )


def test_histogram_supports_arbitrary_truncation_limits_and_quantiles(spark, encoder):
    histogram_df = length_histogram(
        documents(
            spark, [(word_count, "a " * word_count) for word_count in range(2, 202, 2)]
        ),
        encoder,
    )
    assert sorted(truncated_totals(histogram_df, [0, 1, 3, 200, 999]).collect()) == [
        (0, 100, 0),
        (1, 100, 100),
        (3, 99, 299),
        (200, 0, 10_100),
        (999, 0, 10_100),
    ]
    assert dict(length_quantiles(histogram_df, [0, 0.07, 0.505, 1]).collect()) == {
        0: 2,
        0.07: 14,
        0.505: 102,
        1: 200,
    }


def test_empty_input_returns_no_rows(spark, encoder):
    histogram_df = length_histogram(documents(spark, []), encoder)
    assert histogram_df.collect() == truncated_totals(histogram_df, [8]).collect() == []
