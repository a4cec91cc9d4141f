"""Exact token statistics computed from a histogram of token lengths.

The corpus is tokenized once and aggregated to one row per length. Totals, quantiles and the effect of context
limits are then derived from cumulative sums over the longer lengths, without rescanning the documents.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.llm.encoding import Encoder
from contactweave.llm.steps import stored, with_prefix_sums
from contactweave.operators.grouping import total


def length_histogram(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return a histogram with one row per distinct token length ``n_tokens``.

    ``documents`` counts the documents of that length. ``longer_documents`` and ``longer_tokens`` count the longer
    documents and their tokens. ``quantile`` is the fraction of documents at or below that length, and
    ``truncated_tokens`` is the corpus size after truncating to it. ``total_documents`` and ``total_tokens`` are the
    same in every row.

    Null and empty texts have length 0, long texts are tokenized in full, and duplicate rows count each time. Only
    ``text`` is read, so other column names cannot collide. Empty input returns no rows.
    """
    lengths = documents.select(encoder.length("text").alias("n_tokens"))
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")))
    token_count = F.col("n_tokens") * F.col("documents")
    totals = counts.agg(
        total("documents").alias("total_documents"),
        total(token_count).alias("total_tokens"),
    ).first()
    cumulative = with_prefix_sums(
        counts,
        [F.desc("n_tokens")],
        {"longer_documents": "documents", "longer_tokens": token_count},
    )
    return cumulative.withColumns(
        {name: F.lit(value).cast("long") for name, value in totals.asDict().items()}
    ).selectExpr(
        "*",
        "try_divide(total_documents - longer_documents, total_documents) as quantile",
        "total_tokens - longer_tokens + n_tokens * longer_documents as truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``cut_documents`` and ``kept_tokens`` for each ``context_limit``, even if no document has that length."""
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    # Use the sums of the largest length at or below the limit. If there is none, every document is truncated.
    over_limit = with_limits.groupBy("context_limit", "total_tokens").agg(
        F.expr(
            "min(if(n_tokens <= context_limit, longer_documents, total_documents)) as cut_documents"
        ),
        F.expr(
            "min(if(n_tokens <= context_limit, longer_tokens, total_tokens)) as tokens"
        ),
    )
    kept_tokens_expr = (
        "total_tokens - tokens + context_limit * cut_documents as kept_tokens"
    )
    return over_limit.selectExpr("context_limit", "cut_documents", kept_tokens_expr)


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each probability (``share``), the minimum ``n_tokens`` covering at least that fraction of documents."""
    exact_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(16, 15)>"
    )
    with_probabilities = histogram.withColumn("share", F.explode(exact_probabilities))
    candidates = with_probabilities.filter(
        "total_documents - longer_documents >= share * total_documents"
    )
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
