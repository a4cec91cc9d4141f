"""Mix data sources according to target weights, with exact word counts.

Each source is read in pseudo-random order until its word budget is reached, repeating for more epochs if the budget
exceeds its size. Document offsets in that order come from a distributed prefix sum, so a source that dominates the
corpus is spread across tasks without causing skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.llm.steps import nest_by_key, document_key, stored, with_prefix_sums
from contactweave.operators.grouping import total
from contactweave.operators.skew import lookup, sample

_SPACE = r"[\x20\x09-\x0D]"
_NO_SPACE = r"[^\x20\x09-\x0D]"


def assign_cyclic_weights(
    documents_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = documents_df.select("source").distinct()
    ranked_df = with_prefix_sums(
        sources_df, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    return ranked_df.select(
        "source",
        F.get(F.lit(list(weight_cycle)), F.col("rank") % len(weight_cycle)).alias(
            "weight"
        ),
    )


def plan_mix(
    documents_df: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the words to take from each document, across all epochs, for a mix of ``share`` times the corpus size.

    ``weights_df`` has one ``weight`` per ``source``. Each source's target is capped at ``max_epochs`` times its size,
    and the excess is redistributed to the others by weight. Per source, ``taken`` sums to ``target`` rounded to a whole
    word, so one document may be truncated. The plan also includes ``doc_id``, ``size``, ``source_size`` and ``key``.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null or empty text
    has size 0. Duplicate rows are counted separately. The result depends on the seed but not on input partitioning or
    order. Long texts are counted in full, other columns are ignored, and empty input returns an empty plan.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"{_NO_SPACE}+")), F.lit(0)
    ).cast("long")
    doc_sizes_df = stored(
        documents_df.select(_mix_key().alias("key"), word_count.alias("size"))
    )
    doc_sizes_df = doc_sizes_df.withColumn("origin", F.struct("key.source"))
    source_sizes_df = doc_sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    weighted_df = source_sizes_df.join(
        weights_df.select(F.struct("source").alias("origin"), "weight"),
        "origin",
        "left",
    )
    weighted_df = weighted_df.withColumn(
        "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    )
    sources_df = stored(
        with_prefix_sums(weighted_df, ["origin"], {"source_start": "source_size"})
    )
    sources_df = sources_df.withColumn(
        "target", _target_word_count(sources_df, share, max_epochs)
    )

    sort_keys = [
        "key.source",
        F.xxhash64("key.doc_id", "key.digest", F.lit(seed)),
        "key",
    ]
    offsets_df = lookup(
        with_prefix_sums(doc_sizes_df, sort_keys, {"start": "size"}),
        sources_df,
        "origin",
        rows_sample=sample(doc_sizes_df),
    )
    budget_expr = "bigint(round(target))"
    epoch_size_expr = "greatest(source_size, 1)"
    last_epoch_expr = f"least(size, greatest(0, {budget_expr} % {epoch_size_expr} - (start - source_start)))"
    taken_expr = (
        f"({budget_expr} div {epoch_size_expr}) * size + {last_epoch_expr} as taken"
    )
    return offsets_df.selectExpr(
        "key.doc_id", "size", "source_size", "target", taken_expr, "key"
    )


def apply_mix(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Build the mixed dataset, with the input's columns and one row per planned copy of a document.

    The copy that exhausts a budget is truncated after its last planned word. Documents without words are dropped.
    Rows with the same id, source and text have their planned word counts summed, and an arbitrary one of them
    supplies the other columns.
    """
    word_budgets_df = (
        plan_df.filter("taken > 0")
        .groupBy("key")
        .agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    )
    selected_df = (
        nest_by_key(documents_df, _mix_key())
        .dropDuplicates(["key"])
        .join(word_budgets_df, "key")
    )
    copies_df = selected_df.selectExpr(
        "row", "size", "explode(sequence(taken, 1, -size)) as words"
    )
    text = F.col("row.text")
    word_limit = F.col("words")
    truncated_text = F.array_join(
        F.slice(
            F.split(text, f"(?<={_NO_SPACE})(?={_SPACE})"), 1, word_limit.cast("int")
        ),
        "",
    )
    row = F.col("row").withField(
        "text", F.when(word_limit < F.col("size"), truncated_text).otherwise(text)
    )
    return copies_df.select(row.alias("row")).select("row.*")


def _mix_key() -> Column:
    return document_key().withField("source", F.col("source"))


def _target_word_count(sources_df: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the budget left by the capped ones.
    """
    word_cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    budget, total_weight = 0.0, 1.0
    while True:
        is_capped = weight * budget / total_weight > word_cap
        corpus_size, capped_words, uncapped_weight = sources_df.agg(
            total("source_size"),
            total(F.when(is_capped, word_cap)),
            total(F.when(~is_capped, weight)),
        ).first()
        remaining_budget = share * corpus_size - capped_words
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= budget / total_weight
        ):
            return F.least(weight * budget / total_weight, word_cap.cast("double"))
        budget = remaining_budget
        total_weight = uncapped_weight
