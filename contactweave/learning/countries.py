"""Predict the country of a location text, using structured location entries as training data.

The model is a decision list stored as a table. Each feature (the full text, a comma-separated segment or a word)
maps to its most frequent country and a confidence. The highest-confidence feature of a text gives the prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactweave.functions.locations import normalize_location_text
from contactweave.functions.ordering import descending_sort_key
from contactweave.functions.times import parse_timestamp_ntz
from contactweave.operators.grouping import max_row_per_key, min_row_per_key
from contactweave.operators.locations import distinct_locations, entries_and_texts
from contactweave.operators.skew import lookup


def count_location_texts(documents: DataFrame, holdout_start: str) -> DataFrame:
    """Count plain-text, training and held-out occurrences per ``text`` and ``country``."""
    is_held_out = (F.col("updated_at") >= parse_timestamp_ntz(holdout_start)).alias(
        "is_late"
    )
    return (
        entries_and_texts(distinct_locations(documents, is_held_out))
        .withColumns(
            {
                "text": normalize_location_text("original_location"),
                "country": normalize_location_text("country"),
            }
        )
        .filter("from_text or (text != '' and country != '')")
        .groupBy("text", "country")
        .agg(
            F.expr("sum(if(from_text, documents, 0)) as plain"),
            F.expr(
                "sum(if(not from_text and is_late is not true, documents, 0)) as training"
            ),
            F.expr("sum(if(not from_text and is_late, documents, 0)) as held_out"),
        )
    )


def train(text_counts: DataFrame) -> DataFrame:
    """Build the decision list: one row per feature (``cue``) with its ``country`` and ``confidence``.

    The confidence is the country's share of the feature's examples, discounted when few distinct texts support
    it. A country name therefore outranks a city that appears in only one distinct text.
    """
    feature_counts = (
        text_counts.filter("training > 0")
        .withColumn("cue", F.explode(_extract_features("text")))
        .groupBy("cue", "country")
        .agg(F.sum("training").alias("examples"), F.count("*").alias("wordings"))
    )
    top_countries = min_row_per_key(
        feature_counts,
        "cue",
        [descending_sort_key("examples"), "country"],
        F.sum("examples").alias("all"),
    )
    return top_countries.selectExpr(
        "cue", "country", "examples / all * wordings / (wordings + 0.1D) as confidence"
    )


def predict(model: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``predicted_country`` and ``confidence`` to rows with a distinct ``text``."""
    rules = model.selectExpr("cue", "country as predicted_country", "confidence")
    keyed_texts = texts.withColumn("text_id", F.unhex(F.md5("text")))
    matched_rules = lookup(
        keyed_texts.select(
            "text_id", F.explode(_extract_features("text")).alias("cue")
        ),
        rules,
        "cue",
    ).drop("cue")
    best_rules = max_row_per_key(
        matched_rules, "text_id", ["confidence", "predicted_country"]
    )
    return keyed_texts.join(best_rules, "text_id", "left").drop("text_id")


def evaluate_accuracy(predictions: DataFrame, text_counts: DataFrame) -> DataFrame:
    """Return one row with the number of held-out examples and the prediction accuracy on them."""
    return lookup(
        text_counts.filter("held_out > 0"), predictions, "text", "inner"
    ).selectExpr(
        "nvl(sum(held_out), 0) as held_out_examples",
        "sum(if(predicted_country = country, held_out, 0)) / sum(held_out) as accuracy",
    )


def _extract_features(text_col: str) -> Column:
    """Return the distinct features of a text.

    Every text includes the empty feature, so one with no other known feature falls back to the most common country.
    """
    return F.array_distinct(
        F.concat(
            F.array(F.lit(""), text_col),
            F.split(text_col, " *, *"),
            F.split(text_col, r"[\s,]+"),
        )
    )
