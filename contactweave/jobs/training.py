"""Jobs for model training, evaluation on holdout data, and inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactweave.functions.times import parse_timestamp_ntz
from contactweave.learning import countries, match_scores
from contactweave.schema import DOCUMENTS, NAME_KEY, PROFILE_ID, PROFILES, REVIEWS
from contactweave.scratch import materialise, materialise_for_reuse
from contactweave.sources.catalog import Catalog

MODEL_NAME = "match_model"


def score_reviews(
    catalog: Catalog,
    held_out_from: str,
    reviews: str = REVIEWS,
    profiles: str = PROFILES,
    documents: str = DOCUMENTS,
) -> DataFrame:
    """Train on pairs reviewed before ``held_out_from`` and score those reviewed at or after it."""
    features_df = materialise(
        match_scores.compare_pairs(*map(catalog.read, (reviews, profiles, documents)))
    )
    is_held_out = F.col("reviewed_at") >= parse_timestamp_ntz(held_out_from)
    model = match_scores.train(features_df.filter(~is_held_out))
    scored_df = match_scores.predict(model, features_df.filter(is_held_out))
    match_scores.evaluate(scored_df).show()
    return scored_df.select(
        "review_id", PROFILE_ID, "doc_id", "same_person", "score", "predicted"
    )


def train_match_model(
    catalog: Catalog,
    reviews: str = REVIEWS,
    profiles: str = PROFILES,
    documents: str = DOCUMENTS,
    model: str = MODEL_NAME,
) -> DataFrame:
    """Train on all reviewed pairs and save the model weights as a table. Use ``score_reviews`` for evaluation."""
    catalog.require_separate([reviews, profiles, documents], [model])
    trained_model = match_scores.train(
        match_scores.compare_pairs(*map(catalog.read, (reviews, profiles, documents)))
    )
    model_table = catalog.output(model)
    model_table.replace(trained_model.to_table(catalog.spark))
    return model_table.read()


def find_doubtful_matches(
    catalog: Catalog,
    profiles: str = PROFILES,
    documents: str = DOCUMENTS,
    model: str = MODEL_NAME,
    max_score: float = 0.5,
) -> DataFrame:
    """List profiles that the saved model scores below ``max_score`` against their username's latest document.

    Usernames can be reassigned, in which case a sync would write another person's location.
    """
    trained_model = match_scores.MatchModel.from_table(catalog.read(model))
    features_df = materialise(
        match_scores.compare_with_latest_documents(
            catalog.read(profiles), catalog.read(documents)
        )
    )
    scored_df = match_scores.predict(trained_model, features_df)
    return scored_df.filter(F.col("score") < max_score).select(
        PROFILE_ID, NAME_KEY, "doc_id", "score"
    )


def predict_countries(
    catalog: Catalog, held_out_from: str, documents: str = DOCUMENTS
) -> DataFrame:
    """Train on entries saved before ``held_out_from`` and predict countries for plain-text and holdout locations."""
    text_counts_df = materialise(
        countries.count_location_texts(catalog.read(documents), held_out_from)
    )
    texts_df = (
        text_counts_df.filter("plain > 0 or held_out > 0")
        .groupBy("text")
        .agg(F.sum("plain").alias("document_count"))
    )
    predictions_df = materialise(
        countries.predict(
            countries.train(text_counts_df), materialise_for_reuse(texts_df)
        )
    )
    countries.evaluate_accuracy(predictions_df, text_counts_df).show()
    return predictions_df.withColumnRenamed("text", "location_text")
