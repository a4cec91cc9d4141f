"""Queries that train a model on the source tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from contactweave.jobs import training
from contactweave.learning.linkage import link_anonymous_documents
from contactweave.learning.place_parts import split_unseen_texts
from contactweave.plans import load_table, load_tables
from contactweave.schema import DOCUMENTS, PROFILES
from contactweave.sources.catalog import Catalog

HELD_OUT_FROM = "2025-07-01"


def learn_match_scores(
    spark: SparkSession, data_dir: str, held_out_from: str = HELD_OUT_FROM
) -> DataFrame:
    """Train on the pairs reviewed before ``held_out_from`` and score the held-out pairs."""
    return training.score_reviews(Catalog(spark, data_dir), held_out_from)


def doubtful_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all reviews and return profiles whose username's latest document is likely a false match."""
    catalog = Catalog(spark, data_dir)
    training.train_match_model(catalog)
    return training.find_doubtful_matches(catalog)


def predict_text_country(
    spark: SparkSession, data_dir: str, held_out_from: str = HELD_OUT_FROM
) -> DataFrame:
    """Train on earlier entries and predict the country of each plain-text location and held-out entry text."""
    return training.predict_countries(Catalog(spark, data_dir), held_out_from)


def link_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents with a missing or placeholder username to profiles using unsupervised record linkage."""
    return link_anonymous_documents(*load_tables(spark, data_dir, PROFILES, DOCUMENTS))


def split_free_text_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract city, state and country from plain-text locations that appear in no structured entry."""
    return split_unseen_texts(load_table(spark, data_dir, DOCUMENTS))
