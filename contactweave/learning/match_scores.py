"""Score profile-document matches with a classifier trained on manually labeled pairs.

Matching on username alone gives both false positives and false negatives: usernames get reassigned, and hidden
profiles show only a placeholder. A logistic regression combines username, name, company and title comparisons.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactweave.functions.names import (
    cleaned_name,
    normalize_text,
    family_name,
    given_name,
    name_key,
    normalize_full_name,
)
from contactweave.operators.locations import (
    DOCUMENT_RECENCY_COLUMNS,
    newest_documents,
    with_name_key,
)
from contactweave.operators.skew import lookup, sample
from contactweave.schema import NAME_KEY, PERSON_FIELDS, PLACEHOLDER_NAMES, PROFILE_ID
from contactweave.scratch import materialise

# Each comparison of a profile p and a document d is true, false, or null if either value is missing.
COMPARISONS = {
    "user_name": "p.handle = d.handle",
    "similar_user_name": "levenshtein(p.handle, d.handle, 1) >= 0",
    "similar_full_name": "levenshtein(p.name, d.name, 1) >= 0",
    "given_name": "p.given = d.given",
    "family_name": "p.family = d.family",
    "company": "p.company = d.company",
    "job_title": "p.title = d.title",
}
INTERCEPT = "intercept"

# Indicator features, in the order they appear in the evidence array.
_INDICATOR_EXPRESSIONS = {
    f"{name}_{outcome}": f"int(({comparison}) is {sql_literal})"
    for name, comparison in COMPARISONS.items()
    for outcome, sql_literal in {"agrees": "true", "differs": "false"}.items()
}


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression weights for the intercept and each ``evidence`` feature, keyed by name."""

    weights: Mapping[str, float]

    @classmethod
    def from_table(cls, df: DataFrame) -> "MatchModel":
        return cls(
            dict(
                df.filter(F.col("term").isin(INTERCEPT, *_INDICATOR_EXPRESSIONS))
                .select("term", "weight")
                .collect()
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        weights = F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )
        return spark.range(1, numPartitions=1).select(
            F.explode(weights).alias("term", "weight")
        )

    def score(self) -> Column:
        """Return the probability that a pair refers to the same person."""
        terms = [
            f"{self.weights[name]!r}D * evidence[{i}]"
            for i, name in enumerate(_INDICATOR_EXPRESSIONS)
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join(terms)) - self.weights[INTERCEPT]))


def compare_pairs(
    pairs: DataFrame, profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Inner-join (social_profile_id, doc_id) pairs to their profiles and documents, and add comparison features."""
    profiles = profiles.select(
        F.col("id").alias(PROFILE_ID), _build_person_struct("profile")
    )
    documents = documents.select("doc_id", _build_person_struct("document"))
    with_profile = lookup(pairs, profiles, PROFILE_ID, "inner")
    return with_comparison_features(
        lookup(with_profile, documents, "doc_id", "inner", rows_sample=sample(pairs))
    )


def compare_with_latest_documents(
    profiles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Join each profile to the latest document with the same username, and add comparison features."""
    profiles = with_name_key(profiles).select(
        F.col("id").alias(PROFILE_ID), NAME_KEY, _build_person_struct("profile")
    )
    latest_docs = newest_documents(
        documents.select(*PERSON_FIELDS, *DOCUMENT_RECENCY_COLUMNS)
    )
    return with_comparison_features(
        lookup(
            profiles,
            latest_docs.select(NAME_KEY, "doc_id", _build_person_struct("document")),
            NAME_KEY,
            "inner",
        )
    )


def with_comparison_features(
    pairs: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Replace the ``profile`` and ``document`` structs with the ``evidence`` feature array.

    The array holds two indicators per comparison: agrees and differs. Also adds ``same_username``, the
    rule-based baseline that the model is evaluated against.
    """
    for input_col, output_col in {"profile": "p", "document": "d"}.items():
        pairs = _with_normalized_person(pairs, input_col, output_col, placeholders)
    feature_cols = {
        "evidence": F.array(*map(F.expr, _INDICATOR_EXPRESSIONS.values())),
        "same_username": F.coalesce(
            name_key("profile.username") == name_key("document.username"), F.lit(False)
        ),
    }
    return pairs.withColumns(feature_cols).drop("profile", "document", "p", "d")


def train(pair_features: DataFrame) -> MatchModel:
    """Fit the model on the pairs that have a ``same_person`` label.

    Pairs with identical features and label are aggregated into one weighted example, so the input is scanned once.
    """
    examples = materialise(
        pair_features.filter("same_person is not null")
        .groupBy("evidence", F.expr("double(same_person) as label"))
        .count()
    )
    if examples.isEmpty():
        return MatchModel(dict.fromkeys([INTERCEPT, *_INDICATOR_EXPRESSIONS], 0.0))
    estimator = LogisticRegression(weightCol="count", regParam=0.002, tol=1e-4)
    lr_model = estimator.fit(
        examples.withColumn("features", array_to_vector("evidence"))
    )
    return MatchModel(
        {
            INTERCEPT: lr_model.intercept,
            **dict(
                zip(_INDICATOR_EXPRESSIONS, lr_model.coefficients.toArray().tolist())
            ),
        }
    )


def predict(model: MatchModel, pair_features: DataFrame) -> DataFrame:
    """Add each pair's match ``score`` and ``predicted`` label."""
    return pair_features.withColumn("score", model.score()).withColumn(
        "predicted", F.col("score") >= 0.5
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for the labeled predictions: count, ROC AUC, model accuracy and baseline accuracy."""
    labeled = predictions.filter("same_person is not null").withColumn(
        "label", F.expr("double(same_person)")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labeled)
    return labeled.select(
        F.count("*").alias("decided_reviews"),
        F.lit(auc).alias("area_under_roc"),
        F.expr("avg(int(predicted = same_person)) as model_accuracy"),
        F.expr("avg(int(same_username = same_person)) as user_name_accuracy"),
    )


def _build_person_struct(name: str) -> Column:
    return F.struct(*PERSON_FIELDS).alias(name)


def _with_normalized_person(
    df: DataFrame, input_col: str, output_col: str, placeholders: Sequence[str]
) -> DataFrame:
    temp_cols = {
        "_handle": cleaned_name(f"{input_col}.username"),
        "_name": normalize_full_name(f"{input_col}.full_name"),
    }
    normalized = F.struct(
        F.when(~F.col("_handle").isin("", *placeholders), F.col("_handle")).alias(
            "handle"
        ),
        F.col("_name").alias("name"),
        given_name("_name").alias("given"),
        family_name("_name").alias("family"),
        normalize_text(f"{input_col}.company").alias("company"),
        normalize_text(f"{input_col}.job_title").alias("title"),
    )
    return df.withColumns(temp_cols).withColumn(output_col, normalized).drop(*temp_cols)
