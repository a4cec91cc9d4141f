"""Tests that evaluate the models on held-out data."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from contactweave.jobs import training
from contactweave.learning import linkage, place_parts
from contactweave.operators.locations import location_entries
from contactweave.plans import models, load_table
from contactweave.plans.shared_sql import ENTRIES, IS_PLAIN_TEXT, wording
from contactweave.schema import DOCUMENTS, PROFILES, REVIEWS
from contactweave.sources.catalog import Catalog
from tests import awkward
from tests.helpers import (
    assert_rows,
    to_multiset,
    get_executed_plan,
    get_query_functions,
    run_sql,
    write_tables,
)

HELD_OUT_FROM = datetime.fromisoformat(models.HELD_OUT_FROM)


@pytest.mark.parametrize("query", get_query_functions(models))
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, as_if_large, query
):
    rows = query(spark, awkward_dir).collect()
    assert len({row[0] for row in rows}) == len(rows)
    assert query(spark, empty_dir).isEmpty()


def test_match_scores_outperform_username_baseline(spark, data_dirs, capsys):
    data_dir = data_dirs["sample"]
    predictions = models.learn_match_scores(spark, data_dir).collect()
    baseline = run_sql(
        data_dir,
        f"""SELECT review_id, coalesce(lower(p.username) = lower(d.username), false) = same_person AS correct
            FROM match_reviews JOIN social_profile p ON p.id = social_profile_id JOIN contact_documents d USING (doc_id)
            WHERE reviewed_at >= '{HELD_OUT_FROM}'""",
    )
    assert sorted(row.review_id for row in predictions) == sorted(
        baseline["review_id"].to_pylist()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    assert sum(row.predicted == row.same_person for row in predictions) > baseline[
        "correct"
    ].to_pylist().count(True)
    positives, negatives = (
        [row.score for row in predictions if row.same_person is label]
        for label in (True, False)
    )
    roc_auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    assert roc_auc > 0.9
    assert f"{roc_auc:.6f}"[:6] in capsys.readouterr().out


@pytest.mark.parametrize(
    "earlier_verdicts", [(True, False), (True,), (False,), (None,)]
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, earlier_verdicts):
    def compute_scores(held_out_label):
        tables = awkward.generate_tables()
        for review in tables[REVIEWS]:
            training_label = earlier_verdicts[
                review["review_id"] % len(earlier_verdicts)
            ]
            review["same_person"] = (
                held_out_label
                if review["reviewed_at"] >= HELD_OUT_FROM
                else training_label
            )
        scored_df = models.learn_match_scores(
            spark, write_tables(tmp_path / str(held_out_label), tables)
        )
        return dict(scored_df.select("review_id", "score").collect())

    scores = compute_scores(True)
    assert scores and all(0 <= score <= 1 for score in scores.values())
    assert scores == pytest.approx(compute_scores(False))


def test_saved_model_detects_reassigned_usernames(spark, data_dirs, tmp_path):
    training.train_match_model(Catalog(spark, data_dirs["sample"], f"{tmp_path}/work"))
    ann = {"full_name": "Ann Lee", "company": "Acme", "job_title": "Analyst"}
    bo = {"full_name": "Bo Marsh", "company": "Brant", "job_title": "Director"}
    documents = [
        ("kept", bo),
        ("KEPT", {**ann, "full_name": "Lee, Ann"}),
        ("lost", ann),
        ("Lost", bo),
        (None, bo),
    ]
    tables = {
        PROFILES: [
            {"id": n, "username": name, **ann}
            for n, name in enumerate(["kept", "lost", "unseen", None])
        ],
        DOCUMENTS: [
            {
                "doc_id": f"d{n}",
                "username": name,
                "updated_at": datetime(2025, 1, 1 + n),
                **person,
            }
            for n, (name, person) in enumerate(documents)
        ],
    }
    flagged_df = training.find_doubtful_matches(
        Catalog(spark, write_tables(tmp_path, tables), f"{tmp_path}/work")
    )
    assert_rows(flagged_df.drop("score"), [(1, "lost", "d3")])


def test_predicts_countries_for_held_out_texts(spark, data_dirs):
    data_dir = data_dirs["sample"]
    predictions = {
        row.location_text: row
        for row in models.predict_text_country(spark, data_dir).collect()
    }
    examples_sql = f"SELECT {wording('original_location')} AS text, {wording('country')} AS label FROM {ENTRIES}"
    is_held_out = f"updated_at >= '{HELD_OUT_FROM}' AND text <> '' AND label <> ''"
    held_out = to_multiset(run_sql(data_dir, f"{examples_sql} WHERE {is_held_out}"))
    plain_texts = to_multiset(
        run_sql(
            data_dir,
            f"SELECT {wording('location')} FROM contact_documents WHERE {IS_PLAIN_TEXT}",
        )
    )

    assert predictions.keys() == {key[0] for key in [*held_out, *plain_texts]}
    assert all(
        row.document_count == plain_texts[(text,)] and 0 <= row.confidence <= 1
        for text, row in predictions.items()
    )
    correct_count = sum(
        count
        for (text, label), count in held_out.items()
        if predictions[text].predicted_country == label
    )
    assert correct_count > 0.95 * held_out.total()


def test_held_out_countries_are_excluded_from_training(spark, tmp_path):
    documents = [
        {
            "doc_id": "a",
            "location": '[{"default":"Alden","country":"Arland"}]',
            "updated_at": None,
        },
        {
            "doc_id": "b",
            "location": '[{"default":"Dorn","country":"Celia"}]',
            "updated_at": HELD_OUT_FROM,
        },
    ]
    (row,) = models.predict_text_country(
        spark, write_tables(tmp_path / "both", {DOCUMENTS: documents})
    ).collect()
    assert row[:3] == ("dorn", 0, "arland")
    (row,) = models.predict_text_country(
        spark, write_tables(tmp_path / "late", {DOCUMENTS: documents[1:]})
    ).collect()
    assert tuple(row) == ("dorn", 0, None, None)


def test_agreement_pattern_counts_match_brute_force(spark, as_if_large):
    rng = random.Random(6)
    sides = [
        [
            (
                rng.choice(["ann", "bo"]),
                *[rng.choice([None, "xx", "xx", "yy"]) for _ in range(3)],
            )
            for _ in range(n)
        ]
        for n in (70, 90)
    ]
    expected = Counter(
        (
            sum(1 << i for i in range(4) if a[i] and a[i] == b[i]),
            sum(1 << i for i in range(4) if a[i] and b[i]),
        )
        for a in sides[0]
        for b in sides[1]
    )
    documents_df, profiles_df = (
        spark.createDataFrame(
            [
                (n, f"{first_name} {last_name or ''}", company, title)
                for n, (first_name, last_name, company, title) in enumerate(side)
            ],
            f"{key} long, full_name string, company string, job_title string",
        )
        for key, side in zip(["doc_id", "id"], sides)
    )
    assert (
        linkage.count_agreement_patterns(
            linkage.count_agreements(documents_df, profiles_df)
        )
        == expected
    )


def test_linkage_does_not_broadcast_even_small_tables(spark, awkward_dir, monkeypatch):
    plans = []
    original_materialise = linkage.materialise
    monkeypatch.setattr(
        linkage,
        "materialise",
        lambda df: plans.append(get_executed_plan(df)) or original_materialise(df),
    )
    links_df = models.link_without_labels(spark, awkward_dir)
    assert plans and "Broadcast" not in " ".join([*plans, get_executed_plan(links_df)])


def test_unsupervised_links_agree_with_manual_labels(spark, data_dirs):
    data_dir = data_dirs["larger"]
    links = {
        (row.profile_id, row.doc_id)
        for row in models.link_without_labels(spark, data_dir).collect()
    }
    labels = run_sql(
        data_dir,
        """SELECT social_profile_id, doc_id, same_person FROM match_reviews JOIN contact_documents USING (doc_id)
           WHERE coalesce(username, '') IN ('', 'private-member')
             AND same_person IS NOT NULL AND full_name IS NOT NULL""",
    )
    confusion_matrix = Counter(
        (row[:2] in links, row[2]) for row in to_multiset(labels)
    )
    assert confusion_matrix[True, True] > 0.9 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[True, True] > 0.7 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )


@pytest.mark.parametrize(
    "layout, named, least_accuracy",
    [
        ("%1$s, %2$s, %3$s", ("city", "state", "country"), 0.97),
        ("📍 %1$s, %3$s", ("city", "country"), 0.97),
        ("%1$s, %2$s", ("city", "state"), 0.95),
        ("Greater %1$s Area", ("city",), 0.95),
        ("%1$s %2$s %3$s", ("city", "state", "country"), 0.9),
    ],
)
def test_splits_location_texts_with_unseen_cities(
    spark, data_dirs, layout, named, least_accuracy
):
    entries_df = location_entries(
        load_table(spark, data_dirs["sample"], DOCUMENTS).select("location")
    ).distinct()
    is_held_out = F.pmod(F.xxhash64(F.lower("city")), 5) == 0
    held_out_df = entries_df.filter(is_held_out).filter(
        "original_location = concat(city, ', ', state, ', ', country)"
    )
    expected_df = held_out_df.select(
        F.format_string(layout, *place_parts.PARTS).alias("text"),
        *[
            F.when(F.lit(part in named), F.col(part)).alias(part)
            for part in place_parts.PARTS
        ],
    ).distinct()
    result_df = place_parts.split(
        place_parts.train(entries_df.filter(~is_held_out)),
        expected_df.select("text"),
        "text",
    )
    expected_rows = to_multiset(expected_df)
    assert expected_rows.total() > 100
    assert (
        to_multiset(result_df.select(expected_df.columns)) & expected_rows
    ).total() >= least_accuracy * expected_rows.total()


def test_mislabelled_field_does_not_mark_place_name_as_filler(spark):
    cities = ["Alden", "Brook", "Corve", "Dorn"]
    entries_df = spark.createDataFrame(
        [
            *[(city, "North", "Arland", f"{city}, North, Arland") for city in cities],
            *[(city, "North", "Arland", f"Greater {city} Area") for city in cities],
            *[(city, "17", "Arland", f"{city}, North, Arland") for city in cities],
        ],
        [*place_parts.PARTS, "original_location"],
    )
    texts_df = spark.createDataFrame(
        [("Alden, North",), ("Eskby, North",), ("-",)], ["text"]
    )
    assert_rows(
        place_parts.split(place_parts.train(entries_df), texts_df, "text").drop("text"),
        [
            ("Alden", "North", None, 1),
            ("Eskby", "North", None, 0.5),
            (None, None, None, 0),
        ],
    )


def test_split_handles_non_location_misspelt_and_very_long_texts(spark, data_dirs):
    entries_df = location_entries(
        load_table(spark, data_dirs["sample"], DOCUMENTS).select("location")
    ).distinct()
    city, country = (
        entries_df.filter(
            "original_location = concat(city, ', ', state, ', ', country)"
        )
        .select(F.min(F.struct("city", "country")))
        .first()[0]
    )
    misspelt_city = f"{city[:-2]}{city[-1]}{city[-2]}"
    long_text = f"{city} " * 50_000 + f", {country}"
    texts_df = spark.createDataFrame(
        [("On the road 🌍",), (misspelt_city,), (long_text,)], ["text"]
    )
    predictions = {
        row.text: row
        for row in place_parts.split(
            place_parts.train(entries_df), texts_df, "text"
        ).collect()
    }
    assert predictions["On the road 🌍"][1:4] == (None, None, None)
    assert (
        predictions[misspelt_city].city == misspelt_city
        and predictions[long_text].country == country
    )
