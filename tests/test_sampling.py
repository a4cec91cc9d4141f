from contactweave.operators import sampling
from contactweave.plans import load_tables as read_tables
from contactweave.plans.matches import sample_matches_for_review
from contactweave.plans.matches_sql import SAMPLE_MATCHES_FOR_REVIEW
from contactweave.schema import DOCUMENTS, PROFILES
from tests.helpers import assert_matches_sql, write_tables


def test_sample_reaches_full_size_when_one_profile_has_most_candidates(spark, tmp_path):
    names = [f"user-{n}" for n in range(150)]
    document_usernames = [*names, *map(str.upper, names[:40]), *[names[0]] * 40_000]
    tables = {
        PROFILES: [{"id": n, "username": name} for n, name in enumerate(names)],
        DOCUMENTS: [
            {"doc_id": f"d{n}", "username": name, "location": ""}
            for n, name in enumerate(document_usernames)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        sample_matches_for_review(spark, data_dir), data_dir, SAMPLE_MATCHES_FOR_REVIEW
    )


def test_sampling_terminates_when_source_shrinks_after_counting(
    spark, awkward_dir, monkeypatch
):
    profiles_df, documents_df = read_tables(spark, awkward_dir, PROFILES, DOCUMENTS)
    stale_sizes = sampling._stratum_sizes(profiles_df, documents_df)
    monkeypatch.setattr(sampling, "_stratum_sizes", lambda *_: stale_sizes)
    assert sampling.review_sample(profiles_df, documents_df.limit(0)).isEmpty()
