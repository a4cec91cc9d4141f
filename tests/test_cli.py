import re
from pathlib import Path

import pytest

from contactweave.cli import JOBS, REPORTS, build_parser, main
from contactweave.plans.matches_sql import MATCH_FUNNEL
from contactweave.plans.updates_sql import STAGED_LOCATION_UPDATE
from contactweave.settings import open_catalog, read_settings
from contactweave.sources.catalog import Catalog
from contactweave.sources.database import session_database
from tests.helpers import assert_matches_sql


def test_every_command_has_help(capsys):
    parser = build_parser()
    for command in (*JOBS, *REPORTS):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command.__name__.replace("_", "-"), "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_report_is_printed_and_saved(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "funnel",
            "--data-dir",
            awkward_dir,
            "--work-dir",
            str(tmp_path),
            "--save-as",
            "funnel",
        ]
    )
    assert "documented" in capsys.readouterr().out
    assert_matches_sql(
        Catalog(spark, work_dir=str(tmp_path)).read("funnel"), awkward_dir, MATCH_FUNNEL
    )


def test_jobs_connect_to_database_configured_in_settings(
    spark, awkward_dir, tmp_path, monkeypatch
):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(f"""
        data_dir = "{awkward_dir}"

        [database]
        url = "${{CONTACTS_URL}}"
        schema = "command_line"
        max_connections = 2
        tables.live_target = {{ name = "profiles", split_by = "id" }}
        """)
    with pytest.raises(ValueError, match="CONTACTS_URL"):
        read_settings(settings_path)
    monkeypatch.setenv("CONTACTS_URL", session_database(spark).url)

    main(
        [
            "copy-table",
            "--settings",
            str(settings_path),
            "--source",
            "profile_target",
            "--output",
            "live_target",
        ]
    )
    main(
        [
            "sync-locations",
            "--settings",
            str(settings_path),
            "--target",
            "live_target",
            "--blank-missing",
        ]
    )
    updated_df = open_catalog(spark, **read_settings(settings_path)).read("live_target")
    assert_matches_sql(updated_df, awkward_dir, STAGED_LOCATION_UPDATE)


def test_readme_lists_every_command_and_has_valid_example_settings(
    spark, tmp_path, monkeypatch
):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert all(
        f"`{command.__name__.replace('_', '-')}`" in readme
        for command in (*JOBS, *REPORTS)
    )

    (example,) = re.findall(r"```toml\n(.*?)```", readme, re.DOTALL)
    (tmp_path / "settings.toml").write_text(example)
    # Use dummy values for connection addresses and credentials.
    for env_var in re.findall(r"\$\{(\w+)\}", example):
        monkeypatch.setenv(env_var, "made-up")
    catalog = open_catalog(spark, **read_settings(tmp_path / "settings.toml"))
    assert catalog.source("profile_target").address == "made-up/public.crm_profiles"
    assert catalog.source("contact_documents").address == "mongodb:contacts/pages"


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["funnel"], "where the tables are"),
        (["funnel", "--data-dir", "misspelt"], "no table at .*misspelt"),
        (
            ["funnel", "--data-dir", "tables", "--save-as", "funnel"],
            "needs a work folder",
        ),
        (
            ["funnel", "--work-dir", "work", "--save-as", "social_profile"],
            "would overwrite",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments)
