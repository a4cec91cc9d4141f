"""Jobs that build location update records for target profiles from their matching documents."""

from pyspark.sql import DataFrame

from contactweave.jobs.profiling import print_table_summaries, show_all
from contactweave.operators.matching import (
    get_profile_by_user_name,
    update_records,
    build_user_update_records,
)
from contactweave.schema import DOCUMENTS, TARGET, TARGET_NAME
from contactweave.sources.catalog import Catalog


def enrich_profile(
    catalog: Catalog,
    user_name: str,
    target: str = TARGET,
    documents: str = DOCUMENTS,
    output: str = "profile_update_records",
) -> DataFrame:
    """Write and print the update records for the single profile with the given username."""
    catalog.require_separate([target, documents], [output])
    profiles_df = catalog.source(target).look_up()
    print_table_summaries(
        {"picked_profile": get_profile_by_user_name(profiles_df, user_name)}
    )
    output_table = catalog.output(output)
    output_table.replace(
        build_user_update_records(profiles_df, catalog.read(documents), user_name)
    )
    records_df = output_table.read()
    show_all(records_df)
    return records_df


def enrich_profiles(
    catalog: Catalog,
    target: str = TARGET,
    documents: str = DOCUMENTS,
    output: str = "update_records",
) -> DataFrame:
    """Write the update records for all target profiles, keyed by id."""
    catalog.require_separate([target, documents], [output])
    output_table = catalog.output(output)
    output_table.replace(
        update_records(catalog.read(target), catalog.read(documents)).drop(TARGET_NAME)
    )
    return output_table.read()


def stage_update_records(
    catalog: Catalog,
    run_id: str,
    target: str = TARGET,
    documents: str = DOCUMENTS,
    staging: str = "staged_runs",
) -> DataFrame:
    """Append one run's update records, keyed by username, to a staging table and return the full table."""
    catalog.require_separate([target, documents], [staging])
    staging_table = catalog.output(staging)
    if not staging_table.holds_run(run_id):
        staging_table.append(
            update_records(catalog.read(target), catalog.read(documents)).drop("id"),
            run_id,
        )
    return staging_table.read()
