"""Command-line interface. Each command runs a job or report, with options derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from contactweave import schema
from contactweave.jobs import (
    enrichment,
    matching,
    merging,
    profiling,
    sync,
    training,
    transfers,
    undo,
)
from contactweave.learning import linkage, place_parts
from contactweave.operators import (
    audits,
    chain,
    contacts,
    history,
    identities,
    locations,
    places,
    updates,
)
from contactweave.operators.export_lines import discover_fields
from contactweave.operators.matching import missing_links, shared_names, unclaimed_names
from contactweave.operators.sampling import review_sample
from contactweave.operators.similarity import near_names
from contactweave.operators.sketches import fanout_quantiles
from contactweave.operators.upkeep import stale_names
from contactweave.session import apply_recommended_settings
from contactweave.settings import open_catalog, read_settings
from contactweave.sources.catalog import Catalog
from contactweave.streaming import changes
from contactweave.streaming.contacts import stream_account_matches, stream_new_links
from contactweave.streaming.exports import stream_export

# Jobs take a catalog and table names.
JOBS = (
    profiling.profile_sources,
    profiling.profile_columns,
    profiling.validate_locations,
    profiling.estimate_distinct_keys,
    profiling.estimate_name_overlap,
    profiling.find_frequent_keys,
    matching.count_matches,
    matching.publish_matches,
    matching.match_collection,
    matching.match_profile_tables,
    enrichment.enrich_profile,
    enrichment.enrich_profiles,
    enrichment.stage_update_records,
    sync.sync_locations,
    sync.apply_staging,
    sync.backfill_locations,
    sync.sync_recent_documents,
    sync.sync_export,
    undo.sync_with_journal,
    undo.undo_sync,
    merging.merge_profiles,
    merging.merge_changes,
    merging.clean_bridge,
    merging.purge_unused,
    transfers.copy_table,
    transfers.compact_table,
    transfers.load_documents,
    transfers.flatten_export,
    transfers.export_contacts,
    transfers.publish_by_country,
    training.score_reviews,
    training.train_match_model,
    training.find_doubtful_matches,
    training.predict_countries,
    stream_export,
    changes.stream_update_records,
    changes.stream_locations,
    changes.stream_moves,
    changes.stream_health,
    stream_account_matches,
    stream_new_links,
)

# Reports take DataFrames, which are looked up in the catalog.
REPORTS = (
    locations.located_documents,
    locations.parsed_documents,
    locations.location_entries,
    locations.entries_and_texts,
    locations.current_entries,
    locations.newest_documents,
    history.location_periods,
    places.resolve_texts,
    places.resolve_misspelt_texts,
    places.complete_entries,
    place_parts.split_unseen_texts,
    chain.linked_contacts,
    chain.first_linked_contacts,
    chain.match_rows,
    chain.match_size,
    chain.funnel,
    chain.unmatched_entries,
    chain.top_names,
    contacts.current_contact_locations,
    contacts.contacts_per_place,
    contacts.coverage_per_account,
    identities.cluster_profiles,
    identities.master_records,
    identities.borrow_locations,
    linkage.link_anonymous_documents,
    missing_links,
    shared_names,
    unclaimed_names,
    near_names,
    stale_names,
    review_sample,
    updates.planned_changes,
    audits.audit_links,
    audits.compare_name_rules,
    audits.compare_profiles,
    audits.conflicting_locations,
    discover_fields,
    fanout_quantiles,
)

_DEFAULT_TABLE_NAMES = {
    "mapping": schema.MAPPING,
    "bridge": schema.BRIDGE,
    "profiles": schema.PROFILES,
    "alt_profiles": schema.ALT_PROFILES,
    "target": schema.TARGET,
    "documents": schema.DOCUMENTS,
    "export": schema.EXPORT,
    "changes": schema.CHANGES,
    "reviews": schema.REVIEWS,
    "staging": schema.STAGING,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("contactweave").setLevel(logging.INFO)
    try:
        _run_command(args, _create_catalog(args)).show(args.show, truncate=False)
    except (ValueError, FileNotFoundError) as exc:
        raise SystemExit(f"contactweave: {exc}") from exc


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job and report."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings", help="a TOML file that says where the tables are"
    )
    common_parser.add_argument(
        "--data-dir", help="a folder of <name>.parquet tables, which is only read"
    )
    common_parser.add_argument(
        "--work-dir",
        help="where written tables are kept; without it, they vanish at the end",
    )
    common_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the result under this name"
    )
    common_parser.add_argument(
        "--snapshot",
        action="store_true",
        help="copy a report's sources first, to ask each only once",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )

    parser = argparse.ArgumentParser(
        prog="contactweave", description="Link contact tables with profile documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*JOBS, *REPORTS):
        _add_command(subparsers, function, common_parser)
    return parser


def _create_catalog(args: argparse.Namespace) -> Catalog:
    settings = read_settings(args.settings) if args.settings else {}
    settings |= {
        name: getattr(args, name)
        for name in ("data_dir", "work_dir")
        if getattr(args, name)
    }
    if not settings:
        raise ValueError("Say where the tables are, with --data-dir or --settings.")
    if args.save_as and "work_dir" not in settings:
        raise ValueError(
            "--save-as needs a work folder, or the result would vanish when the command ends."
        )
    return open_catalog(
        apply_recommended_settings(
            SparkSession.builder.appName("contactweave").getOrCreate()
        ),
        **settings,
    )


def _run_command(args: argparse.Namespace, catalog: Catalog) -> DataFrame:
    parameters = inspect.signature(args.function).parameters.values()
    if args.save_as:
        table_names = [
            getattr(args, p.name) for p in parameters if p.name in _DEFAULT_TABLE_NAMES
        ]
        catalog.require_separate(table_names, [args.save_as])
    result_df = args.function(
        *[_resolve_argument(parameter, args, catalog) for parameter in parameters]
    )
    if not args.save_as:
        return result_df
    output_table = catalog.output(args.save_as)
    output_table.replace(result_df)
    return output_table.read()


def _add_command(
    subparsers, function: Callable, common_parser: argparse.ArgumentParser
) -> None:
    description = inspect.getdoc(function).replace("``", "")
    name = function.__name__.replace("_", "-")
    subparser = subparsers.add_parser(
        name,
        parents=[common_parser],
        help=description.splitlines()[0],
        description=description,
    )
    subparser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.annotation is not Catalog:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_build_option_kwargs(parameter),
            )


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if parameter.annotation is DataFrame:
        return {
            "default": _DEFAULT_TABLE_NAMES[parameter.name],
            "help": "default: %(default)s",
        }
    element_types = get_args(parameter.annotation)
    type_kwargs = (
        {"nargs": "+", "type": element_types[0]}
        if element_types
        else {"type": parameter.annotation}
    )
    if parameter.default is parameter.empty:
        return {**type_kwargs, "required": True}
    return {**type_kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _resolve_argument(
    parameter: inspect.Parameter, args: argparse.Namespace, catalog: Catalog
):
    if parameter.annotation is Catalog:
        return catalog
    value = getattr(args, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    return catalog.fetch(value) if args.snapshot else catalog.read(value)
