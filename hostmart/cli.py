"""The command line: one sub-command per job, to be called by any scheduler."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hostmart.conventions import CORRECTED_CONVENTIONS, LEGACY_CONVENTIONS
from hostmart.errors import HostmartError
from hostmart.ingest.landing import audit_records, load_landing_folder
from hostmart.ingest.listings import filter_valid_rows
from hostmart.ingest.lookups import load_lookup_tables
from hostmart.market.panel import (
    merge_into_panel,
    build_monthly_panel,
    get_panel_table,
    with_lga_code,
)
from hostmart.models.catalog import MODELS
from hostmart.models.stored import StoredModels
from hostmart.plans.build import build_models, build_summary
from hostmart.plans.loads import (
    first_load,
    first_load_from_files,
    read_deliveries,
    refresh,
    refresh_from_files,
)
from hostmart.plans.publication import publish_gold
from hostmart.plans.report import write_report
from hostmart.plans.withdrawal import withdraw_delivery
from hostmart.quality.layers import layer_reconciliation, model_key_audit
from hostmart.quality.links import star_link_audit
from hostmart.registry import discover_queries
from hostmart.schema import LISTING_HEADER
from hostmart.session import start_session
from hostmart.sources.landing_folder import LandingFolder
from hostmart.sources.warehouse import Warehouse
from hostmart.streaming import jobs
from hostmart.streaming.inbox import Inbox

_MAX_DISPLAY_ROWS = 50
_STREAMS = {
    "load": jobs.start_listing_load,
    "history": jobs.start_listing_history,
    "activity": jobs.start_area_activity,
    "presence": jobs.start_listing_presence,
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    try:
        options.job(Warehouse(start_session(), options.warehouse), options)
    except (HostmartError, AnalysisException) as error:
        raise SystemExit(f"hostmart: {error}") from error


def _first_load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the raw tables and strictly load the earliest delivery and the lookup tables."""
    if options.files:
        files = LandingFolder(warehouse.spark, options.files)
        report = first_load_from_files(
            warehouse, files, options.sources, options.delivered_on
        )
    else:
        report = first_load(warehouse, options.sources, options.archive)
    _save_and_show_result(warehouse, "first_load", report)


def _audit_files(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the CSV files of a landing folder that would not load in full."""
    audit = audit_records(
        LandingFolder(warehouse.spark, options.folder).records(LISTING_HEADER)
    )
    _save_and_show_result(
        warehouse,
        "file_audit",
        audit.filter("status != 'ok' OR accepted_count < record_count"),
    )


def _load_files(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge a landing folder of listing CSV files into the raw listing table and archive them."""
    files = LandingFolder(warehouse.spark, options.folder)
    added = load_landing_folder(warehouse, files, options.delivered_on or date.today())
    print(f"{added.count()} rows added")


def _load_lookups(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the census and geography sources of a folder."""
    load_lookup_tables(warehouse, options.sources, archive=options.archive)


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Build the models from the raw tables."""
    _show(
        build_summary(
            build_models(
                warehouse, options.models, options.conventions, options.incremental
            )
        )
    )


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take in the delivery and any new lookup sources of a folder, then rebuild the models."""
    how = options.sources, options.conventions, options.incremental
    if options.files:
        files = LandingFolder(warehouse.spark, options.files)
        models = refresh_from_files(
            warehouse, files, options.delivered_on or date.today(), *how
        )
    else:
        models = refresh(
            warehouse,
            read_deliveries(warehouse, options.sources),
            *how,
            archive=options.archive,
        )
    _show(build_summary(models))


def _withdraw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Take a delivery back out, give its keys to their next arrivals among the sources, and rebuild the models."""
    deliveries = read_deliveries(warehouse, options.sources)
    _save_and_show_result(
        warehouse,
        "withdrawal",
        withdraw_delivery(warehouse, options.day, deliveries, options.conventions),
    )


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Name the gold tables and marts in a schema of the session's catalog."""
    publish_gold(warehouse, options.schema, options.conventions)


def _merge_panel(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the delivery of a folder into the stored monthly panel."""
    panel = build_monthly_panel(
        filter_valid_rows(read_deliveries(warehouse, options.sources))
    )
    changes = merge_into_panel(
        get_panel_table(warehouse),
        with_lga_code(panel, warehouse.raw("lga_codes").read()),
    )
    _show(changes.groupBy("action").count())


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Audit the keys and links of the stored models and follow each month's rows through the layers."""
    models = StoredModels(warehouse, options.conventions)
    for check in (model_key_audit, star_link_audit, layer_reconciliation):
        _save_and_show_result(warehouse, check.__name__, check(models))


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Answer the standing analyst questions, each into its own folder."""
    _show(write_report(warehouse, options.output, options.conventions))


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the models, which are named like gold_fact_listing."""
    StoredModels(warehouse, options.conventions).register_views()
    _save_and_show_result(warehouse, "sql", warehouse.spark.sql(options.query))


def _query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a named query straight from Parquet sources, and keep its result as the table results/<name>."""
    _save_and_show_result(
        warehouse,
        options.name,
        discover_queries()[options.name](warehouse.spark, options.sources),
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run one of the streams over an inbox of Parquet deliveries."""
    inbox = Inbox(warehouse.spark, options.inbox, options.archive_to)
    _STREAMS[options.stream](warehouse, inbox, every=options.every).awaitTermination()


def _save_and_show_result(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Store a result in full as the table results/<name>, and show its first rows."""
    table = warehouse.table("results", name)
    _show(table.replace(rows))
    print(f"all rows: {table.parquet_path}")


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hostmart", description="A Spark warehouse for rental listings."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    parser.add_argument(
        "--corrected",
        dest="conventions",
        action="store_const",
        const=CORRECTED_CONVENTIONS,
        default=LEGACY_CONVENTIONS,
        help="count hosts once, order months by calendar and report true percentages",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[Warehouse, argparse.Namespace], None], **operands: str
    ) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        for operand, meaning in operands.items():
            subparser.add_argument(operand, help=meaning)
        return subparser

    sources = "folder of sources named <source>.parquet or <source>.csv"
    folder = "folder of listing CSV files"
    first = command(_first_load, sources=sources)
    monthly = command(_refresh, sources=sources)
    for run in (first, monthly):
        run.add_argument(
            "--files",
            help=f"take the listings from this {folder}, and archive all that is loaded",
        )
    command(_audit_files, folder=folder)
    for loader in (first, monthly, command(_load_files, folder=folder)):
        loader.add_argument(
            "--delivered-on",
            type=date.fromisoformat,
            help="day of the CSV files; default: today",
        )
    for loader in (first, monthly, command(_load_lookups, sources=sources)):
        loader.add_argument(
            "--archive",
            action="store_true",
            help="move the lookup sources away once they are loaded",
        )
    build = command(_build)
    build.add_argument(
        "--models",
        nargs="+",
        choices=MODELS,
        default=MODELS,
        metavar="MODEL",
        help="only these and their inputs",
    )
    for builder in (build, monthly):
        builder.add_argument(
            "--incremental",
            action="store_true",
            help="add only new rows to the row-wise models",
        )
    command(_withdraw, sources=sources).add_argument(
        "day", type=date.fromisoformat, help="day of the delivery"
    )
    command(_publish, schema="name of the schema")
    command(_merge_panel, sources=sources)
    command(_check)
    command(_report, output="folder for the answers")
    command(_sql, query="the query text")
    query = command(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("sources", help="folder of sources named <source>.parquet")
    stream = command(_stream)
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument("inbox", help="folder in which the deliveries land")
    stream.add_argument("--archive-to", help="folder for consumed files")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    return parser
