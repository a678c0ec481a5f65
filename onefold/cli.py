"""Command-line interface. Scheduling is left to the caller."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from onefold.domains import find_domain
from onefold.operators.masking import Reader
from onefold.operators.resolution import Changes
from onefold.plans.daily import RunOptions, run_domain
from onefold.plans.publication import publish_domain, publish_reader_views
from onefold.plans.resolution import onboard_source
from onefold.plans.retirement import LEGAL_HOLD, retire_source
from onefold.plans.sharing import expose_tables
from onefold.plans.stewardship import SET_ASIDE, apply_decisions
from onefold.queries import (
    activity,
    audit,
    extracts,
    linkage,
    masking,
    matching,
    metadata,
    publication,
    quality,
    runs,
    staging,
)
from onefold.reports.state import link_summary
from onefold.session import build_session
from onefold.sources.catalog import Catalog, LandingCatalog
from onefold.sources.config import load_domain
from onefold.sources.csv_extracts import load_extract_files
from onefold.sources.parquet_extracts import load_parquet_files
from onefold.sources.state import LINKS, load_state
from onefold.sources.store import TableStore
from onefold.sources.widths import widen_domain_if_needed, widen_domain
from onefold.specs import ConfigError, Domain
from onefold.streaming.deliveries import DEFAULT_INTERVAL, StreamJob
from onefold.streaming.domain import stream_domain
from onefold.streaming.linked import stream_linked_metadata

QUERY_MODULES = (
    runs,
    extracts,
    staging,
    matching,
    metadata,
    masking,
    publication,
    activity,
    audit,
    quality,
    linkage,
)


def get_queries_by_name(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by function name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("onefold").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except ConfigError as error:
        parser.exit(2, f"onefold: {error}\n")


def _domain(catalog: Catalog, args: argparse.Namespace) -> Domain:
    use_config = args.from_config or args.config
    domain = (
        load_domain(catalog, args.domain, config=args.config)
        if use_config
        else find_domain(args.domain)
    )
    return widen_domain(domain) if args.wide_numbers else domain


def _inputs(
    spark: SparkSession, args: argparse.Namespace, state_path: str | None
) -> tuple[Catalog, Domain]:
    domain = _domain(Catalog(spark, args.input), args)
    domain = widen_domain_if_needed(
        Catalog(spark, args.input, domain.tables), domain, state_path
    )
    return Catalog(spark, args.input, domain.tables), domain


def _name_or_id(text: str) -> str | int:
    return int(text) if text.isdecimal() else text


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register and resolve a domain's records, derive metadata, and publish the result."""
    domain = _domain(Catalog(spark, args.input), args)
    options = RunOptions(
        args.run_id,
        Changes(args.changes),
        args.combine_sources,
        datetime.now(),
        args.stop_after,
    )
    published = run_domain(
        spark, domain, args.input, args.output, args.previous, options
    )
    if args.database:
        expose_tables(published, args.database)
    if LINKS in published:
        link_summary(published.read(LINKS), domain).show(truncate=False)


def _onboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resolve every record of one source against the existing masters."""
    catalog, domain = _inputs(spark, args, args.previous)
    previous_state = load_state(spark, args.previous, domain)
    run = onboard_source(
        catalog, domain, args.source, previous_state, TableStore(spark, args.output)
    )
    link_summary(run.after.links, domain).show(truncate=False)


def _retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw a source and rebuild the masters that it fed; show how many were kept, held, rebuilt and deleted."""
    catalog, domain = _inputs(spark, args, args.previous)
    for source, calculation in args.legal_hold:
        domain = domain.with_calculation(source, LEGAL_HOLD, calculation, "max")
    previous_state = load_state(spark, args.previous, domain)
    store = TableStore(spark, args.output)
    retire_source(catalog, domain, args.source, previous_state, store).groupBy(
        "action"
    ).count().show()


def _decide(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet table of data stewards' decisions and resolve; show how many were set aside, and why."""
    catalog, domain = _inputs(spark, args, args.previous)
    previous_state = load_state(spark, args.previous, domain)
    decisions = spark.read.parquet(args.decisions)
    published = apply_decisions(
        catalog, domain, previous_state, decisions, TableStore(spark, args.output)
    )
    published.read(SET_ASIDE).groupBy("reason").count().show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give the output's finished run, with its metadata view and masked tables, lasting names for plain SQL."""
    catalog, domain = _inputs(spark, args, args.output)
    store = TableStore(spark, args.output)
    readers = {role: Reader(role) for role in args.reader}
    print(*publish_domain(catalog, domain, store, args.database), sep="\n")
    if readers:
        print(
            *publish_reader_views(
                store, domain, readers, database=args.database
            ).values(),
            sep="\n",
        )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the configured metadata and counts current while versioned links and masters land."""
    job = StreamJob(
        spark, args.landing, args.output, None if args.once else args.interval
    )
    stream_linked_metadata(job, args.domain, args.input, args.config).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a domain current while Parquet files land in a subfolder of the input per table."""
    domain = _domain(LandingCatalog(spark, args.input), args)
    job = StreamJob(
        spark, args.input, args.output, None if args.once else args.interval
    )
    stream_domain(
        job, domain, load_state(spark, args.previous, domain)
    ).awaitTermination()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the new CSV or Parquet files of the input folder to a raw table."""
    load_files = load_parquet_files if args.parquet else load_extract_files
    load_files(
        TableStore(spark, args.output),
        args.input,
        find_domain(args.domain).table(args.table),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query; write its result as Parquet, or without an output show the first rows."""
    result = get_queries_by_name()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="onefold", description="Entity resolution and master data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, command: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--input", required=True, help="location of the input")
        subparser.add_argument(
            "--output", required=command is not _query, help="location to publish in"
        )
        if command is not _query:
            subparser.add_argument(
                "--domain", type=_name_or_id, default="patient", help="its name or id"
            )
        return subparser

    run = add("run", _run)
    onboard = add("onboard", _onboard)
    stream = add("stream", _stream)
    decide = add("decide", _decide)
    publish = add("publish", _publish)
    follow = add("follow", _follow)
    retire = add("retire", _retire)
    load = add("load", _load)
    for subparser in (run, onboard, stream, decide, retire):
        subparser.add_argument(
            "--previous",
            required=subparser not in (run, stream),
            help="state to start from",
        )
    for subparser in (run, onboard, stream, decide, retire, publish):
        subparser.add_argument(
            "--from-config",
            action="store_true",
            help="use the input's configuration tables",
        )
        subparser.add_argument(
            "--wide-numbers",
            action="store_true",
            help="ids and identifiers have 38 digits",
        )
    for subparser in (run, onboard, stream, decide, retire, publish, follow):
        subparser.add_argument(
            "--config", help="use the configuration tables at this location"
        )
    for subparser in (stream, follow):
        subparser.add_argument("--interval", default=DEFAULT_INTERVAL)
        subparser.add_argument(
            "--once", action="store_true", help="take what has landed, then stop"
        )
    run.add_argument(
        "--run-id",
        default=date.today().isoformat(),
        help="give it again to resume; default today",
    )
    run.add_argument(
        "--changes",
        choices=[mode.value for mode in Changes],
        default=Changes.WATERMARK.value,
    )
    run.add_argument(
        "--combine-sources", action="store_true", help="roll metadata up across sources"
    )
    run.add_argument(
        "--database", help="make the published tables readable by name in this database"
    )
    run.add_argument("--stop-after", metavar="STAGE")
    onboard.add_argument("source")
    decide.add_argument("decisions", help="location of the decisions")
    publish.add_argument("--database", help="default <domain>_domain")
    publish.add_argument(
        "--reader",
        action="append",
        default=[],
        metavar="ROLE",
        help="give it a view of the master",
    )
    follow.add_argument("landing", help="holds the folders links and master")
    retire.add_argument("source")
    retire.add_argument(
        "--legal-hold",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "SQL"),
        help="how it tells a hold",
    )
    load.add_argument("table")
    load.add_argument(
        "--parquet",
        action="store_true",
        help="the files are Parquet, whose columns may drift",
    )
    add("query", _query).add_argument(
        "name",
        choices=sorted(get_queries_by_name()),
        metavar="name",
        help="%(choices)s",
    )
    return parser
