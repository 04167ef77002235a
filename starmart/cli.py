"""The command line: one command per job. The exit code is 1 if a load aborts or is refused."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import STREAMS, discover_queries
from starmart.functions.dates import CALENDAR_YEARS, Years, utc_now
from starmart.functions.text import SENTIMENTS
from starmart.operators.constraints import DuplicateKeyError
from starmart.plans import etl
from starmart.plans.dimensions import fill_calendar, seed_channels
from starmart.plans.export import export_orders, export_star
from starmart.plans.extraction import profile_source
from starmart.plans.key_repair import repair_unique_keys
from starmart.plans.opinion_fact import append_opinions, cluster_opinions
from starmart.plans.opinion_sample import OpinionSample
from starmart.plans.options import LoadAborted, LoadOptions
from starmart.plans.preflight import run_preflight_checks
from starmart.plans.refresh_preview import preview_refresh
from starmart.plans.replay import replay_quarantine
from starmart.plans.sales_fact import cluster_sales, merge_sources
from starmart.plans.star import load_direct
from starmart.plans.summary import SALES_SUMMARY, refresh_summary, star_change
from starmart.reports.ad_hoc import run_sql
from starmart.reports.dashboard import publish_dashboard
from starmart.reports.load_reports import (
    DIMENSION_REPORTS,
    FACT_REPORTS,
    publish_reports,
)
from starmart.reports.lookup import find_opinions, find_sales
from starmart.session import build_session
from starmart.sources.base import Source
from starmart.sources.csv_files import CsvSource
from starmart.sources.database import DatabaseSource, open_database
from starmart.sources.landed import get_landed_sources
from starmart.sources.rest import DEFAULT_TIMEOUT_SECONDS, RestSource
from starmart.storage.folder import has_table, table_path
from starmart.storage.scratch import clear_scratch
from starmart.storage.warehouse import Warehouse
from starmart.streaming.sink import AVAILABLE_NOW, read_file_stream
from starmart.tables import (
    DIM_CHANNEL,
    OPINION_FACT,
    OPINION_FEED,
    OPINION_STAR,
    SALES_FACT,
    SALES_STAR,
)

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 1_000
_DATABASE_HELP = "JDBC URL, SQLite file (*.db, *.sqlite) or folder of Parquet tables"


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    handlers = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        return run(spark, args)
    finally:
        clear_scratch()
        spark.stop()


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command on an existing session and return its exit code."""
    try:
        args.command(spark, args)
    except (LoadAborted, DuplicateKeyError) as abort:
        log.error("Load aborted: %s", abort)
        if isinstance(abort, etl.RunFailed):
            _show(abort.report.to_frame(spark))
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starmart",
        description="Load and query the sales warehouse. @FILE reads arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument("--master", help="Spark master, unless spark-submit names one")
        sub.add_argument("--log-file", help="also append the log to this file")
        for add_options in option_groups:
            add_options(sub)
        return sub

    loading = (_warehouse_option, _source_options, _load_options)
    add(_preflight, _warehouse_option, _csv_options)
    add(_preview_refresh, *loading)
    add(_etl, *loading, _restart_option)
    add(_load_direct, _warehouse_option, _csv_options, _load_options)
    add(_reload_facts, *loading, _restart_option, _sample_options)
    add(_merge_orders, *loading)
    add(_replay, _warehouse_option, _years_option)
    add(_seed_channels, _warehouse_option)
    add(_repair_keys, _warehouse_option)
    opinions = add(_append_opinions, _warehouse_option, _load_options)
    opinions.add_argument("feed", help="Parquet file or folder of received opinions")
    add(_clear_facts, _warehouse_option)
    add(_adopt, _warehouse_option).add_argument(
        "data_dir", help="folder of <table>.parquet"
    )
    add(_profile, _source_options)
    add(_export, _csv_options).add_argument("target", help=_DATABASE_HELP)
    add(_export_star, _warehouse_option).add_argument("target", help=_DATABASE_HELP)
    add(_dashboard, _warehouse_option)
    add(_summary, _warehouse_option, _output_option)
    add(_cluster_sales, _warehouse_option)
    add(_cluster_opinions, _warehouse_option)
    _add_lookup_options(add(_lookup, _warehouse_option, _output_option), "orders")
    lookup = add(_lookup_opinions, _warehouse_option, _output_option)
    _add_lookup_options(lookup, "channels")
    lookup.add_argument("--ratings", nargs="+", type=int, choices=range(1, 6))
    lookup.add_argument("--sentiments", nargs="+", choices=SENTIMENTS)
    reports = add(_reports, *loading, _restart_option, _sample_options)
    reports.add_argument("group", choices=["dimensions", "facts"])
    reports.add_argument(
        "--load-first", action="store_true", help="run that load beforehand"
    )
    sql = add(_sql, _warehouse_option)
    sql.add_argument("query")
    sql.add_argument("--limit", type=int, default=14, help="rows to show (default: 14)")
    add(_tables, _warehouse_option)
    add(_compact, _warehouse_option).add_argument("table")
    stream = add(_stream, _warehouse_option, _years_option)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder with a subfolder of arriving Parquet per table"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int, default=1_000)
    add(_queries)
    query = add(_query, _output_option)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("data_dir", help="folder of <table>.parquet")
    return parser


def _preflight(spark: SparkSession, args: Namespace) -> None:
    """Check the exports' headers and the star's unique keys, without writing anything."""
    findings = run_preflight_checks(
        Warehouse(spark, args.warehouse), _build_csv_source(args)
    )
    _show(findings)
    if refused := [
        row.subject for row in findings.filter("outcome = 'refused'").collect()
    ]:
        raise LoadAborted(f"Refused: {', '.join(refused)}")


def _preview_refresh(spark: SparkSession, args: Namespace) -> None:
    """Show what the main load would do to each month's revenue, without publishing it."""
    star = Warehouse(spark, args.warehouse).snapshot()
    _show(
        preview_refresh(star, _build_sources(args), _build_load_options(args)).orderBy(
            "periodo"
        )
    )


def _etl(spark: SparkSession, args: Namespace) -> None:
    """Extract all sources, stage them and load the sales star."""
    warehouse = Warehouse(spark, args.warehouse)
    _show(
        etl.run_etl(
            warehouse,
            _build_sources(args),
            _build_load_options(args),
            args.skip_extract,
        ).to_frame(spark)
    )


def _load_direct(spark: SparkSession, args: Namespace) -> None:
    """Load the sales star straight from the CSV exports, keeping repeated lines."""
    warehouse = Warehouse(spark, args.warehouse)
    n_set_aside = load_direct(
        warehouse, _build_csv_source(args), _build_load_options(args)
    )
    _print_counts(
        {**warehouse.snapshot().row_counts(*SALES_STAR), "quarantined": n_set_aside}
    )


def _reload_facts(spark: SparkSession, args: Namespace) -> None:
    """Replace both facts: sales by the main load, opinions by a sample."""
    warehouse = Warehouse(spark, args.warehouse)
    sample = OpinionSample(args.opinions, args.seed)
    report = etl.reload_facts(
        warehouse,
        _build_sources(args),
        _build_load_options(args),
        sample,
        args.skip_extract,
    )
    _print_counts(
        {f"removed from {name}": n_rows for name, n_rows in report.removed.items()}
    )
    _show(report.to_frame(spark))


def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge the sources' orders into the sales fact, keeping all other orders."""
    warehouse = Warehouse(spark, args.warehouse)
    merge_sources(warehouse, _build_sources(args), _build_load_options(args))
    _print_counts(warehouse.snapshot().row_counts(SALES_FACT))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Release the quarantined sales lines whose products, customers and days are known by now."""
    report = replay_quarantine(
        Warehouse(spark, args.warehouse), LoadOptions(years=_resolve_years(args))
    )
    _print_counts(report._asdict())


def _seed_channels(spark: SparkSession, args: Namespace) -> None:
    """Add the standard opinion channels that the warehouse lacks."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.transaction() as transaction:
        seed_channels(transaction, utc_now())
    _show(warehouse.read(DIM_CHANNEL).orderBy("id"))


def _repair_keys(spark: SparkSession, args: Namespace) -> None:
    """Keep one dimension row per id, channel name and day, and quarantine the others."""
    n_set_aside = repair_unique_keys(Warehouse(spark, args.warehouse), utc_now())
    _print_counts(
        {f"set aside from {name}": n_rows for name, n_rows in n_set_aside.items()}
    )


def _append_opinions(spark: SparkSession, args: Namespace) -> None:
    """Validate received opinions and append them to the opinion fact."""
    feed = spark.read.schema(OPINION_FEED.ddl).parquet(args.feed)
    n_appended = append_opinions(
        Warehouse(spark, args.warehouse), feed, _build_load_options(args)
    )
    _print_counts({"appended": n_appended})


def _clear_facts(spark: SparkSession, args: Namespace) -> None:
    """Empty both facts."""
    with star_change(Warehouse(spark, args.warehouse)) as transaction:
        removed = etl.clear_facts(transaction)
    _print_counts({f"removed from {name}": n_rows for name, n_rows in removed.items()})


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Take a data folder's star tables, where the warehouse has none yet, without copying them."""
    with star_change(Warehouse(spark, args.warehouse)) as transaction:
        offered = [
            t for t in (*OPINION_STAR, SALES_FACT) if has_table(spark, args.data_dir, t)
        ]
        adopted = [table for table in offered if not transaction.has(table)]
        for table in adopted:
            transaction.attach(table, table_path(args.data_dir, table))
        _print_counts(transaction.row_counts(*adopted))


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Count each source's records, readable records and keys, without loading anything."""
    for source in _build_sources(args):
        print(source.tag)
        _show(profile_source(spark, source))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV orders and lines into a relational database."""
    export_orders(spark, _build_csv_source(args), open_database(args.target))


def _export_star(spark: SparkSession, args: Namespace) -> None:
    """Copy dimensions and facts into a relational database, and show control totals of the copy."""
    _show(export_star(Warehouse(spark, args.warehouse), open_database(args.target)))


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Store and show the data of the sales dashboard."""
    _show(
        publish_dashboard(Warehouse(spark, args.warehouse)).orderBy("panel", "posicion")
    )


def _summary(spark: SparkSession, args: Namespace) -> None:
    """Show sales by month, category and country. Later loads keep this summary current."""
    _write_or_show(
        refresh_summary(Warehouse(spark, args.warehouse)).orderBy(*SALES_SUMMARY.key),
        args,
    )


def _cluster_sales(spark: SparkSession, args: Namespace) -> None:
    """Rewrite an adopted sales fact so that lookups skip most of it, as they do after a load."""
    _print_counts({SALES_FACT.name: cluster_sales(Warehouse(spark, args.warehouse))})


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Find the sales of given days, products, customers or orders; all conditions must hold."""
    star = Warehouse(spark, args.warehouse).snapshot()
    _write_or_show(
        find_sales(star, args.days, args.products, args.customers, args.orders), args
    )


def _cluster_opinions(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the opinion fact so that lookups also skip what was adopted or came in small lots."""
    _print_counts(
        {OPINION_FACT.name: cluster_opinions(Warehouse(spark, args.warehouse))}
    )


def _lookup_opinions(spark: SparkSession, args: Namespace) -> None:
    """Find opinions by day, product, customer, channel, rating or sentiment; all must hold."""
    star = Warehouse(spark, args.warehouse).snapshot()
    ids = args.products, args.customers, args.channels
    _write_or_show(
        find_opinions(star, args.days, *ids, args.ratings, args.sentiments), args
    )


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Store and show the reports that document a dimension load or a fact load."""
    load, reports = {
        "dimensions": (_etl, DIMENSION_REPORTS),
        "facts": (_reload_facts, FACT_REPORTS),
    }[args.group]
    if args.load_first:
        load(spark, args)
    _show(publish_reports(Warehouse(spark, args.warehouse), args.group, reports))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a query over the warehouse's tables."""
    answer = run_sql(
        Warehouse(spark, args.warehouse).snapshot(), args.query, args.limit
    )
    answer.show(args.limit, truncate=False)


def _tables(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse's tables with the paths that they are made of at present."""
    star = Warehouse(spark, args.warehouse).snapshot()
    for table in star.tables:
        print(f"{table.name} ({table.ddl})", *star.paths(table), sep="\n  ")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table that many appends have left in small folders."""
    with star_change(Warehouse(spark, args.warehouse)) as transaction:
        tables = {table.name: table for table in transaction.tables}
        if args.table not in tables:
            raise SystemExit(f"The warehouse has no table {args.table}")
        _print_counts({args.table: transaction.compact(tables[args.table])})


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Apply the files that have arrived since a stream's last run."""
    job, tables = STREAMS[args.name]
    inputs = [
        read_file_stream(
            spark, f"{args.inbox}/{table.name}", table, args.files_per_batch
        )
        for table in tables
    ]
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    warehouse = Warehouse(spark, args.warehouse)
    if args.years:
        with star_change(warehouse) as transaction:
            fill_calendar(transaction, _resolve_years(args))
    job(warehouse, *inputs, trigger=trigger).awaitTermination()


def _queries(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made queries on a data folder."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder, which stays unchanged."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _add_lookup_options(parser: ArgumentParser, own_ids: str) -> None:
    parser.add_argument(
        "--days", nargs=2, type=int, metavar=("FIRST", "LAST"), help="as YYYYMMDD"
    )
    for kind in ("products", "customers", own_ids):
        parser.add_argument(f"--{kind}", nargs="+", type=int, metavar="ID")


def _warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of staging and star")


def _csv_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--csv", required=required, help="folder of the CSV exports")
    _add_key_value_option(
        parser, "--csv-file", "NAME", "an entity's file, if not the usual one"
    )


def _source_options(parser: ArgumentParser) -> None:
    _csv_options(parser, required=False)
    parser.add_argument("--database", help=_DATABASE_HELP)
    parser.add_argument("--api", help="base URL of the REST API")
    _add_key_value_option(
        parser, "--api-path", "PATH", "an entity's endpoint; repeat it for pages"
    )
    parser.add_argument("--api-timeout", type=float, default=DEFAULT_TIMEOUT_SECONDS)
    parser.add_argument(
        "--landed", help="data folder that supplies the sources not named above"
    )


def _add_key_value_option(
    parser: ArgumentParser, flag: str, value: str, explanation: str
) -> None:
    parser.add_argument(
        flag,
        nargs=2,
        action="append",
        default=[],
        metavar=("ENTITY", value),
        help=explanation,
    )


def _load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine",
        action="store_true",
        help="leave bad rows out instead of aborting",
    )
    _years_option(parser)


def _years_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="years to add to the calendar",
    )


def _restart_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--skip-extract",
        action="store_true",
        help="load from stored staging; read no source",
    )


def _sample_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--opinions", type=int, default=OpinionSample.size, help="sample size"
    )
    parser.add_argument("--seed", type=int, default=OpinionSample.seed)


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(strict=not args.quarantine, years=_resolve_years(args))


def _resolve_years(args: Namespace) -> Years:
    return Years(*args.years) if args.years else CALENDAR_YEARS


def _build_csv_source(args: Namespace) -> CsvSource:
    return CsvSource(args.csv, dict(args.csv_file))


def _build_sources(args: Namespace) -> list[Source]:
    """The named sources, weakest first."""
    sources = (
        {source.tag: source for source in get_landed_sources(args.landed)}
        if args.landed
        else {}
    )
    if args.csv:
        sources["csv"] = _build_csv_source(args)
    if args.database:
        sources["db"] = DatabaseSource(open_database(args.database))
    if args.api:
        paths: dict[str, list[str]] = {}
        for entity, path in args.api_path:
            paths.setdefault(entity, []).append(path)
        sources["api"] = RestSource(args.api, paths, args.api_timeout)
    if not sources and not getattr(args, "skip_extract", False):
        raise SystemExit("Name a source with --csv, --database, --api or --landed")
    return [sources[tag] for tag in ("csv", "db", "api") if tag in sources]


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _print_counts(counts: Mapping[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name}: {count}")
