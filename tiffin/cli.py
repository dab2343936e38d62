"""The command line: ``python -m tiffin <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.incremental.star_schema import StarSchema
from tiffin.jobs import predictions
from tiffin.jobs.reports import REPORTS, publish_reports
from tiffin.named_queries import get_named_queries
from tiffin.plans import erasure, loading, refresh
from tiffin.plans.bronze import attach_raw_tables
from tiffin.quality.assertions import run_warehouse_tests
from tiffin.schemas import CUSTOMER_UPDATES, ORDERS, RAW_TABLES
from tiffin.session import start_session
from tiffin.settings import SERVICE_CITIES, CleaningRules
from tiffin.sources.partitioning import GRAIN_EXPRESSIONS
from tiffin.sources.warehouse import Warehouse
from tiffin.streaming.alerts import QualityAlerts
from tiffin.streaming.csv_ingest import CsvIngest
from tiffin.streaming.enrichment import EnrichOrders
from tiffin.streaming.orders import (
    FactUpsert,
    HourlyCityOrders,
    RiderDimension,
    WholeStarSchema,
)
from tiffin.streaming.retries import RetryMatches
from tiffin.streaming.shifts import RiderShifts
from tiffin.synthetic.dataset import DEFAULT_SIZES, generate_raw_tables
from tiffin.synthetic.defects import DEFECT_RATE

STREAM_JOBS = {
    job.name: job
    for job in (
        CsvIngest,
        WholeStarSchema,
        FactUpsert,
        RiderDimension,
        HourlyCityOrders,
        EnrichOrders,
        QualityAlerts,
        RiderShifts,
        RetryMatches,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    options = _build_parser().parse_args(arguments)
    return options.run(options) or 0


def _generate(options: argparse.Namespace) -> None:
    """Write invented raw tables, with deliberate defects, as CSV files."""
    sizes = {name: getattr(options, name.removeprefix("raw_")) for name in RAW_TABLES}
    tables = generate_raw_tables(
        _get_or_create_session(),
        sizes,
        options.seed,
        options.as_of or datetime.now(),
        options.defect_rate,
    )
    loading.export_tables(tables, options.out)


def _load(options: argparse.Namespace) -> None:
    """Replace the raw tables with the records of a folder of CSV files."""
    if options.salvage:
        _print_rows(
            loading.load_csv_permissive(_warehouse(options), options.csv)
            .groupBy("target_table", "reason")
            .count()
        )
    else:
        loading.load_csv(_warehouse(options), options.csv)


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the bronze views, the silver table and the gold tables."""
    warehouse = _warehouse(options)
    if options.data:
        attach_raw_tables(warehouse, options.data)
    if options.incremental:
        StarSchema(warehouse).reset(_build_cleaning_rules(options))
    else:
        refresh.RefreshRun.start(warehouse, _build_cleaning_rules(options)).build(
            options.only
        )


def _resume(options: argparse.Namespace) -> None:
    """Finish a refresh that stopped midway."""
    print(
        "Built:",
        ", ".join(refresh.resume(_warehouse(options))) or "nothing was left to build",
    )


def _test(options: argparse.Namespace) -> int:
    """Test the gold tables; the exit status is 1 if a test fails."""
    results = run_warehouse_tests(_warehouse(options))
    _print_rows(results.orderBy("passed", "table_name", "column_name", "test"))
    return 0 if results.filter("NOT passed").isEmpty() else 1


def _build(options: argparse.Namespace) -> None:
    """Load CSV files, refresh and test in one run. Failed tests are shown but don't fail it."""
    _print_rows(
        loading.build_from_folder(
            _warehouse(options), options.csv, _build_cleaning_rules(options)
        ).filter("NOT passed")
    )
    _status(options)


def _status(options: argparse.Namespace) -> None:
    """Show the row count and control total of every published view and table."""
    warehouse = _warehouse(options)
    refresh.register(warehouse)
    _print_rows(refresh.build_inventory(warehouse))


def _show(options: argparse.Namespace) -> None:
    """Show the first rows of a stored table."""
    layer, _, name = options.table.partition(".")
    _print_rows(_warehouse(options).table(layer, name).read())


def _export(options: argparse.Namespace) -> None:
    """Write the raw tables as CSV files."""
    warehouse = _warehouse(options)
    loading.export_tables(
        {name: warehouse.table("raw", name).read() for name in RAW_TABLES}, options.out
    )


def _apply(options: argparse.Namespace) -> None:
    """Apply a load of order records and customer updates, after a 'refresh --incremental'."""
    warehouse = _warehouse(options)
    records = warehouse.spark.read.schema(ORDERS).parquet(options.orders)
    updates = (
        warehouse.spark.read.schema(CUSTOMER_UPDATES).parquet(options.updates)
        if options.updates
        else None
    )
    StarSchema(warehouse).apply(
        options.load_id, _build_cleaning_rules(options), records, updates
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that appear in a folder."""
    job = STREAM_JOBS[options.job](
        _warehouse(options), lambda: _build_cleaning_rules(options)
    )
    if options.every:
        job.start(
            job.watch(options.source), processingTime=options.every
        ).awaitTermination()
    else:
        job.catch_up(job.watch(options.source))


def _report(options: argparse.Namespace) -> None:
    """Publish reports on the stored silver and gold tables, in the layer 'reports'."""
    publish_reports(_warehouse(options), _build_cleaning_rules(options), options.only)


def _train(options: argparse.Namespace) -> None:
    """Fit a model on the stored orders and keep it in the warehouse."""
    predictions.train(
        _warehouse(options), _build_cleaning_rules(options), options.model
    )


def _predict(options: argparse.Namespace) -> None:
    """Publish a model's predictions, in the layer 'predictions'."""
    predictions.predict(
        _warehouse(options),
        _build_cleaning_rules(options),
        options.model,
        options.since,
    )


def _erase(options: argparse.Namespace) -> None:
    """Erase the personal data of the accounts that customer updates have closed."""
    warehouse = _warehouse(options)
    updates = warehouse.spark.read.schema(CUSTOMER_UPDATES).parquet(options.updates)
    _print_rows(erasure.erase_accounts(warehouse, erasure.closed_accounts(updates)))


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files and the differences that loads and streams leave behind. Stop those first."""
    warehouse = _warehouse(options)
    if (star := StarSchema(warehouse)).is_laid_out():
        star.fold()
    for table in warehouse.stored_tables(*options.layers):
        if partitions := table.compact():
            print(f"{table.catalog_name}: rewrote {', '.join(partitions)}")


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result = get_named_queries()[options.name](_get_or_create_session(), options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        _print_rows(result)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tiffin", description="A Spark warehouse for a meal courier service."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse",
        required=True,
        help="the warehouse's folder, shared by all executors",
    )
    stored.add_argument(
        "--prefix", default="", help="put before the layer names in the catalog"
    )
    stored.add_argument(
        "--grain",
        choices=GRAIN_EXPRESSIONS,
        help="size of new tables' time partitions (default: by their rows)",
    )
    stored.add_argument(
        "--buckets",
        type=int,
        help="partitions of new tables that are divided by key (likewise)",
    )
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="wall-clock time of the run (default: now)",
    )
    cleaned = argparse.ArgumentParser(add_help=False, parents=[timed])
    cleaned.add_argument(
        "--cities", nargs="+", default=SERVICE_CITIES, help="the service area"
    )

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=shared,
        )
        added.set_defaults(run=run)
        return added

    generate = command(_generate, timed)
    generate.add_argument(
        "--out", required=True, help="folder that gets one subfolder per table"
    )
    for name, size in DEFAULT_SIZES.items():
        generate.add_argument(
            f"--{name.removeprefix('raw_')}", type=int, default=size, metavar="ROWS"
        )
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument("--defect-rate", type=float, default=DEFECT_RATE)

    load = command(_load, stored)
    load.add_argument("--csv", required=True, help="the landing folder")
    load.add_argument(
        "--salvage",
        action="store_true",
        help="keep a faulty file's sound records; quarantine the rest",
    )

    rebuild = command(_refresh, stored, cleaned)
    rebuild.add_argument(
        "--data", help="folder of raw Parquet tables (default: the stored raw layer)"
    )
    extent = rebuild.add_mutually_exclusive_group()
    extent.add_argument(
        "--only", nargs="+", choices=refresh.BUILT_TABLES, default=refresh.BUILT_TABLES
    )
    extent.add_argument(
        "--incremental",
        action="store_true",
        help="lay the tables out for 'apply' and 'stream'",
    )

    command(_resume, stored)
    command(_test, stored)
    command(_build, stored, cleaned).add_argument(
        "--csv", required=True, help="the landing folder"
    )
    command(_status, stored)
    command(_show, stored).add_argument("table", metavar="LAYER.NAME")
    command(_export, stored).add_argument(
        "--out", required=True, help="folder that gets one subfolder per table"
    )

    apply = command(_apply, stored, cleaned)
    apply.add_argument("--load-id", required=True, help="names the load in the journal")
    apply.add_argument(
        "--orders", required=True, help="Parquet files of raw order records"
    )
    apply.add_argument("--updates", help="Parquet files of customer updates")

    stream = command(_stream, stored, cleaned)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--source", required=True, help="the folder to watch")
    stream.add_argument(
        "--every",
        help="keep running, at an interval such as '1 minute' (default: catch up and stop)",
    )

    report = command(_report, stored, cleaned)
    report.add_argument(
        "--only",
        nargs="+",
        choices=REPORTS,
        default=list(REPORTS),
        metavar="NAME",
        help="%(choices)s",
    )

    command(_train, stored, cleaned).add_argument("model", choices=predictions.TRAINERS)
    predict = command(_predict, stored, cleaned)
    predict.add_argument("model", choices=predictions.PREDICTIONS)
    predict.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first day of orders to predict for (default: all)",
    )

    command(_erase, stored).add_argument(
        "--updates", required=True, help="Parquet files of all customer updates"
    )

    compact = command(_compact, stored)
    compact.add_argument(
        "--layers",
        nargs="+",
        default=["silver", "gold", "state", "quarantine", "audit"],
    )

    query = command(_query)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--out",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    command(_list)
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _get_or_create_session(),
        options.warehouse,
        options.grain,
        options.buckets,
        options.prefix,
    )


def _build_cleaning_rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(options.as_of or datetime.now(), tuple(options.cities))


def _print_rows(rows: DataFrame) -> None:
    rows.show(50, truncate=False)
