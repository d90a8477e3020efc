"""Run the ledger jobs from the command line.

``--data`` is a directory of Parquet tables; ``--feeds`` is a directory with one subdirectory of incoming
Parquet files per streaming table. The master and other Spark settings come from ``spark-submit``.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coinshoal import plans
from coinshoal.jobs import accounts, build, deliveries, network, storage
from coinshoal.jobs.backfill import backfill, summarize_backfill
from coinshoal.jobs.classify import classify_years, refit_revised_years
from coinshoal.jobs.condense import aggregate_years
from coinshoal.jobs.watchlist import build_watchlist
from coinshoal.operators.condense import CORRECTED, PUBLISHED, Valuation
from coinshoal.operators.graph.fluid import FluidSettings
from coinshoal.session import build_session
from coinshoal.sources.scratch import release_scratch
from coinshoal.sources.store import Store, Years
from coinshoal.sources.tables import (
    Ledger,
    read_ledger,
    read_legs,
    read_table,
    read_tables,
    write_table,
)
from coinshoal.sources.text_files import read_price_file
from coinshoal.streaming import alerts, condense, ingest, totals
from coinshoal.streaming.feeds import read_feed

_VALUATIONS = {"published": PUBLISHED, "corrected": CORRECTED}


def _parse_valuation(name: str) -> Valuation:
    if name not in _VALUATIONS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(_VALUATIONS)}")
    return _VALUATIONS[name]


# Maps a command parameter's type annotation to its argparse options.
_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    dict | None: {"type": json.loads, "metavar": "JSON"},
    Years: {"type": int, "nargs": "+"},
    Valuation: {"type": _parse_valuation, "metavar": "|".join(_VALUATIONS)},
    Valuation | None: {"type": _parse_valuation, "metavar": "|".join(_VALUATIONS)},
}
_COMMANDS: dict[str, Callable] = {}


def _register_command(name: str) -> Callable:
    return lambda handler: _COMMANDS.setdefault(name, handler)


@_register_command("build-inputs")
def _build_inputs_command(
    spark,
    blocks: str,
    overview: str,
    inputs: str,
    target: str,
    years: Years = None,
    zone: str = "UTC",
):
    """Load inputs from tab-separated dumps, add block dates and write them partitioned by year."""
    return build.build_input_years(spark, blocks, overview, inputs, target, years, zone)


@_register_command("build-outputs")
def _build_outputs_command(
    spark,
    blocks: str,
    overview: str,
    outputs: str,
    target: str,
    years: Years = None,
    zone: str = "UTC",
):
    """Load outputs from tab-separated dumps, add block dates and write them partitioned by year."""
    return build.build_output_years(
        spark, blocks, overview, outputs, target, years, zone
    )


@_register_command("condense")
def _aggregate_command(
    spark,
    inputs: str,
    outputs: str,
    prices: str,
    target: str,
    years: Years = None,
    valuation: Valuation = PUBLISHED,
):
    """Aggregate stored inputs and outputs to one row per transaction, valued using a CSV price file."""
    return aggregate_years(
        inputs, outputs, read_price_file(spark, prices), target, years, valuation
    )


@_register_command("classify")
def _classify_command(
    spark, source: str, target: str, years: Years = None, starts: dict | None = None
):
    """Cluster stored transactions into spending classes; --starts maps years to initial centroids."""
    return classify_years(
        spark,
        source,
        target,
        years,
        {int(year): centroids for year, centroids in (starts or {}).items()},
    )


@_register_command("refit")
def _refit_command(spark, source: str, target: str):
    """Refit the spending classes for years changed by deliveries or price updates."""
    return f"Refitted years: {refit_revised_years(spark, source, target)}"


@_register_command("backfill")
def _backfill_command(
    spark,
    data: str,
    target: str,
    years: Years = None,
    valuation: Valuation = PUBLISHED,
    years_per_step: int | None = None,
    max_steps: int | None = None,
):
    """Build, aggregate and classify the years missing from the target."""
    prices = read_table(spark, data, "price_book")
    if backfill(
        read_ledger(spark, data),
        prices,
        target,
        years,
        valuation,
        years_per_step,
        max_steps,
    ):
        return summarize_backfill(spark, target)
    return "Steps remain; run the command again to go on."


@_register_command("show")
def _show_command(spark, source: str, year: int):
    """Show the stored transactions for one year."""
    return storage.read_year(spark, source, year).orderBy("tx_id")


@_register_command("sizes")
def _sizes_command(spark, source: str):
    """Show the row count, file count and size in bytes of each year partition."""
    return storage.profile_storage(spark, source).orderBy("period_name")


@_register_command("compact")
def _compact_command(spark, source: str, target: str, years: Years = None):
    """Compact year partitions into fewer, larger files; the target may be the same as the source."""
    return storage.compact_years(spark, source, target, years)


@_register_command("retire")
def _retire_command(spark, store: str):
    """Archive a year-partitioned store's superseded directories so plain Parquet readers see no duplicates."""
    return "\n".join(Store(spark, store).retire_unused())


@_register_command("export")
def _export_command(spark, source: str, target: str, years: Years = None):
    """Export stored transactions as CSV."""
    return storage.export_csv(Store(spark, source).read(years), target)


@_register_command("merge-delivery")
def _merge_delivery_command(
    spark,
    data: str,
    delivery_no: int,
    inbox: str,
    target: str,
    valuation: Valuation | None = None,
):
    """Upsert the dump_lines table into stored transactions, using the store's valuation and time zone."""
    prices, lines = read_tables(spark, data, "price_book", "dump_lines")
    return deliveries.merge_delivery(
        read_ledger(spark, data), prices, lines, delivery_no, inbox, target, valuation
    )


@_register_command("store-prices")
def _store_prices_command(spark, prices: str, book: str):
    """Upsert a clean CSV price file into a stored price book."""
    return deliveries.store_prices(read_price_file(spark, prices), book)


@_register_command("reprice")
def _reprice_command(
    spark, data: str, book: str, target: str, valuation: Valuation | None = None
):
    """Merge the price_lines table into a stored price book and reprice stored transactions."""
    return deliveries.reprice_years(
        read_table(spark, data, "price_lines"), book, target, valuation
    )


@_register_command("graph")
def _graph_command(spark, data: str, target: str):
    """Cluster addresses into users and write the payment graph."""
    return network.build_user_graph(*read_legs(spark, data), target)


@_register_command("merge-users")
def _merge_users_command(spark, data: str, delivery_no: int, inbox: str, graph: str):
    """Update a graph's stored users from the dump_lines table."""
    return deliveries.merge_users(
        *read_tables(spark, data, "tx_inputs", "dump_lines"), delivery_no, inbox, graph
    )


@_register_command("merge-graph")
def _merge_graph_command(spark, data: str, delivery_no: int, inbox: str, graph: str):
    """Update a graph's stored users and edges from the dump_lines table."""
    tables = read_tables(spark, data, "tx_inputs", "tx_outputs", "dump_lines")
    return deliveries.merge_graph(*tables, delivery_no, inbox, graph)


@_register_command("communities")
def _communities_command(
    spark, graph: str, target: str, settings: dict | None = None, weighted: bool = False
):
    """Detect communities in a stored graph; --settings accepts k, seed, max_sweeps, min_settled and limit_size."""
    return network.detect_communities(
        spark, graph, target, FluidSettings(**(settings or {})), weighted
    )


@_register_command("report")
def _report_command(spark, data: str, graph: str, communities: str, target: str):
    """Report each community's most active users and their addresses."""
    tables = read_tables(spark, data, "tx_inputs", "tx_outputs", "address_book")
    return network.community_report(*tables, graph, communities, target)


@_register_command("watchlist")
def _watchlist_command(spark, data: str, target: str, settings: dict | None = None):
    """List all addresses flagged by spending, wealth, activity or community."""
    lookup_tables = read_tables(spark, data, "price_book", "address_book")
    return build_watchlist(
        read_ledger(spark, data),
        *lookup_tables,
        target,
        FluidSettings(**(settings or {})),
    )


@_register_command("statements")
def _statements_command(spark, data: str, graph: str, target: str):
    """Write an account statement for every user in a stored graph."""
    users = network.get_user_store(spark, graph).read()
    prices = read_table(spark, data, "price_book")
    return accounts.write_statements(read_ledger(spark, data), users, prices, target)


@_register_command("look-up")
def _lookup_command(spark, statements: str, users: str):
    """Show the stored statements for the users in a Parquet table's user_id column."""
    return accounts.read_statements(statements, spark.read.parquet(users)).orderBy(
        "user_id", "tx_id"
    )


@_register_command("unspent")
def _unspent_command(spark, data: str, target: str):
    """Write all unspent transaction outputs (UTXOs) with their age and value."""
    return accounts.write_unspent_outputs(
        read_ledger(spark, data), read_table(spark, data, "price_book"), target
    )


def _read_feeds(spark: SparkSession, feeds: str, *tables: str) -> list[DataFrame]:
    return [read_feed(spark, f"{feeds}/{table}", table) for table in tables]


@_register_command("stream-ingest")
def _stream_ingest_command(spark, feeds: str, target: str, interval: str | None = None):
    """Ingest streaming dump lines into typed tables and quarantine invalid lines."""
    return ingest.ingest_dumps(
        *_read_feeds(spark, feeds, "dump_lines"), target, interval
    )


@_register_command("stream-condense")
def _stream_aggregate_command(
    spark, feeds: str, data: str, target: str, interval: str | None = None
):
    """Aggregate each transaction as soon as all its inputs and outputs have arrived."""
    static_tables = read_tables(spark, data, "tx_overview", "blocks", "price_book")
    return condense.condense_stream(
        *_read_feeds(spark, feeds, "tx_inputs", "tx_outputs"),
        *static_tables,
        target,
        interval,
    )


@_register_command("stream-activity")
def _stream_activity_command(
    spark, feeds: str, data: str, target: str, interval: str | None = None
):
    """Maintain daily totals of incoming transaction outputs."""
    static_tables = read_tables(spark, data, "tx_overview", "blocks")
    return totals.track_daily_activity(
        *_read_feeds(spark, feeds, "tx_outputs"), *static_tables, target, interval
    )


@_register_command("stream-balances")
def _stream_balances_command(
    spark, feeds: str, target: str, interval: str | None = None
):
    """Maintain a running balance for each address."""
    return totals.track_balances(
        *_read_feeds(spark, feeds, "tx_inputs", "tx_outputs"), target, interval
    )


@_register_command("stream-big-fish")
def _stream_big_fish_command(
    spark, feeds: str, data: str, models: str, target: str, interval: str | None = None
):
    """Alert on incoming transactions classified as Big Fish by the previous year's stored model."""
    blocks, prices = read_tables(spark, data, "blocks", "price_book")
    ledger = Ledger(
        blocks, *_read_feeds(spark, feeds, "tx_overview"), *read_legs(spark, data)
    )
    return alerts.watch_big_fish(ledger, prices, models, target, interval)


@_register_command("stream-payments")
def _stream_payments_command(
    spark, feeds: str, data: str, target: str, interval: str | None = None
):
    """Alert on incoming payments to reported addresses."""
    static_tables = read_tables(spark, data, "tx_overview", "blocks", "address_book")
    return alerts.watch_labelled_payments(
        *_read_feeds(spark, feeds, "tx_outputs"), *static_tables, target, interval
    )


@_register_command("run")
def _run_plan_command(
    spark, plan: str, data: str, output: str | None = None, options: dict | None = None
):
    """Run a predefined plan with the given keyword options and optionally write the result."""
    if plan not in plans.catalog():
        raise SystemExit(f"no plan is called {plan}; the command 'plans' lists them")
    result = plans.catalog()[plan](spark, data, **(options or {}))
    return result if output is None else write_table(result, output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coinshoal", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("plans", help="List the ready-made plans.")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "plans":
        for name, plan in plans.catalog().items():
            print(f"{name:30}{plan.__doc__}")
        return

    spark = build_session(f"coinshoal {command}")
    try:
        result = _COMMANDS[command](spark, **options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show()
        else:
            print(result)
    finally:
        release_scratch(spark)
