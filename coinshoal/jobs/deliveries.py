"""Incremental ingestion: validate delivered lines and merge them into the stored results.

Each merge compares the stored state with the desired state and commits the difference atomically.
Merges are idempotent: an interrupted merge is safe to retry, and rerunning a completed one is a no-op.
Deliveries are identified by number and can be merged in any order.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from coinshoal.functions.dates import DATE_PARTS
from coinshoal.jobs.condense import get_stored_valuation
from coinshoal.jobs.network import get_edge_store, get_user_store
from coinshoal.operators.condense import Valuation, condense, reprice
from coinshoal.operators.excerpts import filter_by_tx_ids
from coinshoal.operators.pricing import daily_prices
from coinshoal.operators.revisions import (
    compare_versions,
    upsert_ledger,
    get_affected_tx_ids,
)
from coinshoal.operators.skew import hint_hash_join_if_small, lookup
from coinshoal.operators.users import (
    merge_into_users,
    payments,
    update_edges,
    user_edges,
)
from coinshoal.session import run_concurrently
from coinshoal.sources.inbox import Inbox
from coinshoal.sources.raw_lines import (
    accepted_rows,
    validate_lines,
    line_counts,
    parse_prices,
    rejected_lines,
)
from coinshoal.sources.scratch import materialize, snapshot
from coinshoal.sources.store import KeyedStore, Store, get_distinct_years
from coinshoal.sources.tables import Ledger, write_table


class InvalidLinesError(ValueError):
    """Raised when a dump parsed in strict mode contains invalid lines."""


def parse_dump(
    dump_lines: DataFrame, dump_name: str, rejects_path: str, strict: bool = False
) -> DataFrame:
    """Parse one dump's valid lines into typed rows and write its invalid lines to ``rejects_path``.

    In ``strict`` mode, any invalid lines are written first and then ``InvalidLinesError`` is raised.
    """
    validated = validate_lines(dump_lines, [dump_name]).filter(
        col("dump_name") == dump_name
    )
    rejected = write_table(rejected_lines(validated), rejects_path)
    if strict and (first := rejected.orderBy("line_id").first()):
        raise InvalidLinesError(
            f"line {first.line_id} of {dump_name} is invalid ({first.reason}); see {rejects_path} for all"
        )
    return accepted_rows(validated, dump_name)


def quarantine(dump_lines: DataFrame, target: str) -> DataFrame:
    """Write a delivery's invalid lines to ``<target>/lines`` and its counts per dump to ``<target>/counts``."""
    validated = validate_lines(dump_lines)
    rejected, _ = run_concurrently(
        dump_lines.sparkSession,
        lambda: write_table(rejected_lines(validated), f"{target}/lines"),
        lambda: write_table(line_counts(validated), f"{target}/counts"),
    )
    return rejected


def merge_delivery(
    ledger: Ledger,
    price_book: DataFrame,
    dump_lines: DataFrame,
    delivery_no: int,
    inbox: str,
    target: str,
    valuation: Valuation | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Upsert a delivery into a store of aggregated transactions and return the changed transaction IDs.

    The lines are saved in the ``Inbox`` under their ``delivery_no``, so other deliveries still apply on
    top of ``ledger``. Only transactions affected by unmerged deliveries are reaggregated, and only year
    partitions with changes are rewritten. The store's valuation and time zone are used; passing a
    different ``valuation`` or ``zone`` is an error.
    """
    spark = dump_lines.sparkSession
    inbox_store = Inbox(spark, inbox)
    store = Store(spark, target)
    valuation = get_stored_valuation(store, valuation)
    zone = store.setting("zone", zone)
    inbox_store.receive_delivery(dump_lines, delivery_no)

    merged_ledger = upsert_ledger(ledger, inbox_store.accepted())
    affected_ids = materialize(
        get_affected_tx_ids(
            merged_ledger, inbox_store.accepted(without=store.batches())
        )
    )
    existing = store.read().join(affected_ids, "tx_id", "left_semi")
    diff = compare_versions(
        existing,
        condense(
            filter_by_tx_ids(merged_ledger, affected_ids), price_book, valuation, zone
        ),
    )
    changes = snapshot(
        diff, old_years=collect_set("old.year"), new_years=collect_set("new.year")
    )

    years = sorted({*changes.measures["old_years"], *changes.measures["new_years"]})
    if years or not store.has_batch(delivery_no):
        unchanged = store.read(years).join(changes.frame, "tx_id", "left_anti")
        upserts = changes.frame.filter("new IS NOT NULL").select("new.*")
        store.replace(unchanged.unionByName(upserts), years, batches=[delivery_no])
    return changes.frame.select("tx_id", "merge_status").filter(
        col("merge_status") != "unchanged"
    )


def get_price_store(spark: SparkSession, book: str) -> KeyedStore:
    """Return the price book store, which has one current row per date."""
    return KeyedStore(spark, book, key=["price_date"])


def store_prices(quotes: DataFrame, book: str) -> DataFrame:
    """Upsert quotes by date into a price book, creating it if needed, and return the full price book."""
    store = get_price_store(quotes.sparkSession, book)
    store.upsert(quotes.distinct())
    return store.read()


def reprice_years(
    price_lines: DataFrame, book: str, target: str, valuation: Valuation | None = None
) -> DataFrame:
    """Merge a raw price file into a stored price book and reprice the stored transactions.

    Only years with a changed price are rewritten. Returns the transactions whose price changed, with
    their old and new price and value. The store's valuation is used; passing a different one is an error.
    """
    spark = price_lines.sparkSession
    if not get_price_store(spark, book).exists():
        raise FileNotFoundError(
            f"no price book at {book}; the new file alone would misprice all other days"
        )
    store = Store(spark, target)
    valuation = get_stored_valuation(store, valuation)
    quotes = store_prices(parse_prices(price_lines), book)
    stored_prices = materialize(store.read().select(*DATE_PARTS, "price").distinct())
    prices = materialize(daily_prices(stored_prices, quotes))
    years = get_distinct_years(
        stored_prices.join(prices, list(DATE_PARTS)).filter(
            col("price") != valuation.price()
        )
    )

    repriced = reprice(store.read(years), prices, valuation)
    if years:
        store.replace(repriced.drop("old_price", "old_usd"), years, rebalance=False)
    changed = repriced.filter(col("price") != col("old_price"))
    return changed.selectExpr(
        "tx_id",
        *DATE_PARTS,
        "old_price",
        "price AS new_price",
        "old_usd",
        "usd AS new_usd",
    )


def merge_users(
    tx_inputs: DataFrame,
    dump_lines: DataFrame,
    delivery_no: int,
    inbox: str,
    graph: str,
) -> DataFrame:
    """Update the stored users of ``graph`` from a delivery's inputs and outputs, and return all users.

    Delivered rows are treated as append-only, so users can merge but never split. Each replaced user ID
    is appended to the ``<graph>/replaced_users`` store along with its surviving ID.
    The graph's edges become stale and cannot be read until ``merge_graph`` refreshes them.
    """
    spark = dump_lines.sparkSession
    inbox_store = Inbox(spark, inbox)
    user_store = get_user_store(spark, graph)
    inbox_store.receive_delivery(dump_lines, delivery_no)
    if delivery_no not in user_store.batches():
        _upsert_users(
            _compute_user_changes(tx_inputs, inbox_store, user_store, delivery_no),
            delivery_no,
            graph,
        )
    return user_store.read()


def merge_graph(
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    dump_lines: DataFrame,
    delivery_no: int,
    inbox: str,
    graph: str,
) -> DataFrame:
    """Update the graph's users as in ``merge_users``, and also update and return its edges.

    Only transactions that are in the delivery, or that paid a user whose ID it replaces, are
    recomputed. Edges that are missing or were left stale by ``merge_users`` are fully rebuilt.
    """
    spark = dump_lines.sparkSession
    inbox_store = Inbox(spark, inbox)
    user_store = get_user_store(spark, graph)
    edge_store = get_edge_store(spark, graph)
    inbox_store.receive_delivery(dump_lines, delivery_no)

    def get_merged_legs(delivery_nos: Collection[int]) -> list[DataFrame]:
        delivered = inbox_store.accepted(only=delivery_nos)
        pairs = (tx_inputs.select("tx_id", "addr_id"), delivered.tx_inputs), (
            tx_outputs,
            delivered.tx_outputs,
        )
        return [old.union(new.select(old.columns)) for old, new in pairs]

    # Edges are committed before users, so an interrupted merge may have left user updates pending.
    for pending_no in sorted(edge_store.batches() - user_store.batches()):
        _upsert_users(
            _compute_user_changes(tx_inputs, inbox_store, user_store, pending_no),
            pending_no,
            graph,
        )
    merged_deliveries = user_store.batches()
    old_users = user_store.read()
    if not edge_store.version or edge_store.batches() != merged_deliveries:
        edge_store.replace(
            user_edges(payments(*get_merged_legs(merged_deliveries), old_users)),
            batches=merged_deliveries,
        )
    if delivery_no in merged_deliveries:
        return edge_store.read()

    changes = _compute_user_changes(tx_inputs, inbox_store, user_store, delivery_no)
    delivered = inbox_store.accepted(only=[delivery_no])
    old_payments, new_payments = _get_payments_before_and_after(
        *get_merged_legs(merged_deliveries), delivered, old_users, changes
    )
    edge_store.replace(
        update_edges(
            edge_store.read(),
            old_payments,
            new_payments,
            _get_user_id_remapping(changes),
        ),
        batches=[delivery_no],
    )
    _upsert_users(changes, delivery_no, graph)
    return edge_store.read()


def _get_payments_before_and_after(
    inputs: DataFrame,
    outputs: DataFrame,
    delivered: Ledger,
    users: DataFrame,
    changes: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the affected payments before and after a delivery, reading their legs and owners only once."""
    reassigned_addrs = hint_hash_join_if_small(
        changes.filter("user_id != old_user_id").select("addr_id"), changes.count()
    )
    affected_legs = (
        delivered.tx_inputs,
        delivered.tx_outputs,
        lookup(outputs, reassigned_addrs, "addr_id", "left_semi"),
    )
    affected_ids = snapshot(
        reduce(DataFrame.union, (df.select("tx_id") for df in affected_legs)).distinct()
    )

    def union_versions(old: DataFrame, new: DataFrame) -> DataFrame:
        existing = lookup(
            old,
            hint_hash_join_if_small(affected_ids.frame, affected_ids.n_rows),
            "tx_id",
            "left_semi",
        )
        return materialize(
            existing.selectExpr("*", "true AS was_known").union(
                new.selectExpr(*old.columns, "false")
            )
        )

    leg_dfs = union_versions(inputs, delivered.tx_inputs), union_versions(
        outputs, delivered.tx_outputs
    )
    addresses = reduce(
        DataFrame.union, (df.select("addr_id") for df in leg_dfs)
    ).distinct()
    old_owners = materialize(
        users.select("addr_id", "user_id").join(addresses, "addr_id", "left_semi")
    )
    new_owners = materialize(
        old_owners.join(changes, "addr_id", "left_anti").union(
            changes.select(old_owners.columns)
        )
    )
    return payments(*(df.filter("was_known") for df in leg_dfs), old_owners), payments(
        *leg_dfs, new_owners
    )


def _compute_user_changes(
    tx_inputs: DataFrame, inbox_store: Inbox, user_store: KeyedStore, delivery_no: int
) -> DataFrame:
    delivered = inbox_store.accepted(only=[delivery_no])
    cumulative = inbox_store.accepted(only={*user_store.batches(), delivery_no})
    all_inputs = tx_inputs.select("tx_id", "addr_id").union(
        cumulative.tx_inputs.select("tx_id", "addr_id")
    )
    new_inputs = lookup(
        all_inputs, delivered.tx_inputs.select("tx_id").distinct(), "tx_id", "left_semi"
    )
    return materialize(
        merge_into_users(user_store.read(), new_inputs, delivered.tx_outputs)
    )


def _get_user_id_remapping(changes: DataFrame) -> DataFrame:
    return changes.filter("addr_id = old_user_id AND user_id != old_user_id").select(
        "old_user_id", "user_id"
    )


def _upsert_users(changes: DataFrame, delivery_no: int, graph: str) -> None:
    # Write the ID mapping first: a retry could not derive it once the users have been updated.
    id_mapping = _get_user_id_remapping(changes).withColumn(
        "delivery_no", lit(delivery_no).cast("bigint")
    )
    Store(changes.sparkSession, f"{graph}/replaced_users", partition_by=()).append(
        id_mapping, delivery_no
    )
    get_user_store(changes.sparkSession, graph).upsert(
        changes.drop("old_user_id"), delivery_no
    )
