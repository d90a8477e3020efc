"""End-to-end job that builds a watchlist of ledger addresses flagged by spending, wealth, activity or community rank."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coinshoal.functions.amounts import USD_DECIMALS
from coinshoal.functions.centroids import BIG_FISH
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.jobs import network
from coinshoal.operators import market, wealth
from coinshoal.operators.communities import (
    busiest_address,
    compute_internal_degrees,
    get_most_prolific,
)
from coinshoal.operators.condense import condense
from coinshoal.operators.dating import join_block_dates
from coinshoal.operators.graph.fluid import FluidSettings
from coinshoal.operators.kmeans import ClassModel, fit_classes, score_fits, value_counts
from coinshoal.operators.labels import label_users, get_primary_labels
from coinshoal.operators.legs import union_legs
from coinshoal.operators.skew import hint_hash_join_if_small, lookup
from coinshoal.operators.users import SPAM_USAGE_THRESHOLD, address_usage
from coinshoal.session import run_concurrently
from coinshoal.sources.scratch import materialize, snapshot
from coinshoal.sources.store import get_distinct_years
from coinshoal.sources.tables import Ledger, write_table


def build_watchlist(
    ledger: Ledger,
    price_book: DataFrame,
    address_book: DataFrame,
    target: str,
    settings: FluidSettings = FluidSettings(),
    n_richest: int = 100,
) -> DataFrame:
    """Write the watchlist to ``<target>/list``, alongside the ``graph`` and ``communities`` it is derived from.

    An address is included, with a flag for each reason, if in any year it sent a ``big_fish`` or an
    ``outlier`` transaction or was ``rich``, if it is ``spam_like``, or if it is the busiest address of
    a ``prolific`` user. Each is enriched with its user, community, transaction count, USD sent and user label.
    """
    spark = price_book.sparkSession
    graph_path = f"{target}/graph"

    def build_communities() -> DataFrame:
        network.build_user_graph(ledger.tx_inputs, ledger.tx_outputs, graph_path)
        return network.detect_communities(
            spark, graph_path, f"{target}/communities", settings
        )

    senders, richest, members = run_concurrently(
        spark,
        lambda: _summarize_senders(ledger, price_book),
        lambda: _get_richest_addresses(ledger, n_richest),
        build_communities,
    )
    users = network.get_user_store(spark, graph_path).read()
    usage = materialize(address_usage(ledger.tx_inputs, ledger.tx_outputs, users))
    prolific_snapshot = snapshot(
        get_most_prolific(
            compute_internal_degrees(network.read_edges(spark, graph_path), members)
        ).select("user_id")
    )
    prolific_users = hint_hash_join_if_small(
        prolific_snapshot.frame, prolific_snapshot.n_rows
    )
    addresses_by_reason = {
        "big_fish": senders.filter("big_fish"),
        "outlier": senders.filter("outlier"),
        "rich": richest,
        "spam_like": usage.filter(col("n_tx") > SPAM_USAGE_THRESHOLD),
        "prolific": lookup(usage, prolific_users, "user_id")
        .groupBy("user_id")
        .agg(busiest_address().alias("addr_id")),
    }
    tagged_dfs = (
        df.select("addr_id", lit(reason).alias("reason"))
        for reason, df in addresses_by_reason.items()
    )
    flags = aliased_exprs(
        **{reason: f"max(reason = '{reason}')" for reason in addresses_by_reason}
    )
    watchlist = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("addr_id")
        .agg(*flags)
        .join(usage, "addr_id")
    )
    watchlist = watchlist.join(
        senders.select("addr_id", "sent_usd"), "addr_id", "left"
    ).fillna(0, ["sent_usd"])
    for lookup_df in (members, get_primary_labels(label_users(users, address_book))):
        watchlist = lookup(watchlist, lookup_df, "user_id", "left")
    columns = [
        "addr_id",
        "user_id",
        "component_id",
        "community",
        *addresses_by_reason,
        "n_tx",
        "sent_usd",
        "addr_label",
    ]
    return write_table(watchlist.select(columns), f"{target}/list")


def _summarize_senders(ledger: Ledger, price_book: DataFrame) -> DataFrame:
    """Return each main sender's total USD sent, with flags for any Big Fish or outlier transactions."""
    transactions = materialize(
        condense(ledger, price_book).select("tx_id", "year", "in_addr", "usd")
    )
    counts = value_counts(transactions)
    fits = fit_classes(counts)
    classified = market.with_rare_class_size(
        ClassModel.of(fits).assign(transactions), score_fits(counts, fits)
    )
    agg_exprs = aliased_exprs(
        big_fish=f"max(class_name = '{BIG_FISH}')",
        outlier="count(class_size) > 0",
        sent_usd=f"round(sum(usd), {USD_DECIMALS})",
    )
    return materialize(
        classified.dropna(subset=["in_addr"])
        .groupBy(col("in_addr").alias("addr_id"))
        .agg(*agg_exprs)
    )


def _get_richest_addresses(ledger: Ledger, n: int) -> DataFrame:
    dated_transactions = join_block_dates(ledger.tx_overview, ledger.blocks)
    flows = wealth.address_flows(
        union_legs(ledger.tx_inputs, ledger.tx_outputs), dated_transactions
    )
    return materialize(
        wealth.rich_list(
            wealth.with_balance(flows, "addr_id"),
            get_distinct_years(dated_transactions),
            n,
        )
    )
