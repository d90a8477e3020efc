"""Ledger filters applied before any legs are shuffled or netted."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinshoal.operators.dating import join_block_dates
from coinshoal.operators.ranking import top_per_group
from coinshoal.operators.skew import lookup
from coinshoal.sources.scratch import materialize
from coinshoal.sources.store import filter_years
from coinshoal.sources.tables import Ledger

_TRANSACTION_TABLES = ("tx_overview", "tx_inputs", "tx_outputs")


def filter_by_tx_ids(ledger: Ledger, tx_ids: DataFrame) -> Ledger:
    """Filter a ledger to the given transaction ids."""
    selected_ids = tx_ids.select("tx_id")
    tables = {
        name: lookup(getattr(ledger, name), selected_ids, "tx_id", "left_semi")
        for name in _TRANSACTION_TABLES
    }
    return replace(ledger, **tables)


def filter_by_years(
    ledger: Ledger, years: Sequence[int], timezone: str = "UTC"
) -> Ledger:
    """Filter a ledger to transactions dated in the given years."""
    return _filter_with_pushdown(
        ledger,
        filter_years(
            join_block_dates(ledger.tx_overview, ledger.blocks, timezone), years
        ),
    )


def take_first_per_year(ledger: Ledger, n: int) -> Ledger:
    """Keep each year's ``n`` lowest ids among transactions with inputs and outputs, selected using only key columns."""
    dated_transactions = join_block_dates(ledger.tx_overview, ledger.blocks)
    for legs in (ledger.tx_inputs, ledger.tx_outputs):
        dated_transactions = dated_transactions.join(
            legs.select("tx_id").distinct(), "tx_id", "left_semi"
        )
    return _filter_with_pushdown(
        ledger, top_per_group(dated_transactions, ["year"], ["tx_id"], n, "position")
    )


def _filter_with_pushdown(ledger: Ledger, dated_transactions: DataFrame) -> Ledger:
    """Apply ``filter_by_tx_ids``, pushing each year's id range down to the scans.

    The bounds enable Parquet data skipping. Block timestamps are not monotonic, so the join is still required.
    """
    selected_ids = materialize(dated_transactions.select("tx_id", "year"))
    bounds = selected_ids.groupBy("year").agg(F.min("tx_id"), F.max("tx_id")).collect()
    predicate = (
        " OR ".join(
            f"(tx_id >= {min_id}L AND tx_id <= {max_id}L)"
            for _, min_id, max_id in sorted(bounds)
        )
        or "false"
    )
    return filter_by_tx_ids(
        replace(
            ledger,
            **{
                name: getattr(ledger, name).filter(predicate)
                for name in _TRANSACTION_TABLES
            },
        ),
        selected_ids,
    )
