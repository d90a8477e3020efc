"""Jobs for account statements and unspent transaction outputs (UTXOs)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coinshoal.operators import accounts
from coinshoal.operators.skew import lookup
from coinshoal.sources.tables import Ledger, write_table

_MAX_LISTED_USERS = 1_000


def write_statements(
    ledger: Ledger, users: DataFrame, price_book: DataFrame, target: str
) -> DataFrame:
    """Write statements for all users, sorted by user so that lookups can skip most of the data."""
    return write_table(
        accounts.user_statements(ledger, users, price_book).orderBy("user_id", "tx_id"),
        target,
    )


def read_statements(source: str, users: DataFrame) -> DataFrame:
    """Read the stored statements for ``users``, which can be any DataFrame with a ``user_id`` column."""
    statements = users.sparkSession.read.parquet(source)
    distinct_users = users.select("user_id").dropna().distinct()
    user_ids = [
        row.user_id for row in distinct_users.limit(_MAX_LISTED_USERS + 1).collect()
    ]
    if len(user_ids) > _MAX_LISTED_USERS:
        return lookup(statements, distinct_users, "user_id", "left_semi")
    # The IN predicate is pushed down to the scan, which skips other users' row groups.
    return statements.filter(col("user_id").isin(user_ids))


def write_unspent_outputs(
    ledger: Ledger, price_book: DataFrame, target: str
) -> DataFrame:
    """Write all unspent transaction outputs."""
    return write_table(accounts.unspent_outputs(ledger, price_book), target)
