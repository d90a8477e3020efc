"""Table schemas. Columns of the dumps and the price file are listed in file order."""

TABLES = {
    "blocks": "block_id bigint, block_hash string, block_ts bigint, n_txs int",
    "tx_overview": "tx_id bigint, block_id bigint, n_inputs int, n_outputs int",
    "tx_inputs": "tx_id bigint, seq int, prev_tx_id bigint, prev_output_seq int, addr_id bigint, value_sat bigint",
    "tx_outputs": "tx_id bigint, seq int, addr_id bigint, value_sat bigint",
    "price_book": (
        "price_date date, open_usd double, high_usd double, low_usd double, close_usd double, "
        "adj_close double, volume_usd bigint"
    ),
    "address_book": "addr_id bigint, addr_label string, owner_name string, reported_at timestamp_ntz, remark string",
    "dump_lines": "line_id bigint, dump_name string, received_at timestamp_ntz, raw_line string",
    "price_lines": "line_no bigint, raw_line string",
}

# Key columns for each of the four dumps that make up a ledger.
DUMP_KEYS = {
    "blocks": ("block_id",),
    "tx_overview": ("tx_id",),
    "tx_inputs": ("tx_id", "seq"),
    "tx_outputs": ("tx_id", "seq"),
}

# The only nullable dump field. It is empty when the address could not be decoded.
OPTIONAL_FIELD = "addr_id"

TRANSACTION_SCHEMA = (
    "tx_id bigint, block_id bigint, year int, month int, day int, "
    "in_addr bigint, out_addrs string, usd double, price double"
)


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into an ordered mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))


TRANSACTION_COLUMNS = tuple(column_types(TRANSACTION_SCHEMA))
