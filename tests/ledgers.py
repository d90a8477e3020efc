"""Builders for small test ledgers. All rows, names and corrupted lines are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coinshoal.functions.literals import create_local_df
from coinshoal.sources.schemas import DUMP_KEYS, TABLES, column_types
from coinshoal.sources.tables import Ledger

SATOSHIS_PER_COIN = 100_000_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Tables = dict[str, list[tuple]]


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, TABLES[name])


def as_ledger(spark: SparkSession, tables: Tables) -> Ledger:
    return Ledger(**{name: table(spark, name, tables[name]) for name in DUMP_KEYS})


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in column_types(TABLES[name]).items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder: Path, tables: Tables) -> str:
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def to_epoch_seconds(timestamp: str) -> int:
    return int(datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp())


def make_price_row(day: str | date, adj_close: float | None) -> tuple:
    """Build a price book row, with sentinel values in the other price columns to expose accidental use."""
    return date.fromisoformat(str(day)), 9001.0, 9002.0, None, 9004.0, adj_close, 7


def dump_lines(*lines: tuple[str, str | None], first_id: int = 1) -> list[tuple]:
    return [
        (i, name, datetime(2018, 3, 1 + i % 3, 23, 30), raw)
        for i, (name, raw) in enumerate(lines, first_id)
    ]


def to_tsv_line(row: tuple) -> str:
    return "\t".join("" if field is None else str(field) for field in row)


def make_ledger_tables(
    block_times: dict[int, str], transactions: list[tuple[int, int, list, list]]
) -> Tables:
    """Build ledger tables from (tx_id, block_id, inputs, outputs) tuples, where each leg is (address, coins)."""
    tables = {name: [] for name in ("blocks", "tx_overview", "tx_inputs", "tx_outputs")}
    for block_id, timestamp in block_times.items():
        n_txs = sum(block == block_id for _, block, _, _ in transactions)
        tables["blocks"].append(
            (block_id, f"hash-{block_id}", to_epoch_seconds(timestamp), n_txs)
        )
    for tx_id, block_id, inputs, outputs in transactions:
        tables["tx_overview"].append((tx_id, block_id, len(inputs), len(outputs)))
        for seq, (address, coins) in enumerate(inputs):
            tables["tx_inputs"].append(
                (tx_id, seq, tx_id - 1, seq, address, round(coins * SATOSHIS_PER_COIN))
            )
        for seq, (address, coins) in enumerate(outputs):
            tables["tx_outputs"].append(
                (tx_id, seq, address, round(coins * SATOSHIS_PER_COIN))
            )
    return tables


def worked_example() -> Tables:
    """Build a ledger of eight transactions whose expected values are calculated by hand in the tests."""
    block_times = {
        1: "2009-01-03 18:15:05",
        2: "2010-08-15 12:00:00",
        3: "2011-03-10 12:00:00",
        4: "2011-09-02 12:00:00",
        5: "2011-12-31 23:59:59",
        6: "2012-10-01 12:00:00",
    }
    transactions = [
        (1, 1, [], [(10, 50)]),
        (2, 2, [(10, 50)], [(11, 20), (10, 29.5)]),
        (3, 3, [(11, 20), (12, 20)], [(13, 15), (14, 25)]),
        (4, 4, [(13, 3), (13, 4), (14, 5)], [(13, 2), (15, 10)]),
        (5, 5, [(15, 0.9)], [(16, 0.4), (16, 0.5)]),
        (6, 6, [(16, 10)], [(16, 4), (16, 6)]),
        (7, 5, [(12, 1), (12, 1), (17, 5.5)], [(12, 7)]),
        (8, 99, [(18, 1)], [(19, 1)]),
    ]
    prices = {
        "2010-07-17": 0.05,
        "2010-08-15": 0.0625,
        "2011-01-01": 0.25,
        "2011-03-10": 0.75,
        "2011-09-01": 8.0,
        "2011-12-31": 4.5,
        "2013-01-01": 13.0,
    }
    return {
        **make_ledger_tables(block_times, transactions),
        "price_book": [make_price_row(day, price) for day, price in prices.items()],
        "address_book": [(14, " Dice", "Made-up Casino", None, None)],
    }


def messy_ledger(n_transactions: int = 260, seed: int = 7) -> Tables:
    """Generate a random ledger with missing rows, duplicates, nulls, ties, edge-case ids and malformed lines."""
    rng = random.Random(seed)
    block_times = [
        "1969-12-31 23:59:59",
        "2010-12-31 23:59:59",
        "2011-01-01 00:00:00",
        "2017-08-01 00:00:00",
    ] + [
        f"{year}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d} 13:00:00"
        for year in (2010, 2011, 2012, 2016, 2017)
        for _ in range(6)
    ]
    addresses = [*range(-3, 330), *(2**62 + n for n in range(20))]

    def make_leg() -> tuple:
        address = rng.choices([None, 5, rng.choice(addresses)], [1, 1, 18])[0]
        return address, rng.choice(
            [
                0,
                1,
                2,
                round(rng.lognormvariate(2, 2.5), 8),
                round(rng.uniform(0, 900), 8),
            ]
        )

    transactions = []
    for i in range(n_transactions):
        inputs = [make_leg() for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))]
        inputs += [
            (address, make_leg()[1]) for address, _ in inputs if rng.random() < 0.15
        ]
        outputs = [make_leg() for _ in range(rng.choice([0, 1, 2, 2, 3, 5]))]
        outputs += [
            (address, make_leg()[1])
            for address, _ in inputs + outputs
            if rng.random() < 0.2
        ]
        transactions.append(
            (
                2**33 + 3 * i - rng.randint(0, 2),
                rng.randint(0, len(block_times)),
                inputs,
                outputs,
            )
        )
    tables = make_ledger_tables(dict(enumerate(block_times)), transactions)

    txos = tables["tx_outputs"]
    tables["tx_inputs"] = [
        (
            *row[:2],
            *(rng.choice(txos)[:2] if rng.random() < 0.9 else row[2:4]),
            *row[4:],
        )
        for row in tables["tx_inputs"]
    ]
    raw_lines = []
    for name in ("blocks", "tx_overview", "tx_inputs", "tx_outputs"):
        rng.shuffle(rows := tables[name])
        late_rows = [rows.pop() for _ in range(len(rows) // 25)]
        updated_rows = [
            (*row[:-1], row[-1] + 3 * SATOSHIS_PER_COIN)
            for row in rng.sample(rows + late_rows, 6)
        ]
        raw_lines += [
            (name, to_tsv_line(row))
            for row in late_rows + updated_rows + rng.sample(rows, 4)
        ]
        if name in ("tx_inputs", "tx_outputs"):
            rows += rng.choices(rows, k=40) + [
                (rows[0][0], -1, *rows[0][2:]),
                (rows[1][0], 99, *rows[1][2:]),
            ]
    updated_block = tables["blocks"][0]
    orphaned_txs = rng.sample(tables["tx_overview"], 4)
    raw_lines += [
        (
            "blocks",
            to_tsv_line(
                (*updated_block[:2], to_epoch_seconds("2019-09-09 09:00:00"), 1)
            )
            + "\r",
        )
    ]
    raw_lines += [
        ("tx_overview", to_tsv_line((row[0], 404, *row[2:], "extra")))
        for row in orphaned_txs
    ]
    malformed = [
        None,
        "",
        "\r",
        "1\t2",
        "-1\t2\t3\t4\t5\t6",
        "1\t2\t3\t4\n\t5\t6",
        "1\t\t\t\t\t",
        "١\t2\t3\t4\t5\t6",
    ]
    raw_lines += [(name, raw) for name in (*tables, "Blocks") for raw in malformed]

    days = [date(2010, 8, 1) + timedelta(days=n) for n in range(0, 2_650, 2)]
    quotes = [
        make_price_row(day, rng.choice([None, *3 * [round(rng.uniform(1, 900), 6)]]))
        for day in days
        if day.year != 2012
    ]
    price_lines = [
        "Date,Open,High,Low,Close,Adj Close",
        None,
        "",
        "2012-02-30,1,1,1,1,1,1",
        "2012-9-01,1,1,1,1,1",
    ]
    for day in rng.choices(days, k=500):
        price_lines.append(
            f"{day},1.5,x,,2.,{rng.choice(['null', '1e3', '12.25', '7'])},3\r"
        )
    labels = [
        "dice",
        " DICE ",
        "Theft",
        "pool",
        "exchange",
        "WECHSELBÜRO",
        "wechselbüro",
        "\tpool",
        "",
        "  ",
        None,
    ]
    times = [
        None,
        datetime(2011, 1, 1),
        datetime(2017, 8, 1),
        datetime(2017, 8, 1, 0, 0, 0, 1),
    ]
    reports = [
        (address, rng.choice(labels))
        for address in (5, 5, 9_999, *rng.choices(addresses[:60], k=50))
    ]
    reports += [(address, " THEFT") for address in addresses[100:104]]
    return {
        **tables,
        "price_book": quotes + rng.sample(quotes, 20),
        "address_book": [
            (address, label, None, rng.choice(times), None)
            for address, label in reports
        ],
        "dump_lines": dump_lines(*raw_lines),
        "price_lines": list(enumerate(price_lines)),
    }
