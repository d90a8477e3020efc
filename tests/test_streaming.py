"""Tests for streaming jobs across micro-batches, crashes and restarts."""

import itertools
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameReader

from coinshoal.operators.kmeans import Fit, model_table
from coinshoal.sources import id_ranges
from coinshoal.sources.inbox import Inbox
from coinshoal.sources.store import Store
from coinshoal.sources.tables import read_ledger, read_table, read_tables
from coinshoal.streaming import alerts, condense, ingest, totals
from coinshoal.streaming.feeds import read_feed
from tests.comparing import assert_rows
from tests.ledgers import (
    SATOSHIS_PER_COIN,
    dump_lines,
    table,
    worked_example,
    write_rows,
)

TABLES = worked_example()
INPUTS = TABLES["tx_inputs"]
OUTPUTS = TABLES["tx_outputs"]


class FileStreamSources:
    """Per-table source directories that tests write Parquet files to and read as streams."""

    def __init__(self, spark, root):
        self._spark = spark
        self._root = root
        self._file_numbers = itertools.count()

    def deliver(self, **rows_by_table: list[tuple]) -> None:
        for name, rows in rows_by_table.items():
            write_rows(
                self._root / name / f"{next(self._file_numbers)}.parquet", name, rows
            )

    def __getitem__(self, name: str):
        return read_feed(self._spark, str(self._root / name), name)


@pytest.fixture
def feeds(spark, tmp_path):
    return FileStreamSources(spark, tmp_path / "feeds")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_ingest_writes_each_line_exactly_once(spark, feeds, target, power_cut):
    def run_stream():
        ingest.ingest_dumps(feeds["dump_lines"], target).awaitTermination()

    # The truncated line is synthetic test data.
    lines = [("tx_outputs", "1\t0\t\t5"), ("blocks", "1\tcut")]
    feeds.deliver(dump_lines=dump_lines(*lines))
    with power_cut("quarantine"):
        run_stream()
    feeds.deliver(dump_lines=dump_lines(*lines, first_id=3))
    run_stream()
    inbox = Inbox(spark, target)
    assert_rows(
        inbox.accepted().tx_outputs.drop("received_at"),
        [(1, 1, 0, None, 5, 0), (3, 1, 0, None, 5, 1)],
    )
    assert_rows(
        inbox.rejected().select("line_id", "reason"), [(2, "short"), (4, "short")]
    )


def test_transactions_are_buffered_until_complete_and_written_once(
    spark, worked_dir, feeds, target, power_cut
):
    static_dfs = read_tables(spark, worked_dir, "tx_overview", "blocks", "price_book")

    def run_stream():
        condense.condense_stream(
            feeds["tx_inputs"], feeds["tx_outputs"], *static_dfs, target
        ).awaitTermination()
        return condense.transaction_store(spark, target).read().select("tx_id", "usd")

    first_inputs = [row for row in INPUTS if row[1] == 0]
    feeds.deliver(
        tx_inputs=first_inputs * 2 + [(3, 2, 0, 0, 77, SATOSHIS_PER_COIN)],
        tx_outputs=OUTPUTS,
    )
    assert_rows(run_stream(), [(2, 1.25), (5, 0.0), (6, 130.0)])

    feeds.deliver(tx_inputs=INPUTS, tx_outputs=OUTPUTS[:3])
    with power_cut("waiting"):
        run_stream()
    assert_rows(
        run_stream(),
        [(2, 1.25), (3, 1.9804), (4, 2.0), (5, 0.0), (6, 130.0), (7, -27.0)],
    )
    assert Store(spark, f"{target}/waiting").read().isEmpty()


def test_daily_totals_include_late_rows_and_ignore_duplicates(
    spark, worked_dir, feeds, target, power_cut
):
    static_dfs = read_tables(spark, worked_dir, "tx_overview", "blocks")

    def run_stream():
        totals.track_daily_activity(
            feeds["tx_outputs"], *static_dfs, target
        ).awaitTermination()
        return totals.activity_table(spark, target).read()

    feeds.deliver(tx_outputs=[(6, 0, 16, 4), (8, 0, 19, 1)])
    assert_rows(run_stream(), [(date(2012, 10, 1), 1, 4, 4, 0)])
    feeds.deliver(tx_outputs=[(6, 0, 16, 4), (6, 1, None, 6), (1, 0, 10, 50)])
    with power_cut("days"):
        run_stream()
    assert_rows(
        run_stream(),
        [(date(2009, 1, 3), 1, 50, 50, 50), (date(2012, 10, 1), 2, 10, 6, 0)],
    )


def test_balances_update_from_input_and_output_streams(spark, feeds, target):
    def run_stream():
        totals.track_balances(
            feeds["tx_inputs"], feeds["tx_outputs"], target
        ).awaitTermination()
        return totals.balance_table(spark, target).read()

    feeds.deliver(
        tx_inputs=[(2, 0, 1, 0, 10, 50)], tx_outputs=[(2, 0, 11, 20), (2, 1, None, 30)]
    )
    assert_rows(run_stream(), [(10, 0, 50, -50, 1), (11, 20, 0, 20, 1)])
    feeds.deliver(tx_inputs=[(2, 0, 1, 0, 10, 50)], tx_outputs=[(1, 0, 10, 50)])
    assert_rows(run_stream(), [(10, 50, 50, 0, 2), (11, 20, 0, 20, 1)])


def test_large_transaction_alerts_use_previous_year_model(
    spark, worked_dir, tmp_path, feeds, target, power_cut
):
    fits = [
        Fit.starting_at(2010, [-9, -5, 0, 1.98, 2.0]),
        Fit.starting_at(2011, [1, 2, 3, 4]),
    ]
    Store(spark, f"{tmp_path}/models").add(model_table(spark, fits))

    def run_stream():
        ledger = replace(
            read_ledger(spark, worked_dir), tx_overview=feeds["tx_overview"]
        )
        prices_df = read_table(spark, worked_dir, "price_book")
        alerts.watch_big_fish(
            ledger, prices_df, str(tmp_path), target
        ).awaitTermination()

    feeds.deliver(tx_overview=TABLES["tx_overview"][:4])
    with power_cut("alerts"):
        run_stream()
    feeds.deliver(tx_overview=TABLES["tx_overview"][4:])
    run_stream()
    assert_rows(
        alerts.alert_store(spark, target).read(), [(4, 2011, 9, 2, 14, 2.0, 2.0)]
    )


def test_address_label_is_effective_from_report_time_inclusive(
    spark, worked_dir, feeds, target
):
    block_time = datetime(2010, 8, 15, 12)
    reports = [
        ("Dice", block_time),
        ("dice ", datetime(2020, 1, 1)),
        ("pool", block_time.replace(microsecond=1)),
    ]
    reports += [("theft", None), ("theft", datetime(2020, 1, 1)), (" ", None)]
    labels_df = table(
        spark,
        "address_book",
        [(11, label, None, reported_at, None) for label, reported_at in reports],
    )
    static_dfs = read_tables(spark, worked_dir, "tx_overview", "blocks")
    for _ in range(2):
        feeds.deliver(tx_outputs=OUTPUTS * 2)
        alerts.watch_labelled_payments(
            feeds["tx_outputs"], *static_dfs, labels_df, target
        ).awaitTermination()
        alerts_df = alerts.alert_store(spark, target).read()
        assert_rows(
            alerts_df.select("tx_id", "seq", "addr_label"),
            [(2, 0, "dice"), (2, 0, "theft")],
        )


@pytest.mark.parametrize(
    "job", ["condense", "activity", "balances", "payments", "big fish"]
)
def test_small_micro_batch_skips_files_of_unrelated_transactions(
    spark, worked_dir, tmp_path, feeds, target, monkeypatch, job
):
    monkeypatch.setattr(id_ranges, "ROWS_PER_FILE", 1)
    overview_df, blocks_df, prices_df = read_tables(
        spark, worked_dir, "tx_overview", "blocks", "price_book"
    )
    labels_df = table(
        spark,
        "address_book",
        [(address, "dice", None, None, None) for address in (11, 16)],
    )
    Store(spark, f"{tmp_path}/models").add(
        model_table(spark, [Fit.starting_at(2011, [1, 2, 3, 4, 5])])
    )

    def write_batch(*tx_ids: int) -> None:
        # Only the first input of each transaction arrives, so transaction 3 stays pending.
        tables = {
            "tx_inputs": [row for row in INPUTS if row[1] == 0],
            "tx_outputs": OUTPUTS,
            "tx_overview": TABLES["tx_overview"],
        }
        feeds.deliver(
            **{
                name: [row for row in rows if row[0] in tx_ids]
                for name, rows in tables.items()
            }
        )

    write_batch(2, 3)
    inputs_df = feeds["tx_inputs"]
    outputs_df = feeds["tx_outputs"]
    streaming_ledger = replace(
        read_ledger(spark, worked_dir), tx_overview=feeds["tx_overview"]
    )
    start_query, *args = {
        "condense": (
            condense.condense_stream,
            inputs_df,
            outputs_df,
            overview_df,
            blocks_df,
            prices_df,
        ),
        "activity": (totals.track_daily_activity, outputs_df, overview_df, blocks_df),
        "balances": (totals.track_balances, inputs_df, outputs_df),
        "payments": (
            alerts.watch_labelled_payments,
            outputs_df,
            overview_df,
            blocks_df,
            labels_df,
        ),
        "big fish": (alerts.watch_big_fish, streaming_ledger, prices_df, str(tmp_path)),
    }[job]

    query = start_query(*args, target, interval="100 milliseconds")
    opened_paths = set()
    read_parquet = DataFrameReader.parquet
    try:
        query.processAllAvailable()
        # Each batch's output is scanned once for statistics by the next batch, so run an empty batch in between.
        write_batch()
        query.processAllAvailable()
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameReader,
                "parquet",
                lambda reader, *paths: opened_paths.update(paths)
                or read_parquet(reader, *paths),
            )
            write_batch(6)
            query.processAllAvailable()
        assert not query.lastProgress.stateOperators
    finally:
        query.stop()
    persistent_paths = [path for path in opened_paths if "/step-" not in path]
    assert opened_paths and all(
        row.tx_id == 6
        for path in persistent_paths
        for row in spark.read.parquet(path).collect()
    )
