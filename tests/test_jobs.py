"""Tests for batch job outputs, input validation and failure recovery."""

from functools import partial

import pytest

from coinshoal.cli import main
from coinshoal.functions.literals import create_local_df
from coinshoal.jobs import accounts, build, deliveries, network, storage
from coinshoal.jobs.backfill import backfill, summarize_backfill, get_stage_stores
from coinshoal.jobs.classify import (
    get_classified_store,
    classify_years,
    load_model,
    refit_revised_years,
)
from coinshoal.jobs.condense import aggregate_ledger
from coinshoal.operators.condense import CORRECTED, PUBLISHED, condense
from coinshoal.operators.graph.fluid import FluidSettings
from coinshoal.plans.steps import transactions
from coinshoal.sources.inbox import Inbox
from coinshoal.sources.schemas import DUMP_KEYS
from coinshoal.sources.store import (
    SettingsMismatchError,
    Store,
    YearsAlreadyStoredError,
)
from coinshoal.sources.tables import read_ledger, read_legs, read_table
from tests.comparing import assert_rows
from tests.ledgers import (
    SATOSHIS_PER_COIN,
    to_tsv_line,
    dump_lines,
    to_epoch_seconds,
    make_price_row,
    table,
    worked_example,
)


@pytest.fixture
def ledger(spark, worked_dir):
    return read_ledger(spark, worked_dir)


@pytest.fixture
def prices(spark, worked_dir):
    return read_table(spark, worked_dir, "price_book")


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_cli_pipeline_from_dumps_to_classification(spark, tmp_path, run, capsys):
    tables = worked_example()
    for name in DUMP_KEYS:
        (tmp_path / name).write_text(
            "".join(f"{to_tsv_line(row)}\n" for row in tables[name])
        )
    (tmp_path / "prices").write_text(
        "".join(
            to_tsv_line(row).replace("\t", ",") + "\n" for row in tables["price_book"]
        )
    )
    stages = [
        "build-inputs --blocks @blocks --overview @tx_overview --inputs @tx_inputs --target @in --years 2010 2011",
        "build-outputs --blocks @blocks --overview @tx_overview --outputs @tx_outputs --target @out",
        "condense --inputs @in --outputs @out --prices @prices --target @tx",
        'classify --source @tx --target @classes --years 2011 --starts {"2011":[9,-20]}',
    ]
    for stage in stages:
        run(stage)
        with pytest.raises(YearsAlreadyStoredError):
            run(stage)
    with pytest.raises(FileNotFoundError, match="2012"):
        run(
            "condense --inputs @in --outputs @out --prices @prices --target @tx --years 2012"
        )

    assert Store(spark, f"{tmp_path}/tx").years() == [2010, 2011]
    classified_df = (
        Store(spark, f"{tmp_path}/classes/transactions")
        .read()
        .select("tx_id", "usd", "class_name")
    )
    assert_rows(
        classified_df,
        [
            (3, 1.9804, "Salmon"),
            (4, 2.0, "Salmon"),
            (5, 0.0, "Salmon"),
            (7, -27.0, "Minnow"),
        ],
    )
    assert load_model(spark, f"{tmp_path}/classes").centroids == {
        2011: pytest.approx([-27.0, 1.3268])
    }
    first_iteration_df = (
        Store(spark, f"{tmp_path}/classes/trace").read().filter("iteration = 0")
    )
    assert_rows(
        first_iteration_df,
        [(2011, 0, 0, -20.0, -27.0, 1), (2011, 0, 1, 9.0, 1.3268, 3)],
    )

    capsys.readouterr()
    run("show --source @tx --year 2010")
    assert "1.25" in capsys.readouterr().out


def test_cli_pipeline_from_legs_to_report(spark, worked_dir, tmp_path, run):
    run(f"graph --data {worked_dir} --target @graph")
    run('communities --graph @graph --target @split --settings {"k":1}')
    run(
        f"report --data {worked_dir} --graph @graph --communities @split --target @report"
    )

    expected_edges = [(10, 11, 1), (11, 13, 1), (13, 15, 1), (15, 16, 1), (18, 19, 1)]
    assert_rows(network.read_edges(spark, f"{tmp_path}/graph"), expected_edges)
    run_summary = spark.read.parquet(f"{tmp_path}/split/run").first()
    assert (
        run_summary.k == 1 and run_summary.n_sweeps > 1 and run_summary.stopped_changing
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report/report").filter("user_id IN (11, 13)"),
        [
            (11, 10, 0, 1, 2, 3, 11, 2, 3, [], ["dice"]),
            (13, 10, 0, 2, 2, 2, 13, 2, 2, ["dice"], []),
        ],
    )
    addresses_df = spark.read.parquet(f"{tmp_path}/report/addresses").filter(
        "user_id = 11"
    )
    assert_rows(addresses_df, [(11, 11, 2), (12, 11, 2), (17, 11, 1)])
    with pytest.raises(FileExistsError):
        run(f"graph --data {worked_dir} --target @graph")


def test_cli_lists_and_runs_plans(spark, worked_dir, tmp_path, run, capsys):
    run("plans")
    assert "rich_list" in capsys.readouterr().out
    run(
        f'run --plan rich_list --data {worked_dir} --output @richest --options {{"n":1}}'
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/richest").filter("year = 2009"),
        [(2009, 10, 1, 50 * SATOSHIS_PER_COIN)],
    )


def test_backfill_resumes_after_interruptions_and_skips_complete_years(
    spark, ledger, prices, tmp_path, power_cut
):
    run_backfill = partial(backfill, ledger, prices, str(tmp_path))
    stores = get_stage_stores(spark, str(tmp_path))
    assert not run_backfill(years_per_step=2, max_steps=1)
    assert stores["inputs"].complete_years() == [2009, 2010]
    first_step_files = stores["inputs"].read().inputFiles()

    with power_cut("classified/transactions"):
        run_backfill()
    assert (
        stores["classified"].unused_folders()
        and not stores["classified"].complete_years()
    )

    assert run_backfill()
    assert stores["inputs"].read([2009, 2010]).inputFiles() == first_step_files
    assert_rows(
        summarize_backfill(spark, str(tmp_path)),
        [
            (2009, 0, 1, 0, 0.0, 0),
            (2010, 1, 2, 1, 1.25, 1),
            (2011, 9, 7, 4, -23.0196, 3),
            (2012, 1, 2, 1, 130.0, 1),
        ],
    )
    files_before = sorted(tmp_path.rglob("*"))
    assert run_backfill() and sorted(tmp_path.rglob("*")) == files_before


@pytest.fixture
def fragmented(spark, small_dir, tmp_path):
    store = Store(spark, f"{tmp_path}/small")
    store.add(
        transactions(spark, small_dir).repartition(4), [2016, 2017], rebalance=False
    )
    return store


def test_in_place_compaction_preserves_data_after_crash(
    spark, fragmented, tmp_path, power_cut
):
    compact = partial(storage.compact_years, spark, *[f"{tmp_path}/small"] * 2, [2017])
    before_df = fragmented.read()
    with power_cut("small"):
        compact()
    assert fragmented.read().inputFiles() == before_df.inputFiles()
    assert_rows(compact().select("year", "files_before", "files_after"), [(2017, 4, 1)])
    assert_rows(fragmented.read(), before_df)


def test_compaction_splits_large_partitions_and_profile_reports_sizes(
    spark, fragmented, tmp_path
):
    def file_sizes(store_name: str, year: int) -> list[int]:
        return [
            part.stat().st_size
            for part in tmp_path.glob(f"{store_name}/year={year}/*/part-*")
        ]

    storage.compact_years(
        spark,
        f"{tmp_path}/small",
        f"{tmp_path}/large",
        file_bytes=sum(file_sizes("small", 2017)) - 1,
    )
    assert (len(file_sizes("large", 2016)), len(file_sizes("large", 2017))) == (1, 2)
    sizes_by_year = {
        "2016": file_sizes("large", 2016),
        "2017": file_sizes("large", 2017),
    }
    expected = [
        (name, len(sizes), sum(sizes))
        for name, sizes in {
            **sizes_by_year,
            "total": sizes_by_year["2016"] + sizes_by_year["2017"],
        }.items()
    ]
    assert_rows(
        storage.profile_storage(spark, f"{tmp_path}/large").drop("n_tx"), expected
    )


def test_quarter_filter_prunes_other_partitions(spark, worked_dir, tmp_path):
    partitioned_df = storage.store_by_quarter(
        transactions(spark, worked_dir), str(tmp_path)
    )
    for part in tmp_path.glob("year=*/quarter=[34]/*/part-*"):
        part.write_text("made unreadable for the test")
    assert_rows(
        partitioned_df.filter("year = 2011 AND quarter = 1").select("tx_id"), [(3,)]
    )


def test_merge_delivery_is_incremental_and_idempotent(
    spark, ledger, prices, tmp_path, power_cut
):
    target = f"{tmp_path}/tx"
    inbox_path = f"{tmp_path}/inbox"
    aggregate_ledger(ledger, prices, target)
    store = Store(spark, target)
    unaffected_files = store.read([2010]).inputFiles()

    def merge(delivery_no: int, *lines: tuple[str, str]):
        delivery_df = table(
            spark, "dump_lines", dump_lines(*lines, first_id=100 * delivery_no)
        )
        return deliveries.merge_delivery(
            ledger, prices, delivery_df, delivery_no, inbox_path, target
        )

    first_delivery = [
        ("blocks", f"99\tlate\t{to_epoch_seconds('2014-01-01 00:00:00')}\t1"),
        ("blocks", f"6\tmoved\t{to_epoch_seconds('2013-10-01 00:00:00')}\t1"),
        ("tx_outputs", f"2\t0\t11\t{20 * SATOSHIS_PER_COIN}"),
        ("tx_overview", "5\t404\t1\t2"),
        ("tx_inputs", "cut short"),  # Synthetic malformed line
    ]
    with power_cut("tx"):
        merge(1, *first_delivery)
    assert_rows(
        merge(1, *first_delivery), [(5, "deleted"), (6, "updated"), (8, "inserted")]
    )
    version_before = store.version
    assert merge(1, *first_delivery).isEmpty() and store.version == version_before

    assert_rows(
        merge(2, ("tx_outputs", "8\t0\t20\t1"), ("tx_outputs", "8\t0\t21\t1")),
        [(8, "updated")],
    )
    expected = [
        (2, 2010, "11"),
        (3, 2011, "13,14"),
        (4, 2011, "15"),
        (6, 2013, ""),
        (7, 2011, ""),
        (8, 2014, "21"),
    ]
    assert_rows(store.read().select("tx_id", "year", "out_addrs"), expected)
    assert store.read([2010]).inputFiles() == unaffected_files
    assert_rows(
        Inbox(spark, inbox_path).rejected().select("line_id", "reason"),
        [(104, "short")],
    )


def test_repricing_rewrites_only_years_with_a_new_price(
    spark, ledger, tmp_path, power_cut
):
    target = f"{tmp_path}/tx"
    prices_path = f"{tmp_path}/book"
    price_rows = [
        make_price_row("2010-08-15", 0.0625),
        make_price_row("2011-12-31", 0.0),
        make_price_row("2013-01-01", 13.0),
    ]
    lines_df = table(
        spark,
        "price_lines",
        [(1, "2011-12-31,1,1,1,1,2.5,1"), (2, "2010-08-15,1,1,1,1,0.0625,1")],
    )
    reprice = partial(deliveries.reprice_years, lines_df, prices_path, target)
    store = Store(spark, target)
    with pytest.raises(FileNotFoundError):
        reprice()
    aggregate_ledger(
        ledger,
        deliveries.store_prices(table(spark, "price_book", price_rows), prices_path),
        target,
    )
    unaffected_files = store.read([2010, 2012]).inputFiles()

    with power_cut("tx"):
        reprice()
    repriced_df = reprice().select(
        "tx_id", "old_price", "new_price", "old_usd", "new_usd"
    )
    assert_rows(
        repriced_df,
        [(4, 0.0, 2.5, 0.0, 20.0), (5, 0.0, 2.5, 0.0, 0.0), (7, 0.0, 2.5, 0.0, -15.0)],
    )
    assert_rows(
        store.read(),
        condense(ledger, deliveries.get_price_store(spark, prices_path).read()),
    )
    assert store.read([2010, 2012]).inputFiles() == unaffected_files
    assert reprice().isEmpty()


def test_merge_users_is_idempotent(spark, worked_dir, tmp_path, power_cut):
    (inputs_df, outputs_df), graph_path = (
        read_legs(spark, worked_dir),
        f"{tmp_path}/graph",
    )
    network.build_users(inputs_df, outputs_df, graph_path)
    delivery = dump_lines(
        ("tx_inputs", "3\t0\t1\t0\t14\t5"),
        ("tx_inputs", "8\t1\t1\t0\t2\t5"),
        ("tx_outputs", "8\t1\t30\t5"),
    )
    merge = partial(
        deliveries.merge_users,
        inputs_df,
        table(spark, "dump_lines", delivery),
        1,
        f"{tmp_path}/inbox",
        graph_path,
    )
    clusters = [{2, 18}, {10}, {11, 12, 13, 14, 17}, {15}, {16}, {19}, {30}]

    with power_cut("graph/users"):
        merge()
    for _ in range(2):
        assert_rows(
            merge(),
            [
                (address, min(cluster), len(cluster))
                for cluster in clusters
                for address in cluster
            ],
        )
    assert_rows(
        Store(spark, f"{graph_path}/replaced_users").read(), [(13, 11, 1), (18, 2, 1)]
    )
    with pytest.raises(ValueError, match="run merge-graph"):
        network.read_edges(spark, graph_path)
    edges_df = deliveries.merge_graph(
        inputs_df,
        outputs_df,
        table(spark, "dump_lines", delivery),
        1,
        f"{tmp_path}/inbox",
        graph_path,
    )
    assert_rows(
        edges_df, [(10, 11, 1), (11, 15, 1), (15, 16, 1), (2, 19, 1), (2, 30, 1)]
    )


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_merge_delivery_is_order_independent(spark, ledger, prices, tmp_path, order):
    payloads = {1: ["2\t0\t40\t1", "4\t1\t41\t1"], 2: ["2\t0\t42\t1"]}
    aggregate_ledger(ledger, prices, f"{tmp_path}/tx")

    def merge(payload_id: int, delivery_no: int) -> None:
        delivery = dump_lines(
            *(("tx_outputs", line) for line in payloads[payload_id]),
            first_id=100 * payload_id,
        )
        args = (
            table(spark, "dump_lines", delivery),
            delivery_no,
            f"{tmp_path}/inbox",
            f"{tmp_path}/tx",
        )
        deliveries.merge_delivery(ledger, prices, *args)

    for delivery_no in order:
        merge(delivery_no, delivery_no)
    with pytest.raises(ValueError, match="other lines"):
        merge(*order)
    merged_df = Store(spark, f"{tmp_path}/tx").read().filter("tx_id IN (2, 4)")
    assert_rows(merged_df.select("tx_id", "out_addrs"), [(2, "42"), (4, "41")])


def test_merges_enforce_stored_valuation_and_time_zone(spark, ledger, prices, tmp_path):
    target = f"{tmp_path}/tx"
    prices_path = f"{tmp_path}/book"
    aggregate_ledger(
        ledger,
        deliveries.store_prices(prices, prices_path),
        f"{tmp_path}/first",
        None,
        CORRECTED,
        "Asia/Tokyo",
    )
    storage.compact_years(spark, f"{tmp_path}/first", target)
    files_before = Store(spark, target).read().inputFiles()
    # In Asia/Tokyo, this block's timestamp falls in the following year.
    redelivered_df = table(
        spark,
        "dump_lines",
        dump_lines(("blocks", to_tsv_line(worked_example()["blocks"][4]))),
    )
    merge = partial(
        deliveries.merge_delivery,
        ledger,
        prices,
        redelivered_df,
        1,
        f"{tmp_path}/inbox",
        target,
    )
    reprice = partial(
        deliveries.reprice_years, table(spark, "price_lines", []), prices_path, target
    )

    for job, mismatched_settings in (
        (merge, {"zone": "UTC"}),
        (merge, {"valuation": PUBLISHED}),
        (reprice, {"valuation": PUBLISHED}),
    ):
        with pytest.raises(SettingsMismatchError):
            job(**mismatched_settings)
    assert merge().isEmpty() and reprice().isEmpty()
    assert Store(spark, target).read().inputFiles() == files_before


def test_refits_only_revised_years(spark, ledger, prices, tmp_path, power_cut, run):
    source = f"{tmp_path}/tx"
    target = f"{tmp_path}/classes"
    aggregate_ledger(ledger, prices, source)
    classify_years(spark, source, target)
    unaffected_files = get_classified_store(spark, target).read([2010]).inputFiles()

    # 2010 is only compacted, a value changes in 2011, and the only 2012 transaction moves to 2013.
    lines = dump_lines(
        ("tx_inputs", f"5\t0\t4\t0\t15\t{9 * SATOSHIS_PER_COIN}"),
        ("blocks", f"6\tx\t{to_epoch_seconds('2013-10-01 00:00:00')}\t1"),
    )
    deliveries.merge_delivery(
        ledger,
        prices,
        table(spark, "dump_lines", lines),
        1,
        f"{tmp_path}/inbox",
        source,
    )
    storage.compact_years(spark, source, source, [2010])
    with power_cut("classes/transactions"):
        refit_revised_years(spark, source, target)
    assert refit_revised_years(spark, source, target) == [2011, 2012, 2013]

    classify_years(spark, source, f"{tmp_path}/rebuilt")
    for name in ("transactions", "models", "trace"):
        assert_rows(
            Store(spark, f"{target}/{name}").read(),
            Store(spark, f"{tmp_path}/rebuilt/{name}").read(),
        )
    files_before = sorted(tmp_path.rglob("*"))
    assert (
        refit_revised_years(spark, source, target) == []
        and sorted(tmp_path.rglob("*")) == files_before
    )
    assert (
        get_classified_store(spark, target).read([2010]).inputFiles()
        == unaffected_files
    )
    run("retire --store @classes/transactions")
    assert_rows(
        spark.read.parquet(f"{target}/transactions/year=2011").select("tx_id"),
        [(3,), (4,), (5,), (7,)],
    )


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_merge_graph_is_order_independent(spark, tmp_path, power_cut, order):
    def make_legs(*pairs: tuple[int, int]) -> list[tuple]:
        return [(tx_id, seq, address, 1) for seq, (tx_id, address) in enumerate(pairs)]

    # Transaction 1 pays users 2 and 3, transaction 2 is a transfer between them, and transaction 4 has no sender yet.
    inputs_df = table(
        spark,
        "tx_inputs",
        [
            (*leg[:2], 0, 0, *leg[2:])
            for leg in make_legs((1, 1), (2, 3), (3, 3), (5, 2))
        ],
    )
    outputs_df = table(
        spark, "tx_outputs", make_legs((1, 2), (1, 3), (2, 2), (3, 4), (4, 4), (5, 4))
    )
    payloads = {
        1: [
            ("tx_inputs", "9\t0\t0\t0\t2\t1"),
            ("tx_outputs", "9\t0\t5\t1"),
            ("tx_outputs", "3\t3\t4\t7"),
        ],
        2: [("tx_inputs", "9\t1\t0\t0\t3\t1"), ("tx_inputs", "4\t0\t0\t0\t1\t1")],
    }
    graph_path = f"{tmp_path}/graph"
    network.build_user_graph(inputs_df, outputs_df, graph_path)

    def merge(delivery_no: int):
        lines_df = table(
            spark,
            "dump_lines",
            dump_lines(*payloads[delivery_no], first_id=100 * delivery_no),
        )
        return deliveries.merge_graph(
            inputs_df,
            outputs_df,
            lines_df,
            delivery_no,
            f"{tmp_path}/inbox",
            graph_path,
        )

    with power_cut("graph/users"):
        merge(order[0])
    for delivery_no in order[::-1]:
        assert_rows(merge(delivery_no), [(1, 2, 1), (1, 4, 1), (2, 4, 2), (2, 5, 1)])
    members_df = network.detect_communities(
        spark, graph_path, f"{tmp_path}/split", FluidSettings()
    )
    assert_rows(
        members_df.select("user_id", "component_id"), [(1, 1), (2, 1), (4, 1), (5, 1)]
    )


@pytest.mark.parametrize("max_listed", [1, 100])
def test_read_statements_filters_by_requested_users(
    spark, ledger, prices, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(accounts, "_MAX_LISTED_USERS", max_listed)
    users_df = network.build_users(
        ledger.tx_inputs, ledger.tx_outputs, f"{tmp_path}/graph"
    )
    accounts.write_statements(ledger, users_df, prices, f"{tmp_path}/statements")
    requested_users_df = create_local_df(
        spark, [(10,), (10,), (19,), (404,), (None,)], "user_id bigint"
    )
    statements_df = accounts.read_statements(
        f"{tmp_path}/statements", requested_users_df
    )
    assert_rows(statements_df.select("user_id", "tx_id"), [(10, 1), (10, 2), (19, 8)])
