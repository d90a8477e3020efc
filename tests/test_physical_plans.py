"""Check shuffles, pruning and pushdown in the most heavily used query plans."""

import re

import pytest

from coinshoal.functions.literals import create_local_df
from coinshoal.jobs.build import store_inputs
from coinshoal.jobs.classify import classify_years
from coinshoal.operators.legs import union_legs, summarise_legs
from coinshoal.operators.users import address_usage
from coinshoal.plans import ledger, market
from coinshoal.plans.steps import store_transactions, transactions
from coinshoal.sources.tables import read_legs, read_tables
from tests.comparing import physical_plan


def get_physical_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_legs_are_summarised_in_one_shuffle(spark, medium_dir):
    assert (
        get_physical_operators(
            summarise_legs(union_legs(*read_legs(spark, medium_dir)))
        ).count("Exchange")
        == 1
    )


def test_transaction_aggregation_avoids_python_udfs_and_non_equi_joins(
    spark, medium_dir
):
    operators = get_physical_operators(transactions(spark, medium_dir))
    assert "Window" in operators and not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]


def test_report_prunes_unused_columns_and_aggregates(spark, medium_dir):
    plan = physical_plan(market.compare_totals(spark, medium_dir))
    assert "adj_close" in plan and not re.search(
        "prev_tx_id|block_hash|open_usd|out_addrs", plan
    )


def test_prefix_upper_bound_is_pushed_down_to_every_scan(spark, medium_dir):
    pushed_filters = re.findall(
        "PushedFilters: .*", physical_plan(ledger.ledger_prefix(spark, medium_dir, 100))
    )
    assert len(pushed_filters) >= 3 and all(
        "LessThanOrEqual(tx_id" in filters for filters in pushed_filters
    )


def find_plan_nodes(node, node_name: str) -> list:
    """Recursively find all logical plan nodes with the given name."""
    children = (node.children().apply(i) for i in range(node.children().size()))
    return [node] * (node.nodeName() == node_name) + [
        match for child in children for match in find_plan_nodes(child, node_name)
    ]


@pytest.mark.parametrize(
    "plan",
    [ledger.condense_one_year, ledger.preview_transactions, market.compare_totals],
)
def test_transactions_are_filtered_before_netting_legs(spark, small_dir, plan):
    df = plan(spark, small_dir)
    scans = [
        scan
        for scan in physical_plan(df).split("\n\n")
        if re.search(r"tx_(in|out)puts\.parquet", scan)
    ]
    assert scans and all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(tx_id", scan) for scan in scans
    )
    window_plans = [
        node.toString()
        for node in find_plan_nodes(df._jdf.queryExecution().optimizedPlan(), "Window")
    ]
    assert [
        window_plan.count("LeftSemi")
        for window_plan in window_plans
        if "is_input" in window_plan
    ] == [2]


def test_address_usage_filters_legs_before_aggregating_for_few_users(spark, small_dir):
    users_df = create_local_df(spark, [(1, 1)], "addr_id bigint, user_id bigint")
    plan = (
        address_usage(*read_legs(spark, small_dir), users_df, few_users=True)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert find_plan_nodes(plan, "Aggregate")[-1].toString().count("LeftSemi") == 2


@pytest.fixture
def written(spark, monkeypatch):
    """Capture every DataFrame whose ``write`` property is accessed after fixture setup."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


def test_dated_legs_are_stored_with_two_shuffles(
    spark, small_dir, tmp_path, settings, written
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        store_inputs(
            *read_tables(spark, small_dir, "tx_inputs", "tx_overview", "blocks"),
            str(tmp_path)
        )
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*value_sat", physical_plan(written[-1])
                )
            )
            == 2
        )


def test_classified_transactions_are_stored_without_a_shuffle(
    spark, worked_dir, tmp_path, written
):
    classify_years(spark, store_transactions(spark, worked_dir), str(tmp_path))
    (classified_df,) = (
        df for df in written if {"tx_id", "class_name"} <= set(df.columns)
    )
    assert "Exchange" not in get_physical_operators(classified_df)
