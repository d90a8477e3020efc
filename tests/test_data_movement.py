"""Check that large tables are not shuffled, sorted or written unnecessarily."""

import re

import pytest

from coinshoal.functions.literals import create_local_df
from coinshoal.jobs import deliveries, network
from coinshoal.operators import communities, lineage, skew, users
from coinshoal.operators.graph import components, fluid
from coinshoal.operators.labels import label_users
from coinshoal.sources import scratch, tables
from coinshoal.streaming import condense, feeds
from tests.comparing import assert_rows, physical_plan, rows

YEARLY_MEMBERSHIP_SCHEMA = (
    "year int, user_id bigint, component_id bigint, community int"
)


@pytest.fixture
def plans(spark, settings, monkeypatch):
    """Capture the physical plan of every DataFrame write, with automatic broadcast joins disabled."""
    captured, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured.append(physical_plan(df)) or get_writer(df)),
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield captured


def count_sorts(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE))


def test_sweeps_write_only_deltas_and_compaction_preserves_results(spark, monkeypatch):
    edges = spark.range(300).selectExpr(
        "id AS src_user", "300 + id * id % 41 AS dst_user"
    )
    edges = edges.union(spark.range(299).selectExpr("id", "id + 1"))
    fluid_settings = fluid.FluidSettings(
        k=3, max_sweeps=6, min_settled=0, limit_size=False
    )
    steps, snapshot = [], fluid.snapshot
    monkeypatch.setattr(
        fluid,
        "snapshot",
        lambda df, **metrics: steps.append(snapshot(df, **metrics)) or steps[-1],
    )
    baseline = rows(
        communities.detect_user_communities(edges, None, fluid_settings)[0].members
    )
    assert (
        len(baseline) > 300
        and min(step.n_rows for step in steps if "restless" in step.measures) < 100
    )

    monkeypatch.setattr(fluid, "_MAX_REDRAWS", 1)
    assert (
        rows(
            communities.detect_user_communities(edges, None, fluid_settings)[0].members
        )
        == baseline
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("coinshoal_")
    ]


def test_yearly_overlaps_are_not_sorted_by_community(spark, plans):
    members = [
        (2010, 1, 1, 0),
        (2010, 2, 1, 0),
        (2011, 1, 1, 0),
        (2011, 2, 1, 1),
        (2011, 3, 1, 1),
    ]
    result = lineage.with_yearly_overlap(
        create_local_df(spark, members, YEARLY_MEMBERSHIP_SCHEMA)
    )
    assert count_sorts(physical_plan(result)) == 0
    assert_rows(
        result,
        [
            (*member, overlap)
            for member, overlap in zip(members, [None, None, 1 / 2, 1 / 3, None])
        ],
    )


def test_lineage_sorts_members_only_to_join_consecutive_years(spark, plans):
    lineage.community_lineage(
        create_local_df(
            spark, [(2010, 1, 1, 0), (2011, 1, 1, 0)], YEARLY_MEMBERSHIP_SCHEMA
        )
    )
    assert [
        count_sorts(plan) for plan in plans if "user_id" in plan and "n_shared" in plan
    ] == [2]


def test_compare_memberships_avoids_sort_merge_join(spark, plans):
    base, other = (
        spark.range(4).selectExpr(
            "id user_id", "0L component_id", f"id % {k} community"
        )
        for k in (1, 2)
    )
    result = communities.compare_memberships(base, b=other)
    assert "SortMergeJoin" not in physical_plan(result)
    assert_rows(result, [(user, 0, 0, user % 2, 0.5) for user in range(4)])


@pytest.mark.parametrize("n_outputs", [3, 9_000])
def test_streamed_legs_are_counted_and_netted_in_one_shuffle_each(
    spark, worked_dir, tmp_path, plans, n_outputs
):
    blocks, prices = tables.read_tables(spark, worked_dir, "blocks", "price_book")
    overview_rows = [(1, blocks.first().block_id, 1, n_outputs)]
    overview = create_local_df(
        spark,
        overview_rows,
        "tx_id bigint, block_id bigint, n_inputs int, n_outputs int",
    )
    leg_exprs = "1L AS tx_id", "int(id) AS seq", "id AS addr_id", "5L AS value_sat"
    sources = {
        "tx_inputs": spark.range(1),
        "tx_outputs": spark.range(n_outputs + 1).union(spark.range(2)),
    }
    legs = [
        feeds.replay(ids.selectExpr(*leg_exprs), f"{tmp_path}/{name}", name, 1)
        for name, ids in sources.items()
    ]
    condense.condense_stream(
        *legs, overview, blocks, prices, str(tmp_path)
    ).awaitTermination()
    result = condense.transaction_store(spark, str(tmp_path)).read()
    assert_rows(
        result.select("tx_id", "out_addrs"),
        [(1, ",".join(map(str, range(1, n_outputs))))],
    )
    if n_outputs == 3:
        assert len(re.findall(r"\) Exchange\nInput .*value_sat", "".join(plans))) == 2


def test_apply_per_key_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "HELD_ROWS_PER_TASK", 2_000)
    result = skew.apply_per_key(
        spark.range(60_000),
        "id",
        lambda df: df.selectExpr("spark_partition_id() AS task"),
    )
    assert max(row["count"] for row in result.groupBy("task").count().collect()) < 3_000


@pytest.mark.parametrize("n_outputs", [6, 9_000])
def test_payments_are_deduplicated_and_summed_in_one_sort(spark, plans, n_outputs):
    owners = create_local_df(
        spark, [(0, 0), (1, 1), (2, 1)], "addr_id bigint, user_id bigint"
    )
    inputs = create_local_df(
        spark, [(7, 0), (7, None), (8, None), (None, 0)], "tx_id bigint, addr_id bigint"
    )
    outputs = spark.range(n_outputs).selectExpr(
        "7L AS tx_id", "int(id) AS seq", "id % 3 AS addr_id", "3L AS value_sat"
    )
    unmatched = create_local_df(
        spark,
        [(8, 0, 1, 5), (None, 0, 1, 5)],
        "tx_id bigint, seq int, addr_id bigint, sat bigint",
    )
    payments = users.payments(inputs, outputs.union(outputs).union(unmatched), owners)
    if n_outputs == 6:
        assert count_sorts(physical_plan(payments)) == 1
    assert_rows(payments, [(7, 0, 1, 2 * n_outputs)])


def test_community_flows_avoids_sorting_edges(spark, plans):
    edges = spark.range(1, 5).selectExpr(
        "0L AS src_user", "id AS dst_user", "1L AS n_tx", "id AS value_sat"
    )
    membership = spark.range(5).selectExpr(
        "id AS user_id", "0L AS component_id", "id % 2 AS community"
    )
    flows = communities.community_flows(edges, membership)
    assert count_sorts(physical_plan(flows)) == 0
    assert_rows(flows, [(0, 0, 0, 2, 2, 6), (0, 0, 1, 2, 2, 4)])


def test_vertices_are_not_sorted_by_component(spark, plans):
    edges = spark.range(1, 50, numPartitions=4).selectExpr("0L AS src", "id AS dst")
    result = components.connected_components(edges, spark.range(51))
    assert count_sorts(physical_plan(result)) == 0
    assert_rows(result, [*((vertex, 0, 50) for vertex in range(50)), (50, 50, 1)])


def test_merge_graph_scans_output_amounts_once(spark, worked_dir, tmp_path, plans):
    *legs, lines = tables.read_tables(
        spark, worked_dir, "tx_inputs", "tx_outputs", "dump_lines"
    )
    network.build_user_graph(*legs, f"{tmp_path}/graph")
    plans.clear()
    deliveries.merge_graph(*legs, lines, 1, f"{tmp_path}/inbox", f"{tmp_path}/graph")
    scans = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if "tx_outputs.parquet" in node
    ]
    assert sum("value_sat" in scan for scan in scans) == 1


def test_value_share_avoids_sorting_edges_by_sender(spark, plans):
    shares = users.with_value_share(
        spark.range(4).selectExpr("id div 2 AS src_user", "id AS value_sat")
    )
    assert count_sorts(physical_plan(shares)) == 0
    assert_rows(shares, [(0, 0, 0.0), (0, 1, 1.0), (1, 2, 0.4), (1, 3, 0.6)])


def test_community_spending_avoids_sort_merge_join(spark, plans):
    classified = spark.range(6).selectExpr(
        "id % 3 AS in_addr", "2011 AS year", "'a' AS class_name", "id * 2D AS usd"
    )
    owners = spark.range(4).selectExpr("id AS addr_id", "id div 2 * 2 AS user_id")
    membership = spark.range(0, 4, 2).selectExpr(
        "id AS user_id", "0L AS component_id", "0 AS community"
    )
    spending = communities.summarize_community_spending(classified, owners, membership)
    assert "SortMergeJoin" not in "".join([*plans, physical_plan(spending)])
    assert_rows(spending, [(0, 0, 2011, "a", 6, 2, 30.0, 4.0, 10.0, 100.0)])


@pytest.fixture(params=[[], [3]], ids=["even", "hot"])
def dealings(request, spark, monkeypatch):
    """Return edges, community membership and the expected shuffle count, with and without a hot key.

    The edges include a reciprocal pair, a duplicate and a self-loop. One of the two communities has an isolated user.
    """
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "_sampled_keys", lambda *_: (request.param, 7))
    edges = [(1, 2), (2, 1), (1, 3), (1, 3), (3, 3), (3, 4), (5, 4)]
    membership = spark.range(1, 7).selectExpr(
        "id AS user_id", "1L AS component_id", "int(id div 4) AS community"
    )
    return (
        create_local_df(spark, edges, "src_user bigint, dst_user bigint"),
        membership,
        2 + len(request.param) * 2,
    )


def count_edge_shuffles(plan: str) -> int:
    return len(re.findall(r"\) Exchange\nInput .*\bdst(?:_user)?#", plan))


def test_internal_degrees_shuffle_each_pair_twice_without_sorting(dealings, plans):
    edges, membership, n_shuffles = dealings
    degrees = communities.compute_internal_degrees(edges, membership)
    assert (
        count_edge_shuffles(physical_plan(degrees)),
        count_sorts(physical_plan(degrees)),
    ) == (n_shuffles, 0)
    assert_rows(
        degrees,
        [
            (user, 1, user // 4, degree)
            for user, degree in enumerate([2, 1, 2, 1, 1, 0], 1)
        ],
    )


@pytest.mark.parametrize("n_tx", [4, 9_000])
def test_address_usage_is_counted_in_one_shuffle(spark, plans, n_tx):
    legs = spark.range(n_tx).selectExpr(
        "id AS tx_id", "0 AS seq", "if(id = 0, 1L, 2L) AS addr_id", "1L AS value_sat"
    )
    usage = users.address_usage(
        legs, legs, spark.range(3).selectExpr("id AS addr_id", "0L AS user_id")
    )
    if n_tx == 4:
        assert physical_plan(usage).count(") Exchange\n") == 2
    assert_rows(usage, [(1, 0, 1), (2, 0, n_tx - 1)])


def test_describing_few_users_avoids_shuffling_all_edges_and_legs(spark, plans):
    legs = spark.range(6).selectExpr(
        "id AS tx_id", "0 AS seq", "id % 3 AS addr_id", "1L AS value_sat"
    )
    selected_users = spark.range(1, 2).toDF("user_id")
    usage = users.address_usage(
        legs,
        legs,
        selected_users.selectExpr("user_id AS addr_id", "user_id"),
        few_users=True,
    )
    edges = spark.range(5).selectExpr("id AS src_user", "id + 1 AS dst_user")
    labels = spark.range(5).selectExpr("id AS user_id", "string(id) AS addr_label")
    profiles = communities.describe_users(selected_users, usage, edges, labels)
    assert not re.search(
        r"Join type: LeftSemi",
        re.sub(r"BroadcastHashJoin\n(.+\n)+", "", physical_plan(profiles)),
    )
    assert not re.search(r"\) Exchange\nInput .*partner#", physical_plan(profiles))
    assert [tuple(row) for row in profiles.collect()] == [
        (1, 1, 1, 2, 1, ["1"], ["0", "2"])
    ]


def test_community_quality_avoids_redundant_edge_shuffles(dealings, plans):
    edges, membership, n_shuffles = dealings
    quality = communities.community_quality(edges, membership)
    assert count_edge_shuffles(physical_plan(quality)) == n_shuffles
    assert_rows(
        quality,
        [
            (1, 0, 2, 1, 1 / 6, 5 / 9 - (6 / 9) ** 2),
            (1, 1, 1, 1, 1 / 3, 2 / 9 - (3 / 9) ** 2),
        ],
    )


def test_label_joins_avoid_sorting_addresses_and_members(spark, plans):
    owners = spark.range(6).selectExpr("id AS addr_id", "id div 2 * 2 AS user_id")
    labels = label_users(
        owners,
        spark.range(3).selectExpr(
            "id AS addr_id", "if(id < 9, 'Pool', NULL) AS addr_label"
        ),
    )
    assert not re.search(r"\) Sort\nInput .*addr_id", physical_plan(labels))
    membership = spark.range(0, 6, 2).selectExpr(
        "id AS user_id", "0L AS component_id", "0 AS community"
    )
    industries = communities.community_industries(
        membership, communities.materialize(labels)
    )
    assert "SortMergeJoin" not in physical_plan(industries)
    assert_rows(industries, [(0, 0, 3, 2, "pool", 2)])


def test_small_neighbourhood_is_extracted_without_shuffling_edges(spark, plans):
    edges = spark.range(9).selectExpr("id AS src_user", "id + 1 AS dst_user")
    members, internal_edges = communities.extract_neighbourhood(
        edges, spark.range(2, 6, 3).toDF("user_id")
    )
    assert count_edge_shuffles("".join(plans)) == count_sorts("".join(plans)) == 0
    assert_rows(members, [(user, user in (2, 5)) for user in range(1, 7)])
    assert_rows(internal_edges, [(user, user + 1) for user in range(1, 6)])


@pytest.mark.parametrize("n_inputs", [3, 9_000])
def test_co_spend_edges_link_to_min_address_in_one_shuffle(spark, plans, n_inputs):
    ignored = create_local_df(
        spark,
        [(None, 1), (None, 2), (7, None), (8, 5), (8, 5)],
        "tx_id bigint, addr_id bigint",
    )
    edges = users.co_spend_edges(
        ignored.union(spark.range(n_inputs).selectExpr("7L", "id"))
    )
    if n_inputs == 3:
        assert physical_plan(edges).count(") Exchange\n") == 1
    assert_rows(edges, [(address, 0) for address in range(1, n_inputs)])


def test_merging_partial_components_avoids_sort_merge_join(spark, plans, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_ROWS", 0)
    edges = (
        spark.range(42, numPartitions=4)
        .filter("id != 40")
        .selectExpr("id AS src", "id + 1 AS dst")
    )
    result = components.connected_components(edges, spark.range(44))
    assert "SortMergeJoin" not in "".join(plans)
    assert_rows(
        result,
        [
            *((vertex, 0, 41) for vertex in range(41)),
            (41, 41, 2),
            (42, 41, 2),
            (43, 43, 1),
        ],
    )


def test_shuffle_partitions_scale_with_link_count_beyond_session_default(
    spark, plans, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 100, raising=False)
    result = components.connected_components(
        spark.range(1, 3_000, numPartitions=4).selectExpr("0L AS src", "id AS dst")
    )
    assert int(re.search(r"hashpartitioning\(id#\w+, (\d+)\)", plans[1])[1]) >= 30
    assert_rows(result, [(vertex, 0, 3_000) for vertex in range(3_000)])


def test_packed_materialization_compresses_ids(spark):
    ids = scratch.materialize(
        spark.range(0, 3_000_000, 30, numPartitions=1), packed=True
    )
    assert ids.select("_metadata.file_size").first()[0] < 100_000
    assert (
        ids.exceptAll(spark.range(0, 3_000_000, 30)).isEmpty()
        and ids.count() == 100_000
    )
