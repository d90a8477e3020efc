"""Community assignments are not unique, so these tests check invariants and derive expected rows from the assignment."""

import statistics
from collections import Counter, defaultdict

import pytest

from tests import brute_force, laws
from tests.comparing import assert_rows


@pytest.fixture
def users(stated):
    return {user for _, user, _ in stated("cluster_addresses")}


@pytest.fixture
def edges(stated):
    return [edge[:2] for edge in stated("build_user_graph")]


@pytest.fixture
def place(plan_rows):
    detected = plan_rows("detect_communities", "messy_dir")
    return {user: (component, community) for user, component, community, _ in detected}


@pytest.fixture
def ranking(place, edges):
    """Return each community's (internal degree, user) pairs, sorted by descending degree and then by user ID."""
    neighbours = brute_force.partners(edges)
    members = defaultdict(list)
    for user, key in place.items():
        members[key].append(
            (sum(place[neighbour] == key for neighbour in neighbours[user]), user)
        )
    return {
        key: sorted(pairs, key=lambda pair: (-pair[0], pair[1]))
        for key, pairs in members.items()
    }


def overlaps(left: dict, right: dict) -> dict:
    """Return the Jaccard similarity of each user's two communities, for users present in both assignments."""
    intersections = Counter(
        (left[user], right[user]) for user in left.keys() & right.keys()
    )
    left_sizes = Counter(left.values())
    right_sizes = Counter(right.values())
    jaccard = {
        (a, b): shared / (left_sizes[a] + right_sizes[b] - shared)
        for (a, b), shared in intersections.items()
    }
    return {
        user: jaccard[left[user], right[user]] for user in left.keys() & right.keys()
    }


@pytest.mark.plan("detect_communities", "messy_dir")
def test_detect_communities(result, users, edges):
    laws.check_detected_communities(result, users, edges)


@pytest.mark.plan("detect_communities", "medium_dir")
def test_detect_communities_in_a_realistic_ledger(result, users, edges):
    laws.check_detected_communities(result, users, edges)


@pytest.mark.plan("weighted_communities", "messy_dir")
def test_weighted_communities(result, users, stated):
    laws.check_detected_communities(result, users, stated("build_user_graph"))


@pytest.mark.plan("coin_weighted_communities", "messy_dir")
def test_coin_weighted_communities(result, users, stated):
    edges = stated(
        "value_weighted_edges", "SELECT src_user, dst_user, value_sat FROM stated"
    )
    settled = laws.check_communities(
        [row[:3] for row in result], users, edges, mean_own_weight=True
    )
    assert {row.user_id: row.settled for row in result} == settled
    component_sizes = Counter(row.component_id for row in result)
    assert (
        statistics.fmean(
            row.settled for row in result if component_sizes[row.component_id] > 10
        )
        >= 0.95
    )


@pytest.mark.plan("community_stats", "messy_dir")
def test_community_stats(result, ranking):
    degrees = {key: [degree for degree, _ in pairs] for key, pairs in ranking.items()}
    expected = [
        (*key, len(d), statistics.fmean(d), statistics.pstdev(d), max(d))
        for key, d in degrees.items()
    ]
    assert_rows(result, expected)


@pytest.mark.plan("prolific_users", "messy_dir")
def test_prolific_users(result, ranking):
    expected = [
        (user, *key, degree, rank, rank <= 10 and degree > 0)
        for key, pairs in ranking.items()
        for rank, (degree, user) in enumerate(pairs, start=1)
    ]
    assert_rows(result, expected)


@pytest.mark.plan("community_report", "messy_dir")
def test_community_report(result, ranking, stated):
    usage = defaultdict(list)
    user_labels = defaultdict(set)
    partner_labels = defaultdict(set)
    for address, user, n_tx, rank, _ in stated("address_activity"):
        usage[user].append((rank, address, n_tx))
    for labels, name in (
        (user_labels, "label_users"),
        (partner_labels, "labelled_counterparties"),
    ):
        for user, label, *_ in stated(name):
            labels[user].add(label)

    def describe_user(user: int) -> tuple:
        n_rare = sum(n_tx < 5 for _, _, n_tx in usage[user])
        return (
            len(usage[user]),
            *min(usage[user])[1:],
            n_rare,
            sorted(user_labels[user]),
            sorted(partner_labels[user]),
        )

    expected = [
        (user, *key, rank, degree, *describe_user(user))
        for key, pairs in ranking.items()
        for rank, (degree, user) in enumerate(pairs[:10], start=1)
        if degree
    ]
    assert_rows(result, expected)


@pytest.mark.plan("community_industries", "messy_dir")
def test_community_industries(result, place, stated):
    labels = defaultdict(Counter)
    for user, label in stated(
        "label_users", "SELECT user_id, addr_label FROM stated WHERE is_main"
    ):
        labels[place[user]][label] += 1
    expected = [
        (
            *key,
            size,
            labels[key].total(),
            *min(
                labels[key].items(), key=lambda kv: (-kv[1], kv[0]), default=(None, 0)
            ),
        )
        for key, size in Counter(place.values()).items()
    ]
    assert_rows(result, expected)


@pytest.mark.plan("community_flows", "messy_dir")
def test_community_flows(result, place, stated):
    flows = defaultdict(list)
    for src, dst, n_tx, value_sat, *_ in stated("value_weighted_edges"):
        flows[*place[src], place[dst][1]].append((1, n_tx, value_sat))
    expected = [(*pair, *map(sum, zip(*amounts))) for pair, amounts in flows.items()]
    assert_rows(result, expected)


@pytest.mark.plan("biggest_traders", "messy_dir")
def test_biggest_traders(result, place, ranking, stated):
    edges = stated(
        "value_weighted_edges", "SELECT src_user, dst_user, value_sat FROM stated"
    )
    volumes = brute_force.partners(
        edge for edge in edges if place[edge[0]] == place[edge[1]]
    )
    expected = []
    for key, pairs in ranking.items():
        by_volume = sorted(
            (-volumes[user].total(), user, degree) for degree, user in pairs if degree
        )
        for rank, (neg_volume, user, degree) in enumerate(by_volume[:10], start=1):
            expected.append(
                (
                    user,
                    *key,
                    rank,
                    -neg_volume,
                    degree,
                    (degree, user) not in pairs[:10],
                )
            )
    assert_rows(result, expected)
    assert any(row.overlooked for row in result)


@pytest.mark.plan("community_quality", "messy_dir")
def test_community_quality(result, place, edges):
    pairs = {frozenset(edge) for edge in edges}
    expected = []
    for key in {place[user] for pair in pairs for user in pair}:
        n_pairs = sum(place[min(pair)][0] == key[0] for pair in pairs)
        by_internal_endpoints = Counter(
            sum(place[user] == key for user in pair) for pair in pairs
        )
        n_internal = by_internal_endpoints[2]
        n_cut = by_internal_endpoints[1]
        volume = 2 * n_internal + n_cut
        expected.append(
            (
                *key,
                n_internal,
                n_cut,
                n_cut / volume,
                n_internal / n_pairs - (volume / 2 / n_pairs) ** 2,
            )
        )
    assert_rows(result, expected)


@pytest.mark.plan("community_stability", "messy_dir")
def test_community_stability(result, place, users, edges):
    assert {row.user_id: (row.component_id, row.community_a) for row in result} == place
    for suffix, k in (("b", 10), ("c", 5)):
        members = [
            (row.user_id, row.component_id, row[f"community_{suffix}"])
            for row in result
        ]
        assert sum(
            laws.check_communities(members, users, edges, k).values()
        ) >= 0.95 * len(users)
        laws.check_balance(members)
        alternate = {row[0]: row[1:] for row in members}
        assert alternate != place
        assert {
            row.user_id: row[f"overlap_{suffix}"] for row in result
        } == pytest.approx(overlaps(place, alternate))


@pytest.mark.plan("community_lineage", "messy_dir")
def test_community_lineage(result, plan_rows):
    yearly = plan_rows("yearly_communities", "messy_dir")
    assert {row[:3]: row.n_users for row in result} == Counter(
        (row.year, *row[2:4]) for row in yearly
    )
    lineages = defaultdict(list)
    for row in sorted(result, key=lambda row: row.year):
        lineages[row.lineage_id].append(row)
    assert max(map(len, lineages.values())) > 1
    for history in lineages.values():
        assert [row.year for row in history] == list(
            range(history[0].year, history[-1].year + 1)
        )
        assert (
            history[0].origin != "continuation" and history[-1].fate != "continuation"
        )
        for row in history[1:]:
            assert (
                row.origin in ("continuation", "merge")
                and row.parent_lineage_id == row.lineage_id
            )
