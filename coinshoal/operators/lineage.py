"""Track how communities change from one year to the next.

A *yearly membership* table has one row per year and user, with its ``component_id`` and ``community``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from coinshoal.functions.amounts import jaccard
from coinshoal.operators.communities import COMMUNITY_KEY_COLUMNS
from coinshoal.operators.graph.components import connected_components
from coinshoal.operators.ranking import with_rank
from coinshoal.operators.skew import hint_hash_join_if_small, lookup
from coinshoal.sources.scratch import materialize, snapshot

_YEARLY_COMMUNITY = ("year", *COMMUNITY_KEY_COLUMNS)


def _previous_year_membership(membership: DataFrame, *columns: str) -> DataFrame:
    prior_cols = [col(name).alias(f"prior_{name}") for name in columns]
    return membership.select((col("year") + 1).alias("year"), "user_id", *prior_cols)


def with_yearly_overlap(membership: DataFrame) -> DataFrame:
    """Add the Jaccard ``overlap`` of each user's current and previous-year communities; null without a previous one."""
    members = membership.select("year", "user_id", *COMMUNITY_KEY_COLUMNS)
    prior_keys = [f"prior_{name}" for name in COMMUNITY_KEY_COLUMNS]
    with_prior = materialize(
        members.join(
            _previous_year_membership(members, *COMMUNITY_KEY_COLUMNS),
            ["year", "user_id"],
            "left",
        )
    )
    # Users with the same community transition have the same overlap, so compute it once per transition.
    transition_keys = [*_YEARLY_COMMUNITY, *prior_keys]
    is_retained = col("prior_community").isNotNull()
    sizes = materialize(
        members.groupBy(*_YEARLY_COMMUNITY).agg(count("*").alias("n_users"))
    )
    prior_sizes = sizes.withColumn("year", col("year") + 1).toDF(
        "year", *prior_keys, "prior_n_users"
    )
    transitions = (
        with_prior.filter(is_retained)
        .groupBy(transition_keys)
        .agg(count("*").alias("n_both"))
    )
    transitions = lookup(
        lookup(transitions, sizes, _YEARLY_COMMUNITY),
        prior_sizes,
        ["year", *prior_keys],
    )
    overlap = jaccard(col("n_both"), col("n_users"), col("prior_n_users"))
    overlaps = snapshot(transitions.select(*transition_keys, overlap.alias("overlap")))
    retained_users = lookup(
        with_prior.filter(is_retained),
        hint_hash_join_if_small(overlaps.frame, overlaps.n_rows),
        transition_keys,
        "left",
    )
    return retained_users.unionByName(
        with_prior.filter(~is_retained), allowMissingColumns=True
    ).select(*members.columns, "overlap")


def community_lineage(membership: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Return one row per year and community, with a stable ``lineage_id``, its ``origin`` and its ``fate``.

    Most users appear in only one year, so communities are compared by their retained members: those
    present in both years. A community *feeds* one in the next year if at least ``min_share`` of its
    retained members move there, and *draws on* one in the previous year if at least that share came
    from there. Two communities linked in either way belong to the same lineage if each is the other's
    best match by shared members. Lineages take the id of their first community, so adding later years
    does not change their ids.

    * ``origin``: ``merge`` if multiple communities feed it, else ``continuation`` if it continues a
      lineage, else ``split`` if it has a link to the previous year, else ``birth``.
    * ``fate``: ``split`` if multiple communities draw on it, else ``continuation`` if its lineage
      continues, else ``merge`` if it has a link to the next year, else ``end``. Null in the final year.
    * ``parent_lineage_id`` and ``n_from_parent``: the previous-year link with the most shared members.
    """
    communities = membership.groupBy(*_YEARLY_COMMUNITY).agg(
        count("*").alias("n_users")
    )
    indexed = snapshot(
        with_rank(communities, [], _YEARLY_COMMUNITY, "id"), last_year=F.max("year")
    )
    community_ids = hint_hash_join_if_small(indexed.frame, indexed.n_rows)
    members = lookup(membership, community_ids, _YEARLY_COMMUNITY).select(
        "year", "user_id", "id"
    )
    retained_users = members.join(
        _previous_year_membership(members, "id"), ["year", "user_id"]
    )
    links = materialize(
        _build_lineage_links(
            retained_users.selectExpr("prior_id AS src", "id AS dst"), min_share
        )
    )
    lineages = connected_components(links.filter("same_lineage"), indexed.frame)
    lineages = materialize(lineages.selectExpr("id", "component AS lineage_id"))

    origins = links.groupBy(col("dst").alias("id")).agg(
        _classify_event("feeds", several="merge", loose="split").alias("origin"),
        _best_match_by_overlap("src").alias("parent"),
        F.max("n_shared").alias("n_from_parent"),
    )
    origins = lookup(origins, lineages.toDF("parent", "parent_lineage_id"), "parent")
    fates = links.groupBy(col("src").alias("id")).agg(
        _classify_event("draws", several="split", loose="merge").alias("fate")
    )
    is_before_final_year = col("year") < lit(indexed.measures["last_year"])
    return (
        indexed.frame.join(lineages, "id")
        .join(origins, "id", "left")
        .join(fates, "id", "left")
        .select(
            *_YEARLY_COMMUNITY,
            "n_users",
            "lineage_id",
            coalesce("origin", lit("birth")).alias("origin"),
            when(is_before_final_year, coalesce("fate", lit("end"))).alias("fate"),
            "parent_lineage_id",
            coalesce("n_from_parent", lit(0)).alias("n_from_parent"),
        )
    )


def _best_match_by_overlap(candidate_col: str) -> Column:
    return min_by(candidate_col, struct(-col("n_shared"), candidate_col))


def _build_lineage_links(retained_users: DataFrame, min_share: float) -> DataFrame:
    shared_counts = materialize(
        retained_users.groupBy("src", "dst").agg(count("*").alias("n_shared"))
    )
    outgoing = shared_counts.groupBy("src").agg(
        F.sum("n_shared").alias("n_leaving"),
        _best_match_by_overlap("dst").alias("main_dst"),
    )
    incoming = shared_counts.groupBy("dst").agg(
        F.sum("n_shared").alias("n_arriving"),
        _best_match_by_overlap("src").alias("main_src"),
    )
    candidate_links = lookup(
        lookup(shared_counts, outgoing, "src"), incoming, "dst"
    ).select(
        *shared_counts.columns,
        (col("n_shared") >= min_share * col("n_leaving")).alias("feeds"),
        (col("n_shared") >= min_share * col("n_arriving")).alias("draws"),
        ((col("src") == col("main_src")) & (col("dst") == col("main_dst"))).alias(
            "same_lineage"
        ),
    )
    return candidate_links.filter("feeds OR draws")


def _classify_event(link_col: str, several: str, loose: str) -> Column:
    return (
        when(count_if(link_col) > 1, several)
        .when(bool_or("same_lineage"), "continuation")
        .otherwise(loose)
    )
