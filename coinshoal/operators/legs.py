"""Operations on transaction inputs and outputs (*legs*), including change output detection.

Change is an output to an address that is also an input of the same transaction. A null address
represents an address that could not be decoded, so it never matches another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from coinshoal.functions.amounts import SAT_PER_COIN
from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.ranking import values_at_ranks
from coinshoal.operators.skew import lookup, apply_per_key, with_group_totals

MAX_PREFIX_TRANSACTIONS = 100_000_000

_LEGS_PER_TILE = 256


def is_input() -> Column:
    return col("is_input")


def union_legs(
    inputs: DataFrame, outputs: DataFrame, header_cols: Sequence[str] = ("tx_id",)
) -> DataFrame:
    """Union inputs and outputs into one DataFrame with an ``is_input`` flag."""
    leg_cols = ("seq", "addr_id", "value_sat")
    return inputs.selectExpr(*header_cols, "true AS is_input", *leg_cols).union(
        outputs.selectExpr(*header_cols, "false", *leg_cols)
    )


def distinct_legs(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the deduplicated output of ``union_legs``."""
    return union_legs(inputs, outputs).distinct()


def with_side_names(legs: DataFrame) -> DataFrame:
    """Replace ``is_input`` with a ``side`` column containing ``in`` or ``out``."""
    return legs.withColumn(
        "is_input", when(is_input(), "in").otherwise("out")
    ).withColumnRenamed("is_input", "side")


def nest_legs(legs: DataFrame) -> DataFrame:
    """Return one row per transaction with its distinct ``inputs`` and ``outputs`` as arrays sorted by ``seq``."""
    leg_struct = struct("seq", "addr_id", "value_sat")
    return legs.groupBy("tx_id").agg(
        sort_array(collect_set(when(is_input(), leg_struct))).alias("inputs"),
        sort_array(collect_set(when(~is_input(), leg_struct))).alias("outputs"),
    )


def mark_change(legs: DataFrame, has_repeats: bool = True) -> DataFrame:
    """Return distinct legs with ``n_opposite``, the count of same-address legs on the transaction's other side."""
    group_keys = ["tx_id", "addr_id"]
    counts = {
        "n_in": expr("count_if(is_input)"),
        "n_out": expr("count_if(NOT is_input)"),
    }

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct() if has_repeats else df

    window_counts = {
        name: count.over(Window.partitionBy(group_keys))
        for name, count in counts.items()
    }
    with_counts = apply_per_key(
        legs,
        "tx_id",
        steps=lambda df: deduplicate(df).withColumns(window_counts),
        hot_steps=lambda df: with_group_totals(deduplicate(df), group_keys, **counts),
    )
    return with_counts.selectExpr(
        *legs.columns, "if(addr_id IS NULL, 0, if(is_input, n_out, n_in)) AS n_opposite"
    )


def summarise_legs(
    legs: DataFrame, header_cols: Sequence[str] = ("tx_id",), has_repeats: bool = True
) -> DataFrame:
    """Aggregate the output of ``union_legs`` to one row per transaction that has both inputs and outputs.

    * ``in_addr``: the address of the largest single input, with ties broken by lowest ``seq``.
    * ``out_addrs``: the non-null addresses of non-change outputs, ordered by ``seq`` and comma-separated.
    * ``input_sat``: the total input value, split into ``change_sat``, ``paid_sat`` and ``fee_sat``.
    * ``net_sat``: inputs minus change.
    * ``pairwise_coins`` plus ``pairwise_sat``: like ``net_sat``, but netting every input against every
      output with the same address, so a leg counts once per opposite leg. The result in satoshis can
      overflow 64 bits, so whole coins and remaining satoshis are summed separately.

    Only ``out_addrs`` needs ``collect_list``, and Spark prunes it when the column is unused.
    """
    is_change = "NOT is_input AND n_opposite > 0"
    is_payment = "NOT is_input AND n_opposite = 0"
    pairwise_weight = "if(is_input, greatest(n_opposite, 1), -n_opposite)"
    recipient = f"if({is_payment} AND addr_id IS NOT NULL, struct(seq, addr_id), NULL)"
    aggregates = aliased_exprs(
        two_sided="min(is_input) != max(is_input)",
        in_addr="max(if(is_input, struct(value_sat, -bigint(seq), addr_id), NULL)).addr_id",
        out_addrs=f"array_join(cast(sort_array(collect_list({recipient})).addr_id AS array<string>), ',')",
        input_sat="sum(if(is_input, value_sat, 0))",
        change_sat=f"sum(if({is_change}, value_sat, 0))",
        paid_sat=f"sum(if({is_payment}, value_sat, 0))",
        pairwise_coins=f"sum({pairwise_weight} * (value_sat div {SAT_PER_COIN}))",
        pairwise_sat=f"sum({pairwise_weight} * (value_sat % {SAT_PER_COIN}))",
    )
    transactions = (
        mark_change(legs, has_repeats)
        .groupBy(*header_cols)
        .agg(*aggregates)
        .filter("two_sided")
    )
    return transactions.selectExpr(
        "* EXCEPT (two_sided)",
        "input_sat - change_sat AS net_sat",
        "input_sat - change_sat - paid_sat AS fee_sat",
    )


def non_change_legs(legs: DataFrame) -> DataFrame:
    """Return the distinct legs whose address does not appear on the other side of their transaction."""
    return mark_change(legs).filter("n_opposite = 0").drop("n_opposite")


def match_change(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Join inputs to outputs on transaction and address, and compute each pair's value difference.

    An address with m inputs and n outputs yields m*n rows by definition. To avoid skew, its legs are
    grouped into tiles of bounded size, and tile pairs are repartitioned before being exploded, so no
    single task has to produce all rows for one address. If only totals are needed, use ``summarise_legs``.
    """

    def build_tiles(legs: DataFrame, side: str) -> DataFrame:
        tile_id = floor(col("seq") / _LEGS_PER_TILE).alias(f"{side}_tile")
        decoded_legs = legs.filter(col("addr_id").isNotNull())
        return decoded_legs.groupBy("tx_id", "addr_id", tile_id).agg(
            collect_set(struct("seq", "value_sat")).alias(side)
        )

    tile_pairs = build_tiles(inputs, "spent").join(
        build_tiles(outputs, "returned"), ["tx_id", "addr_id"]
    )
    # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
    n_partitions = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tile_pairs.repartition(
            n_partitions, "tx_id", "addr_id", "spent_tile", "returned_tile"
        )
        .withColumn("spent", explode("spent"))
        .withColumn("returned", explode("returned"))
        .select(
            "tx_id",
            col("spent.seq").alias("in_seq"),
            col("returned.seq").alias("out_seq"),
            "addr_id",
            (col("spent.value_sat") - col("returned.value_sat")).alias("diff_sat"),
        )
    )


def ledger_prefix(
    tx_overview: DataFrame, legs: DataFrame, n_transactions: int | None = None
) -> DataFrame:
    """Return the legs of the first transactions by id: by default a third, capped at ``MAX_PREFIX_TRANSACTIONS``.

    Ids are not contiguous, so the cutoff id is found by rank and then pushed down to the scans as a filter.
    """

    def get_cutoff_rank(total: int) -> list[int]:
        return [
            (
                min(-(-total // 3), MAX_PREFIX_TRANSACTIONS)
                if n_transactions is None
                else min(n_transactions, total)
            )
        ]

    cutoff_ids = (
        values_at_ranks(tx_overview, [], "tx_id", get_cutoff_rank).get((), {}).values()
    )
    in_prefix = col("tx_id") <= max(cutoff_ids) if cutoff_ids else lit(False)
    return lookup(
        legs.filter(in_prefix),
        tx_overview.filter(in_prefix).select("tx_id"),
        "tx_id",
        "left_semi",
    )
