"""Consistency checks across the four ledger dumps. A valid ledger produces no rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.legs import union_legs
from coinshoal.operators.skew import lookup, apply_per_key
from coinshoal.sources.scratch import materialize
from coinshoal.sources.tables import Ledger


def audit_counts(ledger: Ledger) -> DataFrame:
    """Report mismatches between declared and actual counts, and references to undeclared blocks or transactions."""
    tx_counts = ledger.tx_overview.groupBy("block_id").agg(
        count("*").alias("txs_found")
    )
    blocks = ledger.blocks.join(tx_counts, "block_id", "full").fillna(0, ["txs_found"])
    block_findings = _run_checks(
        blocks,
        "block_id",
        _check_count_mismatch("block_tx_count", "n_txs", "txs_found"),
        _check_undeclared("unknown_block", "n_txs", col("txs_found")),
    )

    legs = union_legs(ledger.tx_inputs, ledger.tx_outputs).select(
        "tx_id", "is_input", "seq"
    )
    count_aggs = aliased_exprs(
        inputs_found="count_if(is_input)", outputs_found="count_if(NOT is_input)"
    )
    leg_counts = apply_per_key(
        legs, "tx_id", lambda df: df.distinct().groupBy("tx_id").agg(*count_aggs)
    )
    transactions = ledger.tx_overview.join(leg_counts, "tx_id", "full").fillna(
        0, ["inputs_found", "outputs_found"]
    )
    transaction_findings = _run_checks(
        transactions,
        "tx_id",
        _check_count_mismatch("input_count", "n_inputs", "inputs_found"),
        _check_count_mismatch("output_count", "n_outputs", "outputs_found"),
        _check_undeclared(
            "unknown_transaction",
            "n_inputs",
            col("inputs_found") + col("outputs_found"),
        ),
    )
    return block_findings.union(transaction_findings)


def _build_finding(issue: str, declared_col: str, actual_count: Column) -> Column:
    return struct(
        lit(issue).alias("issue"),
        col(declared_col).cast("bigint").alias("n_declared"),
        actual_count.alias("n_found"),
    )


def _check_count_mismatch(issue: str, declared_col: str, actual_col: str) -> Column:
    return when(
        col(declared_col) != col(actual_col),
        _build_finding(issue, declared_col, col(actual_col)),
    )


def _check_undeclared(issue: str, declared_col: str, actual_count: Column) -> Column:
    return when(
        col(declared_col).isNull(), _build_finding(issue, declared_col, actual_count)
    )


def _run_checks(df: DataFrame, id_col: str, *checks: Column) -> DataFrame:
    findings = df.select(col(id_col).alias("subject_id"), inline(array(*checks)))
    return findings.filter(col("issue").isNotNull()).select(
        "issue", "subject_id", "n_declared", "n_found"
    )


def audit_spends(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Report inputs whose referenced output is missing, differs in amount or address, or is double-spent.

    A single aggregation groups each output with the inputs that spend it; duplicate rows do not affect its
    min and max values. Only the outputs that fail validation, normally few, are joined back to the inputs.
    """
    join_keys = ["prev_tx_id", "prev_output_seq"]
    missing_sql = "out_sat IS NULL"
    mismatch_sql = "NOT (out_sat = value_sat AND out_addr <=> addr_id)"
    outputs = tx_outputs.select("tx_id", "seq", "addr_id", "value_sat").toDF(
        *join_keys, "out_addr", "out_sat"
    )
    spends = tx_inputs.unionByName(outputs, allowMissingColumns=True).groupBy(join_keys)
    spends = spends.agg(
        *aliased_exprs(double_spend="min(tx_id) != max(tx_id) OR min(seq) != max(seq)"),
        *(
            F.max(name).alias(name)
            for name in ("addr_id", "value_sat", "out_addr", "out_sat")
        ),
    )
    invalid_spends = spends.filter(
        f"value_sat IS NOT NULL AND (double_spend OR {missing_sql} OR {mismatch_sql})"
    )
    flagged_inputs = lookup(
        tx_inputs, materialize(invalid_spends.drop("addr_id", "value_sat")), join_keys
    )
    flags = aliased_exprs(
        missing_output=missing_sql, mismatch=f"NOT ({missing_sql}) AND {mismatch_sql}"
    )
    return flagged_inputs.select(
        "tx_id", "seq", *join_keys, *flags, "double_spend"
    ).distinct()
