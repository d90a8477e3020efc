r"""Format conversations as training text with a loss mask, using only built-in Spark functions.

The text follows an unambiguous grammar::

    conversation = { turn }
    turn         = "### " role ": " content "</turn>" line feed

A backslash escapes a following ``\``, ``#``, ``/`` or ``:``; any other backslash is literal. Roles and
contents never contain the delimiters ``###`` or ``</turn>``, and a role never contains an unescaped colon.

Each turn is rendered, parsed back and compared with its source. Escaping is applied, one level at a time,
only if this round trip fails, so ordinary text is unchanged and no text can inject another turn.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.skew import hot_keys

TURNS_PER_PART = 256

_OPEN, _SAYS, _CLOSE = "### ", ": ", "</turn>"
# Possessive quantifiers never backtrack, so parsing takes linear time and constant stack space.
_ROLE_PATTERN = r"(?:[^\\#<:]++|\\[\\#/:]?+|#(?!##)|<(?!/turn>))*+"
_CONTENT_PATTERN = r"(?:[^#<]++|#(?!##)|<(?!/turn>))*+"
_TURN_PATTERN = rf"\G{_OPEN}({_ROLE_PATTERN}){_SAYS}({_CONTENT_PATTERN}){_CLOSE}\n"

# (pattern, replacement) pairs. Backslashes are inserted inside delimiters, so no intact delimiter remains.
_ESCAPE_DELIMITERS = (r"(?<=#)#|(?<=<)/(?=turn>)", r"\\$0")
_ESCAPE_BACKSLASHES = (r"\\", r"\\\\")
_ESCAPE_COLONS = (":", r"\\:")
_ESCAPE_LEVELS = ((), (_ESCAPE_DELIMITERS,), (_ESCAPE_BACKSLASHES, _ESCAPE_DELIMITERS))


def _escape_sql(text_expr: str, rules: Sequence[tuple[str, str]]) -> str:
    return reduce(
        lambda acc, rule: f"regexp_replace({acc}, r'{rule[0]}', r'{rule[1]}')",
        rules,
        text_expr,
    )


def _unescape_sql(text_expr: str) -> str:
    return rf"regexp_replace({text_expr}, r'\\([\\#/:])', '$1')"


def _parse_turns_sql(text_expr: str) -> str:
    """Build SQL that parses turns from the start of a text, stopping at the first grammar violation."""
    roles, contents = (
        f"regexp_extract_all({text_expr}, r'{_TURN_PATTERN}', {group})"
        for group in (1, 2)
    )
    return f"zip_with({roles}, {contents}, (r, c) -> struct({_unescape_sql('r')} AS role, {_unescape_sql('c')} AS text))"


def _render_turn_sql(header: str, content: str) -> str:
    return rf"concat({header}, {content}, '{_CLOSE}\n')"


def _minimal_escape_sql() -> str:
    """Build SQL for a turn's header and content at the lowest escape level that round-trips correctly."""
    when_clauses = []
    for rules in _ESCAPE_LEVELS:
        role = _escape_sql("role", rules and (*rules, _ESCAPE_COLONS))
        content = _escape_sql("text", rules)
        header = f"concat('{_OPEN}', {role}, '{_SAYS}')"
        round_trip_check = f"{_parse_turns_sql(_render_turn_sql(header, content))} = array(struct(role, text))"
        when_clauses.append(
            f"WHEN {round_trip_check} THEN struct({header} AS head, {content} AS content)"
        )
    return f"CASE {' '.join(when_clauses)} ELSE raise_error('a turn does not survive formatting') END"


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, loss_spans)`` training rows.

    Each span has a zero-based ``start`` and a ``length`` in code points. The spans cover exactly the contents
    of turns whose role is in ``loss_roles``. Turn t is assigned to part ``floor(t / turns_per_part)``, so a
    conversation need not fit in one task; concatenating its parts in order gives the full text.

    Every row is a turn, including duplicates. Ties on turn number are broken by role and text, and
    turns with a null number come last, in a null part. A null role or text is treated as empty, and a null
    ``conv_id`` is treated as its own conversation. Other columns are ignored. Empty input gives an empty result.
    """
    cleaned = turns.select(
        "conv_id",
        "turn",
        *aliased_exprs(role="coalesce(role, '')", text="coalesce(text, '')"),
    )
    part_expr = f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part} AS part"
    partitioned = cleaned.selectExpr("*", part_expr).repartition(
        *_choose_partition_keys(cleaned)
    )
    # Exploding a single struct keeps the optimizer from repeating the round trip for each field.
    rendered = partitioned.selectExpr(
        "*", f"inline(array({_minimal_escape_sql()}))"
    ).withColumn("rendered", expr(_render_turn_sql("head", "content")))
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    turn_offset = F.sum(length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = rendered.withColumn(
        "start", coalesce(turn_offset, lit(0)) + length("head")
    )
    loss_span = when(
        col("role").isin(*loss_roles),
        struct("start", length("content").alias("length")),
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        expr(
            "array_join(sort_array(collect_list(struct(start, rendered))).rendered, '')"
        ).alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def _choose_partition_keys(turns: DataFrame) -> list[str]:
    """Choose ``conv_id`` to avoid a downstream shuffle, adding ``part`` if any conversation is too large for a task."""
    return ["conv_id", "part"] if find_skewed_conversations(turns) else ["conv_id"]


def find_skewed_conversations(turns: DataFrame) -> list[int]:
    """Return the ``xxhash64`` of each ``conv_id``, including null, that has too many turns for one task."""
    n_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hot_keys(turns.select(xxhash64("conv_id").alias("key")), "key", n_partitions)


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted rows, adding their ``turns`` (role and text) and the unescaped ``loss_text``."""
    span_text_expr = _unescape_sql("substring(text, span.start + 1, span.length)")
    return formatted.select(
        "conv_id",
        "part",
        "text",
        "loss_spans",
        *aliased_exprs(
            turns=_parse_turns_sql("text"),
            loss_text=f"array_join(transform(loss_spans, span -> {span_text_expr}), '')",
        ),
    )
