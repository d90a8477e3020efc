import random

from pyspark.sql.functions import spark_partition_id

from coinshoal.llm.chat import format_conversations, parse_conversations
from coinshoal.llm.plans import compute_conversation_digests
from tests.comparing import assert_rows, physical_plan
from tests.llm.brute_force import sha256
from tests.llm.corpora import EDGE_CASE_TEXTS, table

# All chat turns in this module are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_escapes_only_turns_containing_delimiters(spark):
    messages = [
        ("user", r"C:\dir ## a"),
        ("assistant", r"### b \n</turn>"),
        ("assistant", r"\### c"),
    ]
    (row,) = format_conversations(
        table(spark, [(1, n, *turn) for n, turn in enumerate(messages)], TURN_SCHEMA)
    ).collect()
    assert row.text.splitlines() == [
        r"### user: C:\dir ## a</turn>",
        r"### assistant: #\#\# b \n<\/turn></turn>",
        r"### assistant: \\#\#\# c</turn>",
    ]
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        r"#\#\# b \n<\/turn>",
        r"\\#\#\# c",
    ]


def test_random_control_strings_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</turn>\n",
        "<",
        "/",
        "turn>",
        ":",
        ": ",
        " ",
        "\n",
        "$1",
        "🙂",
        "assistant",
    ]

    def random_text(max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text(3)]), random_text(7))
            for _ in range(4)
        ]
        for _ in range(1000)
    ]
    conversations.append(
        [("assistant", text or "") for text in [*EDGE_CASE_TEXTS, "#<\\" * 50_000]]
    )
    turns = [
        (conv_id, n, *turn)
        for conv_id, conv in enumerate(conversations)
        for n, turn in enumerate(conv)
    ]
    parsed_df = parse_conversations(
        format_conversations(table(spark, turns[::-1], TURN_SCHEMA))
    )
    expected = [
        (n, conv, "".join(text for role, text in conv if role == "assistant"))
        for n, conv in enumerate(conversations)
    ]
    assert_rows(parsed_df.select("conv_id", "turns", "loss_text"), expected)
    assert not any(node in physical_plan(parsed_df) for node in ("Python", "Arrow"))


def test_digests_handle_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, "assistant", "last"),
        (1, "user", None),
        (1, "assistant", "é"),
        (1, "assistant", "é"),
        (-1, None, "x"),
    ]
    transcript = "\nx\nassistant\né\nassistant\né\nuser\n\nassistant\nlast\n"
    digests_df = compute_conversation_digests(
        table(spark, [(None, *turn) for turn in turns], TURN_SCHEMA)
    )
    assert_rows(
        digests_df,
        [(None, 5, sha256(transcript), 6, sha256("éélast"), len(transcript) + 5 * 12)],
    )


def test_long_conversation_is_split_into_parts_without_data_loss(spark):
    turns_df = table(
        spark, [(1, n, "assistant", str(n)) for n in range(1000)], TURN_SCHEMA
    )
    parts = sorted(format_conversations(turns_df, turns_per_part=100).collect())
    assert [len(part.loss_spans) for part in parts] == [100] * 10
    assert "".join(part.text for part in parts) == "".join(
        f"### assistant: {n}</turn>\n" for n in range(1000)
    )
    assert compute_conversation_digests(turns_df).first().loss_sha256 == sha256(
        "".join(map(str, range(1000)))
    )


def test_skewed_conversation_is_spread_across_partitions(spark, settings):
    turns_df = spark.range(30_000).selectExpr(
        "greatest(id, 9999) AS conv_id", "id AS turn", "'user' role", "'hi' text"
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = format_conversations(turns_df).withColumn(
            "task", spark_partition_id()
        )
        assert (
            formatted_df.filter("conv_id = 9999").select("task").distinct().count() >= 6
        )


def test_only_hot_keys_use_streaming_hash(spark, settings):
    turns_df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS conv_id",
        "IF(id < 29997, id, NULL) AS turn",
        "IF(id % 2 = 0, 'user', 'assistant') AS role",
        "concat('é', id) AS text",
    )

    def build_expected_row(conv_id: int | None, ids: range) -> tuple:
        transcript = "".join(f"{'assistant' if n % 2 else 'user'}\né{n}\n" for n in ids)
        loss_text = "".join(f"é{n}" for n in ids if n % 2)
        return (
            conv_id,
            len(ids),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(transcript) + 12 * len(ids),
        )

    hot_key_rows = [
        build_expected_row(None, range(0, 30_000, 3)),
        build_expected_row(-1, range(1, 30_000, 3)),
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        digests_df = compute_conversation_digests(turns_df)
        assert_rows(
            digests_df,
            hot_key_rows
            + [build_expected_row(n, range(n, n + 1)) for n in range(2, 30_000, 3)],
        )
    assert "MapInArrow" in physical_plan(digests_df)
    assert "Arrow" not in physical_plan(
        compute_conversation_digests(turns_df.filter("conv_id >= 0"))
    )


def test_empty_table(spark):
    assert compute_conversation_digests(table(spark, [], TURN_SCHEMA)).collect() == []
