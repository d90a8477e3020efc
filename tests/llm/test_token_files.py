import numpy as np
import pytest

from coinshoal.llm.token_files import count_tokens, write_token_files
from coinshoal.llm.tokens import TOKENS_SCHEMA
from tests.comparing import assert_rows
from tests.llm.corpora import table

END = 0xC450


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 1000)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    files = {
        "closed": [END, END, *[5] * 100, END, 6, END],
        # A read misaligned by one byte would see an end id spanning the first two ids.
        "left open": [0x5000, 0x00C4, END, 7, 8],
        "no end": [9] * 20,
        "empty": [],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
    result = count_tokens(spark, str(tmp_path), END, id_bytes, block_tokens).collect()
    assert_rows(
        [(row.file.rpartition("/")[2], *row[1:]) for row in result],
        [
            ("closed", 0, 0, 0, True),
            ("closed", 1, 1, 0, True),
            ("closed", 2, 2, 100, True),
            ("closed", 3, 103, 1, True),
            ("left%20open", 0, 0, 2, True),
            ("left%20open", 1, 3, 2, False),
            ("no%20end", 0, 0, 20, False),
        ],
    )


def test_written_files_contain_only_token_ids(spark, tmp_path):
    rows = [
        (1, [10, 0xFFFF, 0]),
        (None, None),
        (2, []),
        (3, list(range(END))),
        (1, [10, 0xFFFF, 0]),
    ]
    write_token_files(table(spark, rows, TOKENS_SCHEMA), str(tmp_path / "out"), END)
    written_bytes = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("out/part-*"))
    )
    assert np.frombuffer(written_bytes, "<u2").tolist() == [
        token for _, ids in rows for token in [*(ids or []), END]
    ]
    counts = count_tokens(spark, str(tmp_path / "out"), END).collect()
    assert [row.n_tokens for row in sorted(counts)] == [3, 0, 0, END, 3]


def test_empty_table(spark, tmp_path):
    write_token_files(table(spark, [], TOKENS_SCHEMA), str(tmp_path / "out"), END)
    assert count_tokens(spark, str(tmp_path / "out"), END).collect() == []


@pytest.mark.parametrize(
    ("ids", "message"), [([END], "holds the end id"), ([1 << 16], "not in range")]
)
def test_rejects_reserved_and_out_of_range_ids(spark, tmp_path, ids, message):
    with pytest.raises(Exception, match=message):
        write_token_files(
            table(spark, [(1, ids)], TOKENS_SCHEMA), str(tmp_path / "out"), END
        )


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\x01\x00\x02")
    with pytest.raises(Exception, match="ends within an id"):
        count_tokens(spark, str(tmp_path), END)
