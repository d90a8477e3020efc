"""Synthetic test corpora: random text, near-duplicates and edge-case rows."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coinshoal.functions.literals import create_local_df

DOC_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row text_crc ids id kept words size place line lines host rule part start block count score".split()

_SYLLABLES = "ka lo mi ne su ta re vi do pu zé ñu".split()


def generate_text(seed: object, n_words: int, words_per_line: int | None = None) -> str:
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    step = words_per_line or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        index, (n_old, n_new) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[index : index + n_old] = [f"edit{rng.randrange(50)}"] * n_new
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  they'LL we've\r\n\r\n  indented\ttab   \n",
    "no\u00a0break\u2003em\u0085next\u2028line \u00a0 x\x1c\x1fy \x00nul",
    "ΟΔΟΣ İstanbul Straße e\u0301 \u0301x ﬁ 漢字かな 🙂👩‍👩‍👧 ٣٤ 12345.678 ▁ Ā",
    'a<|endoftext|>b <|startoftext|> <unk> </s> "quoted"',
    "recent a\u088fb a\U00011de01 \U00010d4ax \U0010ffff",
    "#*$%&|<> same line\nsame line\nsame line\n\n\n a b a b a b a",
    "z" * 20_000,
    generate_text("long", 60_000, 40),
]
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (3, "one"),
    (3, "a tie"),
    (-(2**63), "lowest id"),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns that collide with the operators' internal ones."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
