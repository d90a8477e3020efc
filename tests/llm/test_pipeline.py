import pytest

import corpus_pipeline
from coinshoal.llm.plans import BYTE_BPE_RANKS, read_corpus_table
from coinshoal.llm.tokens import get_tokenizer_path
from coinshoal.sources.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.brute_force import rank_encoder, sha256
from tests.llm.corpora import DOC_SCHEMA, generate_text, table

# A synthetic benchmark item. Line deduplication removes the middle line from its second occurrence.
BENCHMARK_ITEM = generate_text("item", 36, 12)
FOOTER = generate_text("footer", 12)


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(docs: list[tuple], labels: list[tuple]) -> str:
        docs_with_length = [(doc_id, text, len(text or "")) for doc_id, text in docs]
        table(spark, docs_with_length, f"{DOC_SCHEMA}, n_chars long").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        table(spark, labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_expected_documents(spark, corpus):
    clean_docs = [(n, generate_text(n, 300)) for n in range(40)] + [
        (40, generate_text(40, 30_000, 50)),
        (None, generate_text("no id", 70)),
    ]
    # Deliberately corrupted text.
    low_quality_docs = [
        (100, None),
        (101, ""),
        (102, "spam " * 99),
        *((n, generate_text(n, 99).replace(" ", " | ")) for n in (103, 104)),
    ]
    footer_docs = [(n, f"{generate_text(n, 60)}\n{FOOTER}") for n in (50, 51)]
    duplicate_docs = [
        (200, clean_docs[0][1]),
        (300, f"two more {clean_docs[1][1]}"),
        clean_docs[2],
    ]
    contaminated_docs = [
        (n, f"{generate_text(n, 60)} {BENCHMARK_ITEM} {generate_text(-n, 9)}")
        for n in (400, 401)
    ]
    data_dir = corpus(
        clean_docs
        + low_quality_docs
        + footer_docs
        + duplicate_docs
        + contaminated_docs,
        [(103, 0), *((n, 1) for n in range(30))],
    )

    docs_df, removed_ids = read_corpus_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert removed_ids == [{100, 101, 102, 103, 104}, {200}, {300}, {400, 401}]
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    encode = rank_encoder(get_tokenizer_path(BYTE_BPE_RANKS)).encode_ordinary
    remaining_docs = [*clean_docs, footer_docs[0], (51, generate_text(51, 60))]
    expected = [
        (doc_id, len(encode(text)), encode(text), sha256(text))
        for doc_id, text in remaining_docs
    ]
    assert_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), expected)


def test_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).collect() == []
