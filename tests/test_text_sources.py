"""Tests for parsing dumps, price files and raw delivery lines. All malformed lines are synthetic."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from coinshoal.functions.literals import create_local_df
from coinshoal.jobs.deliveries import InvalidLinesError, parse_dump, quarantine
from coinshoal.jobs.storage import export_csv
from coinshoal.sources.raw_lines import parse_prices
from coinshoal.sources.schemas import DUMP_KEYS, TRANSACTION_SCHEMA
from coinshoal.sources.tables import read_table
from coinshoal.sources.text_files import read_dump, read_price_file, write_dump
from tests.comparing import assert_rows, rows
from tests.ledgers import dump_lines, table


@pytest.mark.parametrize("name", DUMP_KEYS)
def test_dump_round_trip_preserves_schema_and_rows(spark, messy_dir, tmp_path, name):
    source_df = read_table(spark, messy_dir, name)
    path = str(tmp_path / name)
    write_dump(source_df, path, name)
    assert read_dump(spark, path, name).dtypes == source_df.dtypes
    assert_rows(read_dump(spark, path, name), source_df)


def test_dump_reader_ignores_extra_fields_and_quotes(spark, tmp_path):
    (dump_path := tmp_path / "blocks.tsv").write_bytes(
        b'1\t"ab\t20\t3\textra\r\n2\tcd\t21\t4\n'
    )
    assert_rows(
        read_dump(spark, str(dump_path), "blocks"),
        [(1, '"ab', 20, 3), (2, "cd", 21, 4)],
    )


@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("2\t0\t7", "too few fields"),
        ("", "too few fields"),
        ("2\t0\tx\t5", "unreadable field"),
    ],
)
def test_dump_reader_fails_even_if_malformed_line_is_filtered_out(
    spark, tmp_path, line, problem
):
    (dump_path := tmp_path / "outputs.tsv").write_text(f"1\t0\t\t5\n{line}\n")
    with pytest.raises(PySparkException, match=problem):
        read_dump(spark, str(dump_path), "tx_outputs").filter("tx_id = 1").select(
            "seq"
        ).collect()


def test_read_price_file(spark, tmp_path):
    (prices_path := tmp_path / "prices.csv").write_text(
        "Date,Open,High,Low,Close,Adj Close,Volume\n"
        "2011-01-01,1,2,3,4,5.5,6\n"
        "2011-01-02,null,null,null,null,null,null\n"
    )
    expected = [
        (date(2011, 1, 1), 1.0, 2.0, 3.0, 4.0, 5.5, 6),
        (date(2011, 1, 2), *[None] * 6),
    ]
    assert_rows(read_price_file(spark, str(prices_path)), expected)


def test_csv_export_quotes_only_lists(spark, tmp_path):
    tx_rows = [
        (1, 2, 2011, 8, 9, None, "", 0.0, 0.1 + 0.2),
        (2, 2, 2011, 8, 9, 5, "6,7", -1e22, 0.04951),
        (3, 2, 2011, 8, 9, 5, ",".join(map(str, range(200_000))), 1.0, 1.0),
    ]
    assert (
        rows(
            export_csv(
                create_local_df(spark, tx_rows, TRANSACTION_SCHEMA),
                str(tmp_path / "csv"),
            )
        )
        == tx_rows
    )
    lines = sorted(
        line
        for part in (tmp_path / "csv").glob("part-*")
        for line in part.read_text().splitlines()
    )
    assert lines[:2] == [
        "1,2,2011,8,9,,,0.0,0.30000000000000004",
        '2,2,2011,8,9,5,"6,7",-1.0E22,0.04951',
    ]


def test_quarantine_reports_first_rejection_reason_and_counts_per_dump(spark, tmp_path):
    cases = [
        ("tx_outputs", "1\t0\t\t5\r", None, None),
        ("tx_outputs", "1\t0\t7\t5\textra", None, None),
        ("tx_outputs", None, "empty", None),
        ("tx_outputs", "\r", "empty", None),
        ("tx_outputs", "x\t0\t7", "short", None),
        ("tx_outputs", "1\t+0\t 7\t5", "bad_field", 2),
        ("tx_outputs", "1\t1234567890\t7\t5", "bad_field", 2),
        ("tx_outputs", "1\t0\t7\t5\n", "bad_field", 4),
        ("tx_outputs", "1\t0\t7\t5\r\r", "bad_field", 4),
        ("blocks", "1\t\t2\t3", "bad_field", 2),
        ("blocks ", None, "unknown_dump", None),
    ]
    lines_df = table(spark, "dump_lines", dump_lines(*(case[:2] for case in cases)))
    expected = [
        (line_id, name, reason, field, raw)
        for line_id, (name, raw, reason, field) in enumerate(cases, 1)
        if reason
    ]
    assert_rows(quarantine(lines_df, str(tmp_path)), expected)
    counts_df = spark.read.parquet(str(tmp_path / "counts"))
    assert_rows(counts_df, [("tx_outputs", 2, 7), ("blocks", 0, 1), ("blocks ", 0, 1)])


def test_parse_dump_quarantines_invalid_lines_or_raises_in_strict_mode(spark, tmp_path):
    delivery = dump_lines(
        ("blocks", "007\ta b\t1325375999\t2"),
        ("tx_overview", "1\t2\t3\t4"),
        ("tx_overview", "1\t2"),
    )
    lines_df = table(spark, "dump_lines", delivery)
    blocks_df = parse_dump(lines_df, "blocks", str(tmp_path / "none"), strict=True)
    assert_rows(blocks_df, [(1, 7, "a b", 1325375999, 2, 2011, 12, 31)])
    assert_rows(
        parse_dump(lines_df, "tx_overview", str(tmp_path / "aside")), [(2, 1, 2, 3, 4)]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "aside")).select("line_id"), [(3,)])
    with pytest.raises(InvalidLinesError, match="line 3 of tx_overview"):
        parse_dump(lines_df, "tx_overview", str(tmp_path / "strict"), strict=True)


def test_parse_prices_keeps_last_valid_line_per_day_without_merging_fields(spark):
    lines = [
        "2012-01-01,1,2,3,4,5,6",
        "2012-01-01,-1,.5,3.,1e2,7.25\r",
        "2012-01-01,1,2,3,4,null,6",
        "2013-02-29,1,2,3,4,5,6",
        " 2012-01-02,1,2,3,4,5,6",
        "0000-01-01,1,2,3,4,5,6",
    ]
    parsed_df = parse_prices(table(spark, "price_lines", list(enumerate(lines))))
    assert_rows(parsed_df, [(date(2012, 1, 1), None, None, None, None, 7.25, None)])
