from types import SimpleNamespace

import pytest

from coinshoal.functions.literals import create_local_df
from coinshoal.sources.scratch import get_checkpoint_dir, snapshot
from coinshoal.sources.store import (
    KeyedStore,
    SettingsMismatchError,
    Store,
    YearsAlreadyStoredError,
)
from tests.comparing import assert_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(
        spark, rows, "id bigint, year int, note string"
    )


@pytest.fixture
def store(spark, tmp_path, frame):
    populated_store = Store(spark, tmp_path.as_uri())
    populated_store.add(frame((1, 2010, ""), (2, 2011, None)))
    return populated_store


def test_store_partitions_by_year_and_prunes_on_read(spark, store, tmp_path):
    assert_rows(spark.read.parquet(str(tmp_path / "year=2011")).select("id"), [(2,)])
    assert_rows(store.read([2010]), [(1, 2010, "")])
    assert all(
        "year=2010" in path and path.endswith(".snappy.parquet")
        for path in store.read([2010]).inputFiles()
    )


def test_read_returns_empty_for_missing_year_and_raises_for_missing_store(
    spark, store, tmp_path
):
    assert (
        store.read([1999]).isEmpty()
        and store.read([1999]).dtypes == store.read().dtypes
    )
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "typo")).read()


def test_add_rejects_existing_years_and_accepts_new_years(store, frame):
    new_df = frame((3, 2011, "again"), (4, 2012, "new"))
    with pytest.raises(YearsAlreadyStoredError, match="2011"):
        store.add(new_df)
    store.add(new_df, [2012, 2013])
    assert_rows(store.read().select("id"), [(1,), (2,), (4,)])
    assert (store.years(), store.complete_years()) == (
        [2010, 2011, 2012],
        [2010, 2011, 2012, 2013],
    )


def test_add_rejects_schema_mismatch(store, frame):
    with pytest.raises(ValueError, match="other columns"):
        store.add(frame((4, 2012, "new")).drop("note"))


def test_replace_does_not_affect_other_partitions_or_existing_readers(store, frame):
    before_df = store.read()
    unaffected_files = store.read([2010]).inputFiles()
    store.replace(before_df.fillna("revised"), [2011])
    assert_rows(store.read(), [(1, 2010, ""), (2, 2011, "revised")])
    assert_rows(before_df, [(1, 2010, ""), (2, 2011, None)])
    assert store.read([2010]).inputFiles() == unaffected_files


def test_read_ignores_uncommitted_writes(store, frame, power_cut):
    with power_cut(""):
        store.add(frame((3, 2012, "lost")))
    assert store.complete_years() == [2010, 2011]
    store.add(frame((3, 2012, "kept")))
    assert_rows(store.read([2012]), [(3, 2012, "kept")])
    assert [folder.split("/")[-2] for folder in store.unused_folders()] == ["year=2012"]


def test_append_is_idempotent_per_batch(store, frame):
    for batch_no in (0, 0, 1, 0, 1):
        store.append(frame((10 + batch_no, 2010, "batch")), batch_no)
    assert_rows(store.read([2010]).select("id"), [(1,), (10,), (11,)])


def test_append_accepts_out_of_order_batches(store, frame):
    for batch_no in (7, 2, 7, 3, 2):
        store.append(frame((10 + batch_no, 2010, "batch")), batch_no)
    assert_rows(store.read([2010]).select("id"), [(1,), (12,), (13,), (17,)])
    assert store.batches() == {2, 3, 7} and not store.has_batch(4)


def test_store_rejects_mismatched_settings(spark, tmp_path, frame):
    Store(spark, str(tmp_path), zone="Asia/Tokyo").add(frame((1, 2010, "")))
    with pytest.raises(SettingsMismatchError, match="Asia/Tokyo"):
        Store(spark, str(tmp_path), zone="UTC").add(frame((2, 2011, "")))
    with pytest.raises(SettingsMismatchError, match="no valuation on record"):
        Store(spark, str(tmp_path)).setting("valuation")
    assert Store(spark, str(tmp_path)).setting("zone") == "Asia/Tokyo"


def test_retire_unused_hides_stale_files_from_parquet_reads_without_deleting_them(
    spark, store, tmp_path, frame, power_cut
):
    store.replace(frame((1, 2010, "revised")), [2010])
    with power_cut(""):
        store.replace(frame((2, 2011, "lost")), [2011])
    files_before = sorted(file.name for file in tmp_path.rglob("part-*"))
    assert spark.read.parquet(str(tmp_path)).count() == 4

    assert (
        len(Store(spark, str(tmp_path)).retire_unused()) == 2
        and store.retire_unused() == []
    )
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("id", "year", "note"), store.read()
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "year=2010")).select("note"), [("revised",)]
    )
    assert sorted(file.name for file in tmp_path.rglob("part-*")) == files_before


def test_cleanup_deletes_only_stale_files_written_by_same_instance(
    spark, store, tmp_path, frame
):
    second_store = Store(spark, str(tmp_path))
    for note in ("second", "third"):
        second_store.replace(frame((1, 2010, note)), [2010])
    second_store.discard_own_leftovers()
    assert len(second_store.unused_folders()) == 2
    second_store.discard_own_leftovers(grace_seconds=0)
    assert_rows(
        spark.read.parquet(str(tmp_path / "year=2010")).select("note"),
        [("",), ("third",)],
    )
    assert_rows(store.read([2010]), [(1, 2010, "third")])


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path, frame):
    keyed_store = KeyedStore(spark, str(tmp_path), ["id"], max_layers=2)
    expected_by_id = {}
    for changes in (
        [(1, 1, "a"), (2, 1, "a")],
        [(1, 2, None)],
        [(3, 3, "c")],
        [],
        [(2, 5, "e"), (3, 5, None)],
    ):
        keyed_store.upsert(frame(*changes))
        keyed_store.discard_own_leftovers(grace_seconds=0)
        expected_by_id.update({row[0]: row for row in changes})
        assert_rows(keyed_store.read(), expected_by_id.values())
        assert len(list(tmp_path.glob("write_id=*"))) <= 2


def test_snapshot_writes_to_checkpoint_dir(spark, frame):
    checkpoint = snapshot(frame((1, 2010, "")))
    assert checkpoint.n_rows == 1
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in checkpoint.frame.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)
