"""Test Store atomic commits, upserts and temporary tables."""

import random
from pathlib import Path

import pytest

from coverloom.schemas import INT, STRING, record
from coverloom.sources.frames import create_literal_df
from coverloom.sources.scratch import materialize, get_shared_dir
from coverloom.sources.store import PartitionSpec, Store, bucket_by
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, record(key=STRING, value=INT), pairs)


def test_transaction_rolls_back_on_error(spark, tmp_path, rows):
    store = Store(spark, str(tmp_path))
    with store.commit() as txn:
        txn.replace("kept", rows(("a", 1)))
    with pytest.raises(RuntimeError), store.commit() as txn:
        txn.append("kept", rows(("b", 2)))
        txn.replace("new", rows(("c", 3)))
        assert txn.read("kept").count() == 2
        raise RuntimeError
    for reader in (store, Store(spark, str(tmp_path))):
        assert_rows_equal(reader.read("kept"), [("a", 1)])
        with pytest.raises(KeyError):
            reader.read("new")


@pytest.mark.parametrize("bucketed_by", [None, "key", "value"])
def test_upserts_match_reference_model_before_and_after_compaction(
    spark, tmp_path, rows, bucketed_by
):
    keys = ["a", "b", "c", "", None]
    rng = random.Random(5)
    expected = [(key, -1) for key in keys]
    initial_tables = {"table": rows(*expected)}
    for step in range(7):
        added = [(rng.choice(keys), step) for _ in range(rng.randrange(3))]
        removed = [*added, (rng.choice(keys), 0)] if step % 2 else added
        store = Store(spark, str(tmp_path), initial_tables)
        if bucketed_by and not step:
            store.partitions["table"] = bucket_by(spark, bucketed_by)
        with store.commit() as txn:
            if step % 5 == 4:
                txn.append("table", rows(*added))
                removed = []
            else:
                txn.upsert(
                    "table", rows(*added), ["key"], rows(*removed) if step % 2 else None
                )
        expected = [row for row in expected if row[0] not in dict(removed)] + added
        assert_rows_equal(store.read("table"), expected)
    for row in expected:
        assert (
            row
            in set(collect_rows(store.read_near("table", rows(row))))
            <= set(expected)
        )
    store.compact()
    assert_rows_equal(
        spark.read.parquet(*store.folders_in_use()).drop("bucket"), expected
    )


@pytest.mark.parametrize("key", ["key", "value"])
def test_upsert_rewrites_only_affected_partitions_and_read_is_plain_scan(
    spark, tmp_path, rows, key
):
    store = Store(spark, str(tmp_path))
    store.partitions["table"] = PartitionSpec("tens", "value", "int(value div 10)")
    with store.commit() as txn:
        txn.replace("table", rows(("a", 1), ("b", 2), ("c", 10), ("d", None)))
    files_before = set(store.read("table").inputFiles())
    with store.commit() as txn:
        txn.upsert("table", rows(("a", 3)), [key], rows(("a", 1), ("d", None)))
    files_after = set(Store(spark, str(tmp_path)).read("table").inputFiles())
    assert_rows_equal(spark.read.parquet(*files_after), [("a", 3), ("b", 2), ("c", 10)])
    assert files_before & files_after == {
        file for file in files_before if "/tens=1/" in file
    }


def test_committed_batch_ids_are_tracked_per_writer(spark, tmp_path):
    with Store(spark, str(tmp_path)).commit("feed", 4):
        pass
    store = Store(spark, str(tmp_path))
    assert store.has_batch("feed", 4)
    assert not store.has_batch("feed", 5) and not store.has_batch("other", 0)


def test_concurrent_writer_is_rejected(spark, tmp_path, rows):
    first_store = Store(spark, str(tmp_path))
    second_store = Store(spark, str(tmp_path))
    with first_store.commit() as txn:
        txn.replace("table", rows(("a", 1)))
    with pytest.raises(FileExistsError), second_store.commit() as txn:
        txn.replace("table", rows(("b", 2)))
    assert_rows_equal(Store(spark, str(tmp_path)).read("table"), [("a", 1)])


def test_overlapping_transactions_on_same_store_do_not_lose_updates(
    spark, tmp_path, rows
):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.commit(), store.commit() as inner_txn:
        inner_txn.replace("table", rows(("a", 1)))
    assert_rows_equal(store.read("table"), [("a", 1)])


def test_append_rejects_schema_mismatch(spark, tmp_path, rows):
    with Store(spark, str(tmp_path)).commit() as txn:
        txn.replace("table", rows(("a", 1)))
        with pytest.raises(ValueError, match="holds"):
            txn.append(
                "table", rows(("a", 1)).selectExpr("key", "string(value) AS value")
            )


def test_temp_tables_use_shared_dir_and_are_deleted_after_commit(spark, tmp_path, rows):
    shared_dir = Path(get_shared_dir(spark))
    assert shared_dir == Path(spark.conf.get("spark.checkpoint.dir"))
    outside_txn_df = materialize(rows(("a", 1)))
    paths_before = set(shared_dir.iterdir())
    with Store(spark, str(tmp_path)).commit():
        materialize(outside_txn_df)
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before
    assert_rows_equal(outside_txn_df, [("a", 1)])
