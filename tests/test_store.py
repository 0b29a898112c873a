"""Tests that table store writes are atomic and batch replays are idempotent."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, raise_error, when

from studiolake.operators import lookups
from studiolake.session import create_report_df
from studiolake.sources import store as store_module
from studiolake.sources.schemas import SchemaError
from studiolake.sources.store import Batch, TableStore
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_report_df(spark, rows, "key bigint, value string")


def test_missing_table_error_includes_table_name(store):
    assert not store.exists("pairs")
    with pytest.raises(SchemaError, match="pairs"):
        store.read("pairs")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store, pairs):
    store.replace("pairs", pairs((1, "old")))
    snapshot_df = store.read("pairs")
    TableStore(spark, store.root.path).replace("pairs", pairs((2, "new")))
    assert_same_rows(snapshot_df, [(1, "old")])
    assert_same_rows(store.read("pairs"), [(2, "new")])
    assert len(store.obsolete_folders("pairs")) == 1


def test_failed_write_preserves_existing_rows(spark, store, pairs):
    store.replace("pairs", pairs((1, "old")))
    value = when(col("id") == 99, raise_error("lost")).otherwise("new")
    failing_df = (
        spark.range(100, numPartitions=4).select("id", value).toDF("key", "value")
    )
    with pytest.raises(PySparkException):
        store.replace("pairs", failing_df)
    with pytest.raises(PySparkException):
        store.upsert("pairs", failing_df, ["key"], Batch("feed", 1))
    assert_same_rows(store.read("pairs"), [(1, "old")])
    assert not store.has_applied("pairs", Batch("feed", 1))


def test_empty_table_preserves_schema(store, pairs):
    store.replace("pairs", pairs())
    assert store.read("pairs").dtypes == [("key", "bigint"), ("value", "string")]
    assert store.count("pairs") == 0


def test_replace_preserves_sort_order_and_counts_empty_join_result(spark, store):
    ids_df = spark.range(5, numPartitions=1)
    store.replace("ids", ids_df.sortWithinPartitions(desc("id")))
    assert collect_rows(store.read("ids")) == [(4,), (3,), (2,), (1,), (0,)]
    store.replace("ids", ids_df.join(ids_df.filter("id > 9").distinct(), "id"))
    assert store.count("ids") == 0


def test_append_is_idempotent_per_batch(store, pairs):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
    ):
        store.append("pairs", pairs((batch.number, batch.writer)), batch)
    assert_same_rows(store.read("pairs"), [(0, "a"), (1, "a"), (0, "b")])


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(store_module, "MAX_RANGE_ROWS", 200)


def get_input_folders(df) -> set[str]:
    return {file.rsplit("/", 1)[0] for file in df.inputFiles()}


def test_upserts_replace_rows_by_key_across_range_splits(store, pairs, small_ranges):
    rng = random.Random(3)
    expected = {key: [(key, "first")] for key in range(600)}
    store.replace("pairs", pairs(*[rows[0] for rows in expected.values()]))
    edge_keys = [None, -(2**63), 2**63 - 1]
    for step in range(5):
        keys = rng.sample(edge_keys, 2) + rng.sample(range(-300, 900), 100)
        updates = {key: [(key, str(step))] * rng.choice([1, 1, 2, 3]) for key in keys}
        updates[keys[-1]] *= 100
        store.upsert("pairs", pairs(*sum(updates.values(), [])), ["key"])
        expected |= updates
    assert_same_rows(store.read("pairs"), sum(expected.values(), []))
    keys_df = pairs(*[(key, "") for key in [*edge_keys, 7]])
    expected_matches = [row for key in [*edge_keys[1:], 7] for row in expected[key]]
    assert_same_rows(store.read_matching("pairs", keys_df, "key"), expected_matches)


def test_upsert_reads_and_rewrites_only_affected_ranges(store, pairs, small_ranges):
    store.upsert("pairs", pairs(*[(key**5, "old") for key in range(1000)]), ["key"])
    folders_before = get_input_folders(store.read("pairs"))
    updates_df = pairs((1, "new"), (2**60, "new"))
    assert len(folders_before) == 10
    assert len(get_input_folders(store.read_matching("pairs", updates_df, "key"))) == 2
    store.upsert("pairs", updates_df, ["key"])
    assert len(folders_before & get_input_folders(store.read("pairs"))) == 8
    assert len(store.obsolete_folders("pairs")) == 2
    assert store.count("pairs") == 1001


def test_appends_add_files_until_range_is_compacted(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_RANGE_FOLDERS", 3)
    expected, folder_counts = [(0, "old")], []
    store.replace("pairs", pairs(*expected))
    for step in range(4):
        new_rows = [(None, str(step)), (1, "same"), (1, "same")]
        append_result = store.append("pairs", pairs(*new_rows))
        assert_same_rows(append_result.rows, new_rows)
        expected += new_rows
        folder_counts.append(len(get_input_folders(store.read("pairs"))))
    assert folder_counts == [2, 3, 1, 2]
    assert len(store.obsolete_folders("pairs")) == 3
    assert_same_rows(store.read("pairs"), expected)


def test_append_rewrites_only_range_exceeding_row_limit(store, pairs, small_ranges):
    batches = [range(150), range(150, 300), [None, 1, *range(300, 450)]]
    for keys in batches[:2]:
        store.append("pairs", pairs(*[(key, "a") for key in keys]))
    folders_before = get_input_folders(store.read("pairs"))
    store.append("pairs", pairs(*[(key, "a") for key in batches[2]]))
    folders_after = get_input_folders(store.read("pairs"))
    assert (
        len(folders_before),
        len(folders_before & folders_after),
        len(folders_after),
    ) == (3, 2, 5)
    assert_same_rows(
        store.read("pairs"), [(key, "a") for keys in batches for key in keys]
    )
    matched_df = store.read_matching("pairs", pairs((1, ""), (449, "")), "key")
    assert_same_rows(matched_df, [(1, "a"), (1, "a"), (449, "a")])


def test_row_count_tracks_appends_and_upserts_across_range_splits(
    store, pairs, small_ranges
):
    for keys in ([None, 1, 1], [None, 1], range(300), [None, 1, 1]):
        batch_df = pairs(*[(key, "a") for key in keys])
        store.append("appended", batch_df)
        store.upsert("merged", batch_df, ["key"])
        for table in ("appended", "merged"):
            assert store.count(table) == store.read(table).count()


def test_reads_legacy_manifest_with_one_folder_per_range_and_no_sizes(store, pairs):
    store.append("pairs", pairs((1, "old")))
    manifest = json.loads(store.root.read_text("pairs/manifests/0000000001.json"))
    manifest["folders"] = {
        lower_bound: folder for lower_bound, (folder,) in manifest["folders"].items()
    }
    del manifest["sizes"]
    store.root.publish_text("older/manifests/0000000001.json", json.dumps(manifest))
    store.append("older", pairs((2, "new")))
    assert_same_rows(store.read("older"), [(1, "old"), (2, "new")])
    assert store.count("older") == 2


def test_key_matching_is_exact_above_broadcast_limit(
    store, pairs, small_ranges, monkeypatch
):
    monkeypatch.setattr(store_module, "MIN_FILE_ROWS", 1)
    monkeypatch.setattr(store_module, "MAX_BROADCAST_KEYS", 4)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 4)
    existing = {key: "old" for key in [None, *range(600)]}
    updates = {key: "new" for key in [None, *range(0, 700, 10)]}
    store.upsert("pairs", pairs(*existing.items()), ["key"])
    candidates_df, unmatched_df = lookups.split_by_bloom_filter(
        store.read("pairs"), pairs(*updates.items()), "key"
    )
    assert len(updates) < candidates_df.count() < unmatched_df.count()
    matched_df = store.read_matching("pairs", pairs(*updates.items()), "key")
    assert_same_rows(matched_df, [(key, "old") for key in range(0, 600, 10)])
    store.upsert("pairs", pairs(*updates.items()), ["key"])
    assert_same_rows(store.read("pairs"), list((existing | updates).items()))


def test_empty_or_replayed_upsert_leaves_rows_unchanged(store, pairs):
    store.upsert("pairs", pairs(), ["key"], Batch("feed", 0))
    assert store.read("pairs").dtypes == pairs().dtypes and store.count("pairs") == 0
    for batch_id in (1, 2, 1):
        store.upsert(
            "pairs", pairs((1, str(batch_id))), ["key"], Batch("feed", batch_id)
        )
    assert_same_rows(store.read("pairs"), [(1, "2")])


def test_appends_and_upserts_cannot_be_mixed(store, pairs):
    for _ in range(2):
        store.append("pairs", pairs((1, "a")))
    with pytest.raises(ValueError, match="merged by"):
        store.upsert("pairs", pairs((1, "b")), ["key"])


def test_published_file_cannot_be_overwritten(store):
    store.root.publish_text("notes/a.txt", "first")
    with pytest.raises(FileExistsError):
        store.root.publish_text("notes/a.txt", "second")
    assert store.root.read_text("notes/a.txt") == "first"
    assert store.root.names("notes") == ["a.txt"]
