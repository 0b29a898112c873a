"""Tests that incremental merges match a full rebuild regardless of how rows are batched."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from studiolake import plain_sql
from studiolake.jobs.incremental import (
    INCREMENTAL_TABLES,
    merge_booking_batch,
    merge_member_dimension,
)
from studiolake.plans.tables import dim_members
from studiolake.sources import store as store_module
from studiolake.sources.operational import Sources
from tests import datasets
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import at, rows


def stop(*_):
    raise ConnectionError


def test_merge_upserts_only_affected_bookings(
    spark, small_gym, gym, store, monkeypatch
):
    merge_booking_batch(store, "all", Sources.from_files(spark, small_gym))
    late_batch = gym(
        schedules=datasets.small_gym()["schedules"],
        attendance=rows("booking_id status", (7, "attended"), (99, "attended")),
    )
    upserted_rows = []

    def capture_upsert(table, facts_df, *_):
        upserted_rows.extend(collect_rows(facts_df.select("booking_id", "status")))

    monkeypatch.setattr(store, "upsert", capture_upsert)
    merge_booking_batch(store, "late", Sources.from_files(spark, late_batch))
    assert upserted_rows == [(7, "attended")]


def test_merge_prunes_partitions_between_old_and_new_bookings(
    spark, gym, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_RANGE_ROWS", 200)
    history = rows(
        "booking_id status", *[(booking_id, "no_show") for booking_id in range(1000)]
    )
    initial_batch = gym(bookings=history, attendance=history[1:])
    merge_booking_batch(store, "all", Sources.from_files(spark, initial_batch))
    # Corrupt the intermediate range partitions so that reading any of them fails.
    files = [
        Path(urlparse(file).path) for file in store.read("fact_bookings").inputFiles()
    ]
    files += [*files[0].parents[4].glob("received_*/data/*/*/*.parquet")]
    backups = {
        f: f.read_bytes() for f in files if 0 < int(f.parent.name.split("=")[1]) < 850
    }
    assert len(backups) > 20 and len({file.parents[3].name for file in backups}) == 3
    for file in backups:
        file.write_bytes(b"unreadable")

    late_batch = gym(
        bookings=rows("booking_id", (1000,)),
        attendance=[history[0] | {"status": "attended"}],
    )
    merge_booking_batch(store, "late", Sources.from_files(spark, late_batch))
    for file, content in backups.items():
        file.write_bytes(content)
    status_counts_df = store.read("fact_bookings").groupBy("status").count()
    assert_same_rows(status_counts_df, [("attended", 1), ("no_show", 1000)])


def test_initial_load_skips_checkpoint_and_read_back(
    spark, awkward, store, monkeypatch
):
    monkeypatch.setattr(store_module, "checkpoint", stop)
    monkeypatch.setattr(store, "read_matching", stop)
    merge_booking_batch(store, "all", Sources.from_files(spark, awkward))
    assert_matches_sql(
        store.read("fact_bookings"), plain_sql.load_statement("fact_bookings"), awkward
    )


def test_merge_counts_source_tables_once_and_skips_stored_tables(
    spark, gym, store, counted_files
):
    tables = datasets.small_gym()
    for batch_id in range(2):
        batch_tables = {
            table: tables[table][batch_id::2] for table in INCREMENTAL_TABLES
        }
        batch_dir = gym(schedules=tables["schedules"], **batch_tables)
        merge_booking_batch(
            store, f"part {batch_id}", Sources.from_files(spark, batch_dir)
        )
    assert sorted(Path(file).stem for file in counted_files) == sorted(
        INCREMENTAL_TABLES * 2
    )
    assert not any(
        store.obsolete_folders(f"received_{table}") for table in INCREMENTAL_TABLES
    )


def test_merge_handles_null_ids_duplicate_ids_and_empty_batches(spark, gym, store):
    attended = rows("booking_id status", (1, "attended"), (None, "attended"))
    batch_dirs = [
        gym(bookings=rows("booking_id", (None,)), attendance=attended),
        gym(),
        gym(bookings=rows("booking_id", (1,), (1,), (2,), (None,))),
        gym(bookings=rows("booking_id", (2,)), attendance=attended),
    ]
    for batch_id, batch_dir in enumerate(batch_dirs):
        merge_booking_batch(store, str(batch_id), Sources.from_files(spark, batch_dir))
    facts_df = store.read("fact_bookings").select("booking_id", "status")
    assert_same_rows(facts_df, [(1, "attended")] * 4 + [(2, "no_show")] * 2)
    assert store.count("received_bookings") == 6


def test_merge_rejects_fact_table_without_history(spark, small_gym, store):
    store.replace("fact_bookings", spark.range(1))
    with pytest.raises(ValueError, match="no history"):
        merge_booking_batch(store, "first", Sources.from_files(spark, small_gym))


def test_member_merge_stores_all_changes_and_reports_churn_updates(
    spark, small_gym, gym, store
):
    merge_member_dimension(store, dim_members(spark, small_gym))
    tables = datasets.small_gym()
    tables["members"][2]["membership_tier"] = None
    tables["members"] += rows("member_id", (5,))
    tables["bookings"] += rows(
        "booking_id member_id booked_at", (9, 1, at("2024-06-30"))
    )
    current_df = dim_members(spark, gym(**tables))

    merged_df = merge_member_dimension(store, current_df)
    assert_same_rows(
        merged_df.select("member_id", "change_type"),
        [
            (1, "updated"),
            (2, "unchanged"),
            (3, "unchanged"),
            (4, "unchanged"),
            (5, "inserted"),
        ],
    )
    assert_same_rows(store.read("dim_members"), current_df)

    rerun_df = merge_member_dimension(store, current_df)
    assert_same_rows(rerun_df.select("change_type").distinct(), [("unchanged",)])
    assert store.version("dim_members") == 2
