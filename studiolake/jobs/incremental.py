"""Incremental upserts into stored tables, as an alternative to a full refresh."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, struct, when

from studiolake.functions.shapes import union_all
from studiolake.operators.lookups import filter_by_keys
from studiolake.plans.star import Star
from studiolake.policy import DEFAULT_POLICY, Policy
from studiolake.session import run_concurrently
from studiolake.sources.folders import Folder, checkpoint, get_shared_folder
from studiolake.sources.operational import Sources
from studiolake.sources.store import AppendResult, Batch, TableStore
from studiolake.sources.warehouse import announce_load, load_note

log = logging.getLogger(__name__)

INCREMENTAL_TABLES = ("bookings", "cancellations", "attendance")


def merge_booking_batch(
    store: TableStore,
    batch_name: str,
    batch_sources: Sources,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Merge a batch of new rows into the stored ``fact_bookings`` table.

    ``batch_sources`` contains only new bookings, cancellations and attendance, plus the full
    ``schedules`` table. New rows are appended to ``received_<table>``, so an outcome that arrives
    before its booking is retained. Facts for the affected bookings are then rebuilt from their
    full history and upserted. Only the booking id ranges that contain an affected booking are
    read and rewritten.

    The merge is idempotent: every write is recorded under ``batch_name``, so replaying a batch or
    retrying after a failure applies only the missing writes. The store must not also be the target
    of a full refresh; load the full history as the first batch.
    """
    batch = Batch(f"delivery {batch_name}")
    if store.has_applied("fact_bookings", batch):
        log.info("delivery %s has been merged already", batch_name)
        return
    if store.exists("fact_bookings") and not store.exists("received_bookings"):
        raise ValueError(
            "fact_bookings was not built from deliveries, so it has no history"
        )

    with get_shared_folder(store.spark).scratch("delivery") as scratch:
        staged = batch_sources.settled(INCREMENTAL_TABLES, scratch)
        history, count = _ingest_batch(store, staged, batch, scratch)
        bookings_df = history["bookings"]
        schedules_df = filter_by_keys(
            batch_sources["schedules"], bookings_df, "schedule_id", key_count=count
        )
        affected = staged.replacing(
            schedules=scratch.keep("schedules", schedules_df), **history
        )
        facts_df = Star(affected, policy).fact_bookings
        metadata = load_note(policy, ["late_cancel_hours"])
        store.upsert(
            "fact_bookings",
            facts_df,
            ["booking_id"],
            batch,
            metadata,
            bookings_df,
            count,
        )
    announce_load(store)


def merge_member_dimension(
    store: TableStore, current_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert new and changed members into the stored ``dim_members`` table.

    Returns the merged table with a ``change_type`` column: ``inserted``, ``updated`` if the churn
    state changed, otherwise ``unchanged``. ``policy`` must be the one used to build ``current_df``.
    The write is skipped if neither the policy nor any member has changed.
    """
    metadata = load_note(policy, ["as_of", "churn_days"])
    if not store.exists("dim_members"):
        store.upsert("dim_members", current_df, ["member_id"], note=metadata)
        announce_load(store)
        return store.read("dim_members").withColumn("change_type", lit("inserted"))

    def has_changed(*columns: str) -> Column:
        return struct(*columns) != struct(*[f"stored.{name}" for name in columns])

    stored_df = store.read("dim_members").select(
        "member_id", struct("*").alias("stored")
    )
    change_type = (
        when(isnull("stored"), "inserted")
        .when(has_changed("churned", "churn_date"), "updated")
        .otherwise("unchanged")
    )
    changes_df = checkpoint(
        current_df.join(stored_df, "member_id", "left")
        .filter(has_changed(*current_df.columns))
        .select(*current_df.columns, change_type.alias("change_type"))
    )
    previous_metadata = store.notes(["dim_members"]).get("dim_members", {})
    if (
        previous_metadata.get("policy") != metadata["policy"]
        or not changes_df.isEmpty()
    ):
        store.upsert(
            "dim_members", changes_df.drop("change_type"), ["member_id"], note=metadata
        )
        announce_load(store)
    return (
        store.read("dim_members")
        .join(changes_df.select("member_id", "change_type"), "member_id", "left")
        .fillna({"change_type": "unchanged"})
    )


def _ingest_batch(
    store: TableStore, staged: Sources, batch: Batch, scratch: Folder
) -> tuple[dict[str, DataFrame], int]:
    """Append a batch's rows and return the full history of the affected bookings, by table.

    Also returns an upper bound on the number of ``bookings`` rows in that history.
    """
    is_initial_load = not any(
        store.exists(f"received_{table}") for table in INCREMENTAL_TABLES
    )

    def append(table: str) -> AppendResult | None:
        return store.append(f"received_{table}", staged[table], batch, settled=True)

    append_results = run_concurrently(store.spark, append, INCREMENTAL_TABLES)
    if is_initial_load:
        history = {
            table: staged[table].filter(isnotnull("booking_id"))
            for table in INCREMENTAL_TABLES
        }
        return history, append_results["bookings"].row_count
    batch_dfs = [
        result.rows if result else staged[table]
        for table, result in append_results.items()
    ]
    ids_df = union_all(df.select("booking_id") for df in batch_dfs)
    affected_ids_df, count = scratch.keep_counted("touched", ids_df.distinct())

    def read_history(table: str) -> tuple[DataFrame, int]:
        history_df = store.read_matching(
            f"received_{table}", affected_ids_df, "booking_id", key_count=count
        )
        return scratch.keep_counted(f"all_{table}", history_df)

    history_with_counts = run_concurrently(
        store.spark, read_history, INCREMENTAL_TABLES
    )
    _, booking_count = history_with_counts["bookings"]
    return {table: df for table, (df, _) in history_with_counts.items()}, booking_count
