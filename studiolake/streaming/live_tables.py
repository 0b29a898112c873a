"""The live tables. Each ``start_*_stream`` function starts the query that maintains one of them.

No stream has a watermark: a late row updates its own day, session or booking, and the tables
do not depend on arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    least,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from studiolake.functions.clock import days_until, utc_date
from studiolake.functions.rules import (
    is_late_cancellation,
    is_present,
    derive_booking_status,
)
from studiolake.functions.shapes import sum_columns, union_all
from studiolake.operators.ledger import (
    aggregate_bookings_by_block,
    join_sessions_to_classes,
)
from studiolake.operators.lookups import prune_by_key_ranges, filter_by_keys
from studiolake.policy import DEFAULT_POLICY, Policy
from studiolake.sources.folders import Folder
from studiolake.sources.operational import Sources
from studiolake.sources.store import Batch, TableStore
from studiolake.streaming.feed import Feed, start_table_writer

BOOKING_STATUS = "booking_status"
DAILY_BOOKINGS = "daily_bookings"
SESSION_FILL = "session_fill"
LATE_CANCELLATIONS = "late_cancellations"
ACTIVITY_SPELLS = "activity_spells"
LIVE_TABLES = (
    BOOKING_STATUS,
    DAILY_BOOKINGS,
    SESSION_FILL,
    LATE_CANCELLATIONS,
    ACTIVITY_SPELLS,
)
PENDING_OUTCOMES = "booking_status_waiting"


def start_live_table_stream(
    table: str,
    feed: Feed,
    store: TableStore,
    lookups: Sources,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start the stream of a live table by name. ``lookups`` are static until it is restarted."""
    stream_factories = {
        BOOKING_STATUS: lambda: start_booking_status_stream(feed, store),
        DAILY_BOOKINGS: lambda: start_daily_bookings_stream(feed, store, lookups),
        SESSION_FILL: lambda: start_session_fill_stream(feed, store, lookups),
        LATE_CANCELLATIONS: lambda: start_late_cancellations_stream(
            feed, store, lookups, policy
        ),
        ACTIVITY_SPELLS: lambda: start_activity_spells_stream(feed, store, policy),
    }
    return stream_factories[table]()


def start_booking_status_stream(feed: Feed, store: TableStore) -> StreamingQuery:
    """Maintain each booking's status from bookings, cancellations and attendance.

    The stored table is the state: each batch is merged with the existing rows for its bookings.
    An outcome that arrives before its booking is buffered in ``booking_status_waiting``.
    """
    spark = store.spark
    bookings = feed.read(spark, "bookings").withColumn("booked", lit(True))
    cancellations = feed.read(spark, "cancellations").withColumnRenamed(
        "cancelled_at", "cancellation_time"
    )
    attendance = feed.read(spark, "attendance").filter(is_present("status"))

    def write_batch(batch_df: DataFrame, batch: Batch, scratch: Folder) -> None:
        updates = scratch.keep("new", _merge_booking_statuses(batch_df))
        existing_dfs = [
            store.read_matching(table, updates, "booking_id").withColumn(
                "booked", lit(is_booked)
            )
            for table, is_booked in [(BOOKING_STATUS, True), (PENDING_OUTCOMES, False)]
            if store.exists(table)
        ]
        if existing_dfs:
            updates = scratch.keep(
                "merged", _merge_booking_statuses(union_all([updates, *existing_dfs]))
            )
        # Upsert pending outcomes first: a batch committed to the main table is skipped on replay.
        for table, is_booked in [(PENDING_OUTCOMES, False), (BOOKING_STATUS, True)]:
            table_updates = updates.filter(col("booked") == is_booked).drop("booked")
            store.upsert(table, table_updates, ["booking_id"], batch)

    return start_table_writer(
        BOOKING_STATUS,
        store,
        feed,
        union_all([bookings, cancellations, attendance]),
        write_batch,
    )


def start_daily_bookings_stream(
    feed: Feed, store: TableStore, lookups: Sources
) -> StreamingQuery:
    """Maintain booking counts per day and class type. Unknown classes are counted under null.

    Each batch is pre-aggregated per session before the lookup join, then added to the stored
    counts. Those have one row per day and type, so they serve as the state and are fully rewritten.
    """
    group_key = ["booking_date", "class_type"]

    def write_batch(bookings: DataFrame, batch: Batch, scratch: Folder) -> None:
        by_session = bookings.groupBy(
            utc_date("booked_at").alias("booking_date"), "schedule_id"
        )
        batch_counts = scratch.keep(
            "added", by_session.agg(count("*").alias("bookings"))
        )
        schedules = filter_by_keys(lookups["schedules"], batch_counts, "schedule_id")
        sessions = join_sessions_to_classes(schedules, lookups["classes"])
        counts = batch_counts.join(sessions, "schedule_id", "left").select(
            *group_key, "bookings"
        )
        if store.exists(DAILY_BOOKINGS):
            counts = counts.unionByName(store.read(DAILY_BOOKINGS))
        store.replace(
            DAILY_BOOKINGS,
            counts.groupBy(*group_key).agg(*sum_columns("bookings")),
            batch,
        )

    dated_bookings = feed.read(store.spark, "bookings").filter(
        col("booked_at").isNotNull()
    )
    return start_table_writer(DAILY_BOOKINGS, store, feed, dated_bookings, write_batch)


def start_session_fill_stream(
    feed: Feed, store: TableStore, lookups: Sources
) -> StreamingQuery:
    """Maintain each session's check-in count and fill rate."""
    check_in_counts = (
        feed.read(store.spark, "check_ins")
        .filter(is_present("attendance_status"))
        .groupBy("schedule_id")
        .agg(
            count("*").alias("checked_in"),
            F.max("check_in_time").alias("last_check_in"),
        )
    )

    def write_batch(batch_df: DataFrame, batch: Batch, scratch: Folder) -> None:
        updated_counts = scratch.keep("changed", batch_df)
        schedules = filter_by_keys(lookups["schedules"], updated_counts, "schedule_id")
        store.upsert(
            SESSION_FILL,
            _compute_session_fill_rates(updated_counts, schedules),
            ["schedule_id"],
            batch,
        )

    return start_table_writer(SESSION_FILL, store, feed, check_in_counts, write_batch)


def start_late_cancellations_stream(
    feed: Feed, store: TableStore, lookups: Sources, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Append one alert per late cancellation, ignoring duplicate source events.

    Events are deduplicated against the stored alerts, so on-time cancellations need no state.
    """
    event_key = ["booking_id", "cancelled_at"]

    def write_batch(batch_df: DataFrame, batch: Batch, scratch: Folder) -> None:
        events = scratch.keep("events", batch_df.distinct())
        candidate_bookings = prune_by_key_ranges(
            lookups["bookings"], events, "booking_id"
        )
        bookings = filter_by_keys(candidate_bookings, events, "booking_id")
        if store.exists(LATE_CANCELLATIONS):
            existing_alerts = store.read_matching(
                LATE_CANCELLATIONS, events, *event_key
            )
            events = events.join(existing_alerts, event_key, "left_anti")
        cancelled_bookings = scratch.keep("new", events.join(bookings, "booking_id"))
        schedules = filter_by_keys(
            lookups["schedules"], cancelled_bookings, "schedule_id"
        )
        store.append(
            LATE_CANCELLATIONS,
            _build_late_cancellation_alerts(cancelled_bookings, schedules, policy),
            batch,
        )

    cancellations = feed.read(store.spark, "cancellations").select(*event_key).dropna()
    return start_table_writer(
        LATE_CANCELLATIONS, store, feed, cancellations, write_batch
    )


def start_activity_spells_stream(
    feed: Feed, store: TableStore, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Maintain members' activity spells. A spell ends after ``policy.churn_days`` of inactivity.

    The stored spells are the only state. Each batch rewrites all spells of the members in it,
    so no stale rows remain when a late booking extends or merges spells.
    """
    gap_days = policy.churn_days

    def write_batch(bookings: DataFrame, batch: Batch, scratch: Folder) -> None:
        partial_spells = scratch.keep(
            "pieces", _build_partial_spells(bookings, gap_days)
        )
        if store.exists(ACTIVITY_SPELLS):
            existing_spells = store.read_matching(
                ACTIVITY_SPELLS, partial_spells, "member_id"
            )
            partial_spells = partial_spells.unionByName(existing_spells)
        store.upsert(
            ACTIVITY_SPELLS,
            _merge_spells(partial_spells, gap_days),
            ["member_id"],
            batch,
        )

    return start_table_writer(
        ACTIVITY_SPELLS, store, feed, feed.read(store.spark, "bookings"), write_batch
    )


def read_activity_spells(
    store: TableStore, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Read the stored spells and flag those that have ``lapsed`` by the reporting date."""
    is_lapsed = days_until("spell_end", policy.as_of) >= policy.churn_days
    return store.read(ACTIVITY_SPELLS).withColumn("lapsed", is_lapsed)


def _merge_booking_statuses(records: DataFrame) -> DataFrame:
    """Merge events and existing status rows into one row per booking. Duplicates have no effect."""
    cancellation_time = F.min("cancellation_time")
    return records.groupBy("booking_id").agg(
        F.max("member_id").alias("member_id"),
        F.max("schedule_id").alias("schedule_id"),
        derive_booking_status(
            cancellation_time.isNotNull(), bool_or(is_present("status"))
        ).alias("status"),
        cancellation_time.alias("cancellation_time"),
        bool_or("booked").eqNullSafe(True).alias("booked"),
    )


def _compute_session_fill_rates(
    check_in_counts: DataFrame, schedules: DataFrame
) -> DataFrame:
    checked_in = col("checked_in")
    capacity = col("capacity")
    fill_rate = when(capacity > 0, least(checked_in / capacity, lit(1.0))).otherwise(
        0.0
    )
    return check_in_counts.join(schedules, "schedule_id").select(
        "schedule_id",
        "capacity",
        "checked_in",
        "last_check_in",
        fill_rate.alias("fill_rate"),
        (checked_in > capacity).eqNullSafe(True).alias("over_capacity"),
    )


def _build_late_cancellation_alerts(
    cancelled_bookings: DataFrame, schedules: DataFrame, policy: Policy
) -> DataFrame:
    return (
        cancelled_bookings.join(schedules, "schedule_id")
        .filter(is_late_cancellation("cancelled_at", "scheduled_at", policy))
        .select(
            "booking_id",
            "cancelled_at",
            "member_id",
            "schedule_id",
            col("scheduled_at").alias("class_time"),
            (col("cancelled_at") >= col("scheduled_at")).alias("after_start"),
        )
    )


def _build_partial_spells(bookings: DataFrame, gap_days: int) -> DataFrame:
    """Aggregate bookings per member into blocks of ``gap_days``. A block never spans two spells."""
    return aggregate_bookings_by_block(bookings, gap_days).withColumnsRenamed(
        {"first_date": "spell_start", "last_date": "spell_end"}
    )


def _merge_spells(partial_spells: DataFrame, gap_days: int) -> DataFrame:
    """Merge each member's partial spells that overlap or are less than ``gap_days`` apart."""
    member_window = Window.partitionBy("member_id").orderBy(unix_date("spell_start"))
    max_previous_end = F.max("spell_end").over(
        member_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (datediff("spell_start", max_previous_end) < gap_days).eqNullSafe(
        True
    )
    return (
        partial_spells.withColumn("opens", when(~is_continuation, col("spell_start")))
        .withColumn("spell_start", F.max("opens").over(member_window))
        .groupBy("member_id", "spell_start")
        .agg(F.max("spell_end").alias("spell_end"), F.sum("bookings").alias("bookings"))
    )
