"""The four fact tables of the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    when,
)

from studiolake.functions.clock import add_minutes
from studiolake.functions.rates import round_binary, round_scaled, share
from studiolake.functions.rules import is_late_cancellation, derive_booking_status
from studiolake.functions.shapes import build_struct, sum_columns
from studiolake.operators.ledger import (
    get_booking_columns,
    join_sessions_to_classes,
    get_dated_bookings,
    has_multiple_fact_rows,
    with_session_columns,
)
from studiolake.operators.skew import repeat_rows
from studiolake.operators.utilization import session_minutes
from studiolake.policy import Policy

_OUTCOMES = ("attended", "cancelled", "no_show")


def build_booking_facts(
    ledger: DataFrame,
    duplicates: DataFrame,
    counts_by_time: DataFrame,
    schedules: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Build the booking fact table with session and outcome columns.

    A booking with multiple cancellation or attendance records appears once per combination of
    them. Duplicates are preserved so that validation can report them. ``duplicates`` holds the
    ledger rows matching ``has_multiple_fact_rows``, and ``counts_by_time`` is the result of
    ``varied_times`` for those rows.
    """
    unique_facts = ledger.filter(~has_multiple_fact_rows()).select(
        *get_booking_columns(ledger),
        "cancelled_at",
        (col("attended") == 1).alias("is_attended"),
    )
    weighted_facts = _build_distinct_facts(duplicates, counts_by_time)
    # Replicate rows last so that no shuffle moves a booking's copies back into one partition.
    sessions = schedules.select("schedule_id", "class_id", "trainer_id", "scheduled_at")
    replicated_facts = repeat_rows(with_session_columns(weighted_facts, sessions))
    all_facts = with_session_columns(unique_facts, sessions).unionByName(
        replicated_facts
    )
    is_cancelled = col("cancelled_at").isNotNull()
    is_attended = col("is_attended")
    return all_facts.select(
        "booking_id",
        "member_id",
        "class_id",
        "trainer_id",
        col("booked_at").alias("booking_time"),
        col("scheduled_at").alias("class_time"),
        derive_booking_status(is_cancelled, is_attended).alias("status"),
        col("cancelled_at").alias("cancellation_time"),
        is_cancelled.alias("is_cancelled"),
        is_late_cancellation("cancelled_at", "scheduled_at", policy)
        .eqNullSafe(True)
        .alias("is_late_cancel"),
        (~is_cancelled & ~is_attended).alias("is_no_show"),
        "is_attended",
        col("schedule_id").alias("class_session_id"),
    )


def _build_distinct_facts(ledger: DataFrame, counts_by_time: DataFrame) -> DataFrame:
    """Build each booking's distinct fact rows, with their occurrence counts in ``copies``.

    Counts come from the ledger, or from ``counts_by_time`` for conflicting cancellation times.
    """

    def build_fact(
        cancelled_at: Column | None, is_attended: bool, copies: Column
    ) -> Column:
        return build_struct(
            cancelled_at=cancelled_at, is_attended=is_attended, copies=copies
        )

    ledger_facts = array(
        build_fact(None, True, col("attended")),
        build_fact(None, False, col("no_show")),
        build_fact(
            col("cancelled_at"), False, when(~col("times_differ"), col("cancelled"))
        ),
    )
    conflicting_facts = array(build_fact(col("time"), False, col("at_that_time")))
    return ledger.unionByName(counts_by_time, allowMissingColumns=True).select(
        *get_booking_columns(ledger),
        inline(when(col("time").isNull(), ledger_facts).otherwise(conflicting_facts)),
    )


def build_weighted_booking_facts(ledger: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return one row per booking with the columns its fact rows share, weighted by ``copies``."""
    return with_session_columns(ledger, schedules).select(
        "booking_id",
        "member_id",
        "class_id",
        "trainer_id",
        col("booked_at").alias("booking_time"),
        col("scheduled_at").alias("class_time"),
        col("schedule_id").alias("class_session_id"),
        col("facts").alias("copies"),
    )


def aggregate_daily_activity(ledger: DataFrame) -> DataFrame:
    """Aggregate bookings and outcomes by member and booking date (not class date)."""
    return (
        get_dated_bookings(ledger)
        .groupBy("date", "member_id")
        .agg(F.sum("facts").alias("bookings"), *sum_columns(*_OUTCOMES))
        .withColumn("attendance_rate", round_scaled(share("attended", "bookings")))
    )


def build_session_facts(
    usage: DataFrame, classes: DataFrame, policy: Policy
) -> DataFrame:
    """Build the session fact table with end time, attendance count and fill rate.

    ``usage`` is the result of ``utilization.session_usage``.
    """
    return join_sessions_to_classes(usage, classes, "left").select(
        col("schedule_id").alias("class_session_id"),
        "class_id",
        "trainer_id",
        col("scheduled_at").alias("start_time"),
        add_minutes("scheduled_at", session_minutes(policy)).alias("end_time"),
        "capacity",
        "attended_count",
        (col("fill_percent") / 100).alias("fill_rate"),
    )


def aggregate_activity_windows(
    daily_activity: DataFrame, members: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Aggregate daily activity into tumbling windows of each size, aligned to the signup date.

    Empty windows and activity before signup are excluded.
    """
    tenure = datediff("date", "join_date")
    return (
        daily_activity.join(members.select("member_id", "join_date"), "member_id")
        .filter(tenure >= 0)
        .withColumn("days", explode(lit(sorted(set(window_sizes)))))
        .groupBy(
            "member_id",
            "days",
            date_sub("date", tenure % col("days")).alias("window_start"),
        )
        .agg(*sum_columns("bookings", *_OUTCOMES))
        .select(
            "member_id",
            "window_start",
            date_add("window_start", col("days")).alias("window_end"),
            concat(col("days").cast("string"), lit("d")).alias("window_type"),
            "bookings",
            *_OUTCOMES,
            round_binary(share("attended", "bookings")).alias("attendance_rate"),
        )
    )
