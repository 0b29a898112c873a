"""Waitlist outcomes, either recorded or inferred from the order of bookings and cancellations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from studiolake.functions.clock import utc_month
from studiolake.functions.rules import is_past, is_session_active
from studiolake.functions.shapes import explode_structs, build_struct
from studiolake.operators.ledger import get_first_cancellations
from studiolake.operators.skew import compute_running_totals
from studiolake.policy import Policy
from studiolake.sources.folders import checkpoint


def summarize_recorded_outcomes(
    waitlist: DataFrame, schedules: DataFrame, policy: Policy
) -> DataFrame:
    """Aggregate recorded waitlist outcomes by class month for past sessions that took place.

    An entry that received a seat counts as ``confirmed``, even if it was also withdrawn.
    """
    past_sessions = schedules.filter(
        is_session_active("status") & is_past("scheduled_at", policy)
    )
    is_confirmed = isnotnull("confirmed_at")
    is_withdrawn = isnotnull("withdrawn_at")
    return (
        waitlist.join(past_sessions, "schedule_id")
        .groupBy(utc_month("scheduled_at").alias("class_month"))
        .agg(
            count("*").alias("waitlist_entries"),
            count_if(is_confirmed).alias("confirmed"),
            count_if(~is_confirmed & is_withdrawn).alias("withdrawn"),
            count_if(~is_confirmed & ~is_withdrawn).alias("unserved"),
            (count_if(is_confirmed) / count("*")).alias("conversion_rate"),
        )
    )


def infer_waitlist_outcomes(
    bookings: DataFrame, schedules: DataFrame, cancellations: DataFrame, policy: Policy
) -> DataFrame:
    """Infer waitlist outcomes by class month from bookings made for full sessions.

    Intended for sites that do not record a waitlist. A booking counts as a waitlist entry if the
    session's open bookings were already at capacity when it was made. Freed seats are assigned to
    entries in booking order. At session start, an entry is ``converted`` (has a seat),
    ``withdrawn`` (cancelled) or ``unserved`` (still waiting). Ties on booking time are broken in
    favour of bookings that are not cancelled before the session starts.

    Only past sessions that took place and have a positive capacity are included.
    """
    queue_totals = compute_running_totals(
        _build_queue_events(bookings, schedules, cancellations, policy),
        ["schedule_id", "class_month", "capacity"],
        "at",
        ["joined", "left", "staying"],
    )
    booked = col("joined")
    uncancelled = col("staying")

    def allocate_seats(requested: Column, running_total: Column) -> Column:
        available_seats = col("capacity") - (running_total - requested)
        return least(requested, greatest(available_seats, lit(0)))

    seated_at_booking = allocate_seats(booked, col("joined_total") - col("left_total"))
    seated_at_start = allocate_seats(uncancelled, col("staying_total"))
    entries = F.sum(booked - seated_at_booking)
    converted = F.sum(seated_at_start - least(uncancelled, seated_at_booking))
    unserved = F.sum(uncancelled - seated_at_start)
    return (
        queue_totals.filter(booked > seated_at_booking)
        .groupBy("class_month")
        .agg(
            count_distinct("schedule_id").alias("sessions"),
            entries.alias("waitlist_entries"),
            converted.alias("converted"),
            (entries - converted - unserved).alias("withdrawn"),
            unserved.alias("unserved"),
            (converted / entries).alias("conversion_rate"),
        )
    )


def _build_queue_events(
    bookings: DataFrame, schedules: DataFrame, cancellations: DataFrame, policy: Policy
) -> DataFrame:
    """Build booking and cancellation events for sessions with more bookings than seats."""
    oversubscribed = checkpoint(
        schedules.filter(is_session_active("status") & is_past("scheduled_at", policy))
        .join(bookings.groupBy("schedule_id").count(), "schedule_id")
        .filter((col("capacity") > 0) & (col("count") > col("capacity")))
        .select("schedule_id", "scheduled_at", "capacity")
    )
    session_start = col("scheduled_at")
    withdrawn_at = when(col("cancelled_at") < session_start, col("cancelled_at"))
    booking_event = build_struct(
        at=col("booked_at"), joined=1, left=0, staying=withdrawn_at.isNull().cast("int")
    )
    cancellation_event = build_struct(at=withdrawn_at, joined=0, left=1, staying=0)
    return (
        bookings.join(oversubscribed, "schedule_id")
        .join(get_first_cancellations(cancellations), "booking_id", "left")
        .filter(col("booked_at") < coalesce(withdrawn_at, session_start))
        .select(
            "schedule_id",
            utc_month(session_start).alias("class_month"),
            "capacity",
            explode_structs(booking_event, cancellation_event),
        )
        .filter(col("at").isNotNull())
    )
