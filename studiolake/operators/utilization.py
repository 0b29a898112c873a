"""Utilization metrics for sessions, time slots and trainers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, rint, when

from studiolake.functions.clock import hour_of_day
from studiolake.functions.rates import divide_half_up, zero_if_null
from studiolake.functions.rules import (
    ATTENDANCE_SLOTS,
    UTILIZATION_SLOTS,
    TimeSlots,
    is_recent,
)
from studiolake.functions.shapes import build_struct
from studiolake.operators.ledger import join_sessions_to_classes
from studiolake.policy import Policy
from studiolake.sources.folders import checkpoint


def session_minutes(policy: Policy) -> Column:
    """Return the session length: the class's ``duration_minutes``, or the policy default if null."""
    return coalesce("duration_minutes", lit(policy.default_class_minutes))


def fill_percent(seats: Column) -> Column:
    """Return seats as an integer percentage of ``capacity``, capped at 100, or 0 if there is no capacity.

    Using an integer keeps sums and comparisons exact.
    """
    capacity = col("capacity")
    percent = least(rint(seats / capacity * 100), lit(100))
    return when(capacity > 0, percent).otherwise(0).cast("int")


def recent_count_aggs(policy: Policy) -> list[Column]:
    """Return ledger aggregates for ``recent_bookings`` and their attended subset, ``recent_attended``."""
    is_recent_booking = is_recent("booked_at", policy)
    return [
        F.sum(when(is_recent_booking, col("facts"))).alias("recent_bookings"),
        F.sum(when(is_recent_booking, col("attended"))).alias("recent_attended"),
    ]


def session_usage(schedules: DataFrame, ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return every session with its ``attended_count``, ``fill_percent`` and recent booking counts."""
    booking_counts = ledger.groupBy("schedule_id").agg(
        F.sum("attended").alias("attended_count"), *recent_count_aggs(policy)
    )
    attended_count = zero_if_null("attended_count")
    return schedules.join(booking_counts, "schedule_id", "left").withColumns(
        {"attended_count": attended_count, "fill_percent": fill_percent(attended_count)}
    )


def get_recently_booked_sessions(usage: DataFrame) -> DataFrame:
    """Filter ``session_usage`` to recently booked sessions and the columns used by time-slot reports."""
    return usage.filter(col("recent_bookings") > 0).select(
        "scheduled_at", "fill_percent", "recent_bookings", "recent_attended"
    )


def compute_slot_attendance(
    usage: DataFrame, slots: TimeSlots = ATTENDANCE_SLOTS
) -> DataFrame:
    """Compute the unrounded attendance rate of recent bookings per time slot."""
    return (
        _aggregate_slot_totals(usage, slots)
        .withColumn("attendance_rate", col("attended_bookings") / col("total_bookings"))
        .drop("fill_points")
    )


def compute_slot_utilization(
    usage: DataFrame, slots: TimeSlots = UTILIZATION_SLOTS
) -> DataFrame:
    """Compute attendance and fill rates per time slot, weighting sessions by recent bookings."""
    total_bookings = col("total_bookings")
    rates = {
        "attendance_rate": divide_half_up(col("attended_bookings"), total_bookings, 4),
        "avg_fill_rate": divide_half_up(col("fill_points"), total_bookings * 100, 2),
    }
    return _aggregate_slot_totals(usage, slots).withColumns(rates).drop("fill_points")


def compute_regular_slot_utilization(
    usage: DataFrame, slots: TimeSlots = UTILIZATION_SLOTS
) -> DataFrame:
    """Return ``compute_slot_utilization`` results, excluding hours outside the named slots."""
    return compute_slot_utilization(usage, slots).filter(
        col("class_time_bucket") != slots.rest
    )


def count_attendance_by_class(ledger: DataFrame, schedules: DataFrame) -> DataFrame:
    """Count attended bookings per class ID, grouping those with no matching session under null."""
    return (
        ledger.filter(col("attended") > 0)
        .groupBy("schedule_id")
        .agg(F.sum("attended").alias("attended"))
        .join(schedules, "schedule_id", "left")
        .groupBy("class_id")
        .agg(F.sum("attended").alias("bookings"))
    )


def compute_trainer_hours(
    schedules: DataFrame, classes: DataFrame, policy: Policy
) -> DataFrame:
    """Compute scheduled hours per trainer ID, including empty and cancelled sessions."""
    minutes = when(col("scheduled_at").isNotNull(), session_minutes(policy))
    return (
        join_sessions_to_classes(schedules, classes, "left")
        .groupBy("trainer_id")
        .agg((F.sum(minutes) / 60).alias("booked_hours"))
    )


def compute_trainer_fill_rate(usage: DataFrame) -> DataFrame:
    """Compute each trainer's mean fill rate and the share of their sessions above the overall mean."""
    histogram = checkpoint(usage.groupBy("trainer_id", "fill_percent").count())
    frequency = col("count")
    percent = col("fill_percent")
    session_count = F.sum(frequency)
    fill_sum = F.sum(frequency * percent)
    overall_totals = histogram.agg(
        build_struct(sessions=session_count, points=fill_sum)
    ).scalar()
    overall_session_count = col("overall.sessions")
    overall_fill_sum = col("overall.points")
    above_mean_count = when(
        percent * overall_session_count > overall_fill_sum, frequency
    ).otherwise(0)
    return (
        histogram.filter(col("trainer_id").isNotNull())
        .withColumn("overall", overall_totals)
        .groupBy("trainer_id")
        .agg(
            session_count.alias("sessions"),
            (fill_sum / (session_count * 100)).alias("avg_fill_rate"),
            F.max(overall_fill_sum / (overall_session_count * 100)).alias(
                "overall_fill_rate"
            ),
            (F.sum(above_mean_count) / session_count).alias("share_above_overall"),
        )
    )


def compute_hourly_crowding(usage: DataFrame, policy: Policy) -> DataFrame:
    """Compute the percentage of sessions that are crowded for each UTC start hour."""
    crowded_count = count_if(col("fill_percent") > policy.crowded_percent)
    return (
        usage.filter(col("scheduled_at").isNotNull())
        .groupBy(hour_of_day("scheduled_at").alias("hour_of_day"))
        .agg(
            count("*").alias("sessions"),
            crowded_count.alias("peak_sessions"),
            (crowded_count * 100 / count("*")).alias("peak_pct"),
        )
    )


def _aggregate_slot_totals(usage: DataFrame, slots: TimeSlots) -> DataFrame:
    return (
        get_recently_booked_sessions(usage)
        .groupBy(slots.of("scheduled_at").alias("class_time_bucket"))
        .agg(
            F.sum("recent_bookings").alias("total_bookings"),
            F.sum("recent_attended").alias("attended_bookings"),
            F.sum(col("fill_percent") * col("recent_bookings")).alias("fill_points"),
        )
    )
