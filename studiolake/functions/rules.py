"""Central definitions of the business rules shared across tables and reports."""

from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, date_add, lit, when

from studiolake.functions.clock import (
    days_until,
    minute_of_day,
    add_hours,
    utc_midnight,
)
from studiolake.policy import Policy

# Booking statuses.
ATTENDED = "attended"
CANCELLED = "cancelled"
NO_SHOW = "no_show"

PRICE_TIERS = ("low", "medium", "high")


@dataclass(frozen=True)
class TimeSlots:
    """Named UTC time-of-day ranges (end exclusive), with ``rest`` as the fallback slot."""

    times: dict[str, tuple[time, time]]
    rest: str

    @property
    def minutes(self) -> dict[str, range]:
        """The minute-of-day range for each slot."""
        return {
            name: range(start.hour * 60 + start.minute, end.hour * 60 + end.minute)
            for name, (start, end) in self.times.items()
        }

    def of(self, timestamp: Column | str) -> Column:
        """Return the slot for a timestamp. Null maps to the fallback slot."""
        return self.of_minute(minute_of_day(timestamp))

    def of_minute(self, minute: Column) -> Column:
        """Return the slot for a minute of the day."""
        matches = [
            when(minute.between(span[0], span[-1]), name)
            for name, span in self.minutes.items()
        ]
        return coalesce(*matches, lit(self.rest))


# The evening slot ends at 21:00 for utilization reporting, but at 19:00 for attendance.
UTILIZATION_SLOTS = TimeSlots(
    {
        "morning": (time(6, 0), time(12, 0)),
        "afternoon": (time(12, 0), time(16, 30)),
        "evening": (time(16, 30), time(21, 0)),
    },
    rest="off_hours",
)
ATTENDANCE_SLOTS = TimeSlots(
    UTILIZATION_SLOTS.times | {"evening": (time(16, 30), time(19, 0))}, rest="closed"
)


def is_recent(timestamp_col: str, policy: Policy) -> Column:
    """Return whether a timestamp is in the lookback window. Supports predicate pushdown."""
    return col(timestamp_col) >= utc_midnight(policy.recent_from)


def is_past(timestamp_col: str, policy: Policy) -> Column:
    """Return whether a timestamp is before the reporting date."""
    return col(timestamp_col) < utc_midnight(policy.as_of)


def is_present(status_col: str) -> Column:
    """Return whether an attendance status is exactly ``attended``; never null."""
    return col(status_col).eqNullSafe(ATTENDED)


def is_session_active(schedule_status_col: str) -> Column:
    """Return whether a session is not cancelled. A null or unknown status counts as active."""
    return ~col(schedule_status_col).eqNullSafe(CANCELLED)


def is_late_cancellation(
    cancellation_time_col: str, class_time_col: str, policy: Policy
) -> Column:
    """Return whether a cancellation was made after the cutoff; null if either time is null."""
    return col(cancellation_time_col) > add_hours(
        class_time_col, -policy.late_cancel_hours
    )


def derive_booking_status(cancelled: Column, attended: Column) -> Column:
    """Derive the booking status. Cancelled takes precedence over attended; default is no-show."""
    return when(cancelled, CANCELLED).when(attended, ATTENDED).otherwise(NO_SHOW)


def churn_columns(
    is_active_col: str, last_booking_col: str, policy: Policy
) -> dict[str, Column]:
    """Build the ``churned`` and ``churn_date`` columns.

    A member has churned if the account is not active and the last booking is at least
    ``policy.churn_days`` days old. Members with no bookings are never marked as churned.
    """
    is_dormant = days_until(last_booking_col, policy.as_of) >= policy.churn_days
    churned = ~col(is_active_col).eqNullSafe(True) & is_dormant.eqNullSafe(True)
    churn_date = utc_midnight(date_add(last_booking_col, policy.churn_days))
    return {"churned": churned, "churn_date": when(churned, churn_date)}


def price_tier(total: Column, policy: Policy, sessions: Column | int = 1) -> Column:
    """Bucket the exact mean price ``total / sessions`` into a tier. A null price maps to high."""
    low, medium, high = PRICE_TIERS
    medium_threshold, high_threshold = policy.price_tier_bounds
    return (
        when(total < sessions * medium_threshold, low)
        .when(total < sessions * high_threshold, medium)
        .otherwise(high)
    )


def is_large_class(capacity_col: str, policy: Policy) -> Column:
    """Return whether capacity meets the large-class threshold; false if capacity is null."""
    return (col(capacity_col) >= policy.large_class_capacity).eqNullSafe(True)
