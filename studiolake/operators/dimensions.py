"""The four dimension tables of the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    month,
    quarter,
    sequence,
    unix_date,
    weekday,
    weekofyear,
)

from studiolake.functions.clock import utc_date, utc_midnight
from studiolake.functions.rules import churn_columns
from studiolake.policy import Policy

SATURDAY = 5


def add_churn_status(
    members: DataFrame, history: DataFrame, policy: Policy
) -> DataFrame:
    """Join members to a per-member history with ``last_booking_date`` and add churn columns."""
    return members.join(history, "member_id", "left").withColumns(
        churn_columns("is_active", "last_booking_date", policy)
    )


def build_member_dimension(
    members: DataFrame, history: DataFrame, policy: Policy
) -> DataFrame:
    """Build the member dimension with signup date, tier, churn flag and churn date."""
    return add_churn_status(members, history, policy).select(
        "member_id",
        utc_midnight("join_date").alias("signup"),
        "churned",
        "churn_date",
        col("membership_tier").alias("membership_type"),
    )


def build_class_dimension(classes: DataFrame) -> DataFrame:
    """Build the class dimension with type, capacity and duration."""
    return classes.select("class_id", "class_type", "capacity", "duration_minutes")


def build_trainer_dimension(trainers: DataFrame) -> DataFrame:
    """Build the trainer dimension with hire date and specialization."""
    return trainers.select(
        "trainer_id",
        utc_midnight("hire_date").alias("hire_date"),
        col("specialty").alias("specialization"),
    )


def calendar(bookings: DataFrame, schedules: DataFrame) -> DataFrame:
    """Build the date dimension from the earliest to the latest booking or session.

    Weekdays start at 0 for Monday, and weeks use ISO numbering.
    """
    timestamps = bookings.select(col("booked_at").alias("at")).union(
        schedules.select("scheduled_at")
    )
    date_range = timestamps.agg(
        unix_date(utc_date(F.min("at"))).alias("first"),
        unix_date(utc_date(F.max("at"))).alias("last"),
    )
    days = date_range.select(explode(sequence("first", "last")).alias("day"))
    return days.select(date_from_unix_date("day").alias("date")).withColumns(
        {
            "day_of_week": weekday("date"),
            "week_of_year": weekofyear("date"),
            "month": month("date"),
            "quarter": quarter("date"),
            "is_weekend": weekday("date") >= SATURDAY,
        }
    )
