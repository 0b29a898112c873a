"""Member retention after signup: flags, rates and cohort analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    grouping,
    lit,
    months_between,
    sequence,
    try_divide,
    when,
)

from studiolake.functions.clock import month_start, utc_midnight
from studiolake.functions.masks import bit_range_mask, overlaps
from studiolake.functions.rates import zero_if_null
from studiolake.functions.rules import UTILIZATION_SLOTS
from studiolake.operators.ledger import filter_onboarding_bookings
from studiolake.policy import Policy


def add_member_milestones(
    members: DataFrame, booking_months: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``last_booking_date`` and ``retained_in``, the first month with a booking in the retention window.

    ``members`` must have ``member_id`` and ``join_date``; ``booking_months`` comes from ``ledger.booking_months``.
    """
    start_bit, end_bit = (
        datediff("join_date", "month") + days for days in policy.retention_span
    )
    booked_in_window = overlaps(
        col("booked_days"), bit_range_mask(start_bit, end_bit, size=31)
    )
    return (
        members.join(booking_months, "member_id", "left")
        .groupBy(*members.columns)
        .agg(
            F.max("last_booking_date").alias("last_booking_date"),
            F.min(when(booked_in_window, col("month"))).alias("retained_in"),
        )
    )


def compute_retention_flags(
    members: DataFrame, booking_months: DataFrame, policy: Policy
) -> DataFrame:
    """Flag each member with 1 if they booked within the retention window, otherwise 0."""
    return add_member_milestones(
        members.select("member_id", "join_date"), booking_months, policy
    ).select(
        "member_id",
        col("retained_in").isNotNull().cast("int").alias("retained_after_30d"),
    )


def compute_open_ended_retention(
    members: DataFrame, booking_spans: DataFrame, policy: Policy
) -> DataFrame:
    """Compute the share of members who booked on or after the first day of the retention window."""
    is_retained = datediff("last_booking_date", "join_date") >= policy.retention_span[0]
    return members.join(booking_spans, "member_id", "left").agg(
        try_divide(count_if(is_retained), count("*")).alias("retention_rate_30d"),
        count_if(is_retained).alias("retained_members"),
        count("*").alias("total_members"),
    )


def get_first_week_bookings(
    members: DataFrame, bookings: DataFrame, sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Return the tier, class type and time slot of bookings made in each member's first week."""
    return (
        filter_onboarding_bookings(bookings, members, policy.first_week_days)
        .join(sessions, "schedule_id")
        .select(
            "member_id",
            "membership_tier",
            "class_type",
            UTILIZATION_SLOTS.of("scheduled_at").alias("class_time_bucket"),
        )
    )


def compute_retention_by_first_class(
    first_week_bookings: DataFrame, retention_flags: DataFrame
) -> DataFrame:
    """Compute retention by class type booked in the first week. A member may count under several types."""
    return (
        first_week_bookings.select("member_id", "class_type")
        .distinct()
        .join(retention_flags, "member_id")
        .groupBy("class_type")
        .agg(
            count("*").alias("members"),
            avg("retained_after_30d").alias("retention_rate_30d"),
        )
        .orderBy(desc("retention_rate_30d"))
    )


def compute_stratified_retention(
    first_week_bookings: DataFrame, retention_flags: DataFrame
) -> DataFrame:
    """Compare each class type's retention with the overall rate for the same time slot and tier."""
    stratum_keys = ["class_time_bucket", "membership_tier"]
    member_keys = ["member_id", *stratum_keys]
    deduplicated = first_week_bookings.groupingSets(
        [[*member_keys, "class_type"], member_keys], *member_keys, "class_type"
    ).agg((grouping("class_type") == 1).alias("all_types"))
    rates = (
        deduplicated.join(retention_flags, "member_id")
        .groupBy("class_type", *stratum_keys, "all_types")
        .agg(
            count("*").alias("members"),
            avg("retained_after_30d").alias("retention_rate"),
        )
    )
    stratum_rate = F.max(when(col("all_types"), col("retention_rate")))
    return (
        rates.withColumn(
            "stratum_rate", stratum_rate.over(Window.partitionBy(*stratum_keys))
        )
        .filter(~col("all_types"))
        .drop("all_types")
    )


def cohort_activity(members: DataFrame, booking_months: DataFrame) -> DataFrame:
    """Count distinct active members by signup month and booking month, omitting inactive months."""
    return (
        _count_active_by_cohort_and_month(members, booking_months)
        .withColumns(
            {name: utc_midnight(name) for name in ("cohort_month", "activity_month")}
        )
        .orderBy(asc_nulls_last("cohort_month"), "activity_month")
    )


def compute_cohort_curves(
    members: DataFrame, booking_months: DataFrame, policy: Policy
) -> DataFrame:
    """Compute each cohort's monthly retention rate from its signup month through the reporting month."""
    cohort_age_months = months_between(
        lit(policy.as_of.replace(day=1)), "cohort_month"
    ).cast("int")
    cohort_spine = (
        members.groupBy(month_start("join_date").alias("cohort_month"))
        .agg(count("*").alias("cohort_size"))
        .filter(cohort_age_months >= 0)
        .withColumn("months_since_signup", explode(sequence(lit(0), cohort_age_months)))
        .withColumn(
            "activity_month", add_months("cohort_month", col("months_since_signup"))
        )
    )
    activity = _count_active_by_cohort_and_month(members, booking_months)
    active_count = zero_if_null("active_members")
    return cohort_spine.join(
        activity, ["cohort_month", "activity_month"], "left"
    ).select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        active_count.alias("active_members"),
        (active_count / col("cohort_size")).alias("retention_rate"),
    )


def _count_active_by_cohort_and_month(
    members: DataFrame, booking_months: DataFrame
) -> DataFrame:
    return (
        booking_months.withColumnRenamed("month", "activity_month")
        .join(members, "member_id")
        .groupBy(month_start("join_date").alias("cohort_month"), "activity_month")
        .agg(count("*").alias("active_members"))
    )
