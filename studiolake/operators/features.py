"""The four per-member feature tables of the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from studiolake.functions.clock import (
    MICROS_PER_SECOND,
    days_until,
    format_interval,
    micros_between,
    month_start,
    utc_midnight,
)
from studiolake.functions.rates import (
    WIDE_INTEGER,
    round_binary,
    round_scaled,
    share,
    integer_divide,
    zero_if_null,
)
from studiolake.functions.shapes import build_struct, sum_columns
from studiolake.operators.dimensions import add_churn_status
from studiolake.policy import Policy
from studiolake.sources.folders import checkpoint

DAYS_PER_MONTH = 30


def build_onboarding_features(
    members: DataFrame, onboarding_notices: DataFrame
) -> DataFrame:
    """Compute each member's booking count, outcome rates and mean lead time during onboarding.

    Lead time is reported in whole seconds. Microseconds are summed as decimals because the total
    for a shared account would overflow a 64-bit integer.
    """
    lead_micros = micros_between("booked_at", "scheduled_at").cast(WIDE_INTEGER)
    onboarding_totals = onboarding_notices.groupBy("member_id").agg(
        *sum_columns("facts", "attended", "cancelled", "late", "no_show"),
        F.sum(lead_micros * col("facts")).alias("lead_micros"),
        F.sum(when(lead_micros.isNotNull(), col("facts"))).alias("timed_facts"),
    )
    mean_lead_micros = integer_divide(col("lead_micros"), col("timed_facts"))
    return members.join(onboarding_totals, "member_id", "left").select(
        "member_id",
        month_start("join_date").alias("cohort_month"),
        zero_if_null("facts").alias("booking_count_30d"),
        round_binary(share("attended", "facts")).alias("attendance_rate_30d"),
        round_binary(share("cancelled", "facts")).alias("cancellation_rate_30d"),
        round_binary(share("late", "facts")).alias("late_cancel_rate_30d"),
        round_binary(share("no_show", "facts")).alias("no_show_rate_30d"),
        integer_divide(mean_lead_micros, MICROS_PER_SECOND).alias(
            "avg_booking_lead_time"
        ),
    )


def format_lead_time_interval(onboarding: DataFrame) -> DataFrame:
    """Format each member's mean onboarding lead time as a SQL interval string."""
    return onboarding.select(
        "member_id", format_interval(col("avg_booking_lead_time")).alias("lead_time")
    )


def build_lifetime_summary(
    members: DataFrame, totals: DataFrame, policy: Policy
) -> DataFrame:
    """Summarize each member's lifetime totals, outcome rates, tenure and churn status."""
    return add_churn_status(members, totals, policy).select(
        "member_id",
        utc_midnight("join_date").alias("signup_date"),
        "churned",
        "churn_date",
        days_until("join_date", policy.as_of).alias("tenure_days"),
        zero_if_null("facts").alias("total_bookings"),
        zero_if_null("attended").alias("total_attended"),
        round_scaled(share("attended", "facts")).alias("attendance_rate"),
        round_scaled(share("cancelled", "facts")).alias("cancellation_rate"),
        round_scaled(share("no_show", "facts")).alias("no_show_rate"),
        "last_booking_date",
    )


def compute_engagement_scores(
    members: DataFrame, totals: DataFrame, policy: Policy
) -> DataFrame:
    """Compute four engagement scores from 0 to 1 per member.

    Bookings per month are min-max scaled across all members.
    """
    tenure_days = days_until("join_date", policy.as_of)
    tenure_months = when(tenure_days < 1, 1).otherwise(tenure_days) / DAYS_PER_MONTH
    unscaled = checkpoint(
        members.join(totals, "member_id", "left").select(
            "member_id",
            (zero_if_null("facts") / tenure_months).alias("frequency"),
            round_scaled(share("attended", "facts")).alias(
                "attendance_consistency_score"
            ),
            round_scaled(share("late", "facts")).alias("late_cancel_rate"),
            round_scaled(share("no_show", "facts")).alias("no_show_rate"),
        )
    )
    bounds = unscaled.agg(
        build_struct(low=F.min("frequency"), high=F.max("frequency"))
    ).scalar()
    frequency = col("frequency")
    low = col("bounds.low")
    high = col("bounds.high")
    score = when(
        frequency.isNotNull(), round_scaled(share(frequency - low, high - low))
    )
    return unscaled.withColumn("bounds", bounds).select(
        "member_id",
        score.alias("booking_frequency_score"),
        "attendance_consistency_score",
        "late_cancel_rate",
        "no_show_rate",
    )


def assign_cohorts(members: DataFrame) -> DataFrame:
    """Assign each member to a cohort by signup month."""
    return members.select(
        "member_id",
        month_start("join_date").alias("cohort_month"),
        utc_midnight("join_date").alias("signup_date"),
    )
