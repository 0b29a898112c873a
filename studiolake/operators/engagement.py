"""Member engagement metrics: booking activity and attendance consistency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    try_divide,
)

from studiolake.functions.clock import (
    MICROS_PER_SECOND,
    days_until,
    micros_between,
    month_start,
    utc_date,
)
from studiolake.functions.rates import divide_half_up, integer_divide, zero_if_null
from studiolake.functions.rules import ATTENDED
from studiolake.functions.shapes import sum_columns
from studiolake.operators.ledger import (
    aggregate_bookings_by_block,
    get_dated_bookings,
    member_totals,
)
from studiolake.policy import Policy
from studiolake.session import get_parallelism

# A HyperLogLog sketch with 2**13 registers has a standard error of about 1.1%.
SKETCH_BITS = 13
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def compute_churn_signals(recent_notices: DataFrame, policy: Policy) -> DataFrame:
    """Compute cancellation, no-show, frequency and consistency metrics per member id.

    Only member ids with a recent booking are included.
    """
    fact_count = col("facts")
    return member_totals(recent_notices).select(
        "member_id",
        fact_count.alias("total_bookings"),
        col("attended").alias("total_attendance"),
        col("cancelled").alias("total_cancellations"),
        col("early").alias("early_cancellations"),
        col("late").alias("late_cancellations"),
        (col("no_show") / fact_count).alias("no_show_rate"),
        days_until("first_booking_date", policy.as_of).alias("tenure_days"),
        least(fact_count / policy.frequent_bookings, lit(1.0)).alias(
            "booking_frequency_score"
        ),
        try_divide("attended", fact_count - col("early") - col("late")).alias(
            "attendance_consistency"
        ),
        (col("late") / fact_count).alias("late_cancellation_rate"),
    )


def compute_outcome_rate(ledger: DataFrame, outcome: str, alias: str) -> DataFrame:
    """Compute the fraction of fact rows with the given outcome per member id."""
    return ledger.groupBy("member_id").agg(
        (F.sum(outcome) / F.sum("facts")).alias(alias)
    )


def aggregate_signals_by_tier_and_cohort(
    signals: DataFrame, members: DataFrame
) -> DataFrame:
    """Average no-show rate and consistency by tier and signup month, including all subtotals."""
    breakdowns = lit(["tier_cohort", "tier", "cohort", "all"])
    group_keys = ["membership_tier", "cohort_month"]
    return (
        signals.join(members, "member_id")
        .withColumn("cohort_month", month_start("join_date"))
        .cube(*group_keys)
        .agg(
            get(breakdowns, grouping_id().cast("int")).alias("breakdown"),
            count("*").alias("members"),
            avg("no_show_rate").alias("avg_no_show_rate"),
            avg("attendance_consistency").alias("avg_attendance_consistency"),
        )
        .select(
            "breakdown",
            *group_keys,
            "members",
            "avg_no_show_rate",
            "avg_attendance_consistency",
        )
    )


def compute_class_diversity(bookings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count ``bookings`` and distinct ``class_types`` per member id."""
    return (
        bookings.join(sessions, "schedule_id")
        .groupBy("member_id")
        .agg(
            count("*").alias("bookings"),
            count_distinct("class_type").alias("class_types"),
        )
    )


def compute_attended_class_diversity(
    members: DataFrame, ledger: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count attended bookings and their distinct class types for every member."""
    diversity = compute_class_diversity(
        ledger.filter(col("status") == ATTENDED), sessions
    )
    return members.join(diversity, "member_id", "left").select(
        "member_id",
        zero_if_null("bookings").alias("attended_bookings"),
        zero_if_null("class_types").alias("class_types"),
    )


def compute_rolling_activity(ledger: DataFrame, window_days: int) -> DataFrame:
    """Count bookings and exact distinct members in a trailing window for each day with a booking.

    Bookings are grouped into blocks of ``window_days`` days. Each block gives a member an active
    interval from their first booking until their last booking leaves the window or their next
    interval starts. A member's intervals never overlap, so no deduplication is needed, and only
    the totals per interval start and length are exploded into days.
    """
    member_window = Window.partitionBy("member_id").orderBy("first_date")
    end = least(
        date_add("last_date", window_days), lead("first_date").over(member_window)
    )
    member_intervals = (
        aggregate_bookings_by_block(ledger, window_days)
        .select(
            col("first_date").alias("start"),
            datediff(end, "first_date").alias("length"),
        )
        .groupBy("start", "length")
        .agg(count("*").alias("members"))
    )
    booking_intervals = (
        ledger.filter(col("booked_at").isNotNull())
        .groupBy(utc_date("booked_at").alias("start"))
        .agg(*sum_columns("facts"), lit(window_days).alias("length"))
    )
    booking_count = F.sum("facts")
    member_count = zero_if_null(F.sum("members"))
    return (
        booking_intervals.unionByName(member_intervals, allowMissingColumns=True)
        .withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("start", col("age")).alias("activity_date"))
        .agg(
            booking_count.alias("rolling_bookings"),
            member_count.alias("rolling_members"),
            divide_half_up(booking_count, member_count, 2).alias(
                "avg_bookings_per_member_30d"
            ),
            bool_or(col("age") == 0).alias("has_booking"),
        )
        .filter("has_booking")
        .drop("has_booking")
        .orderBy("activity_date")
    )


def estimate_rolling_members(
    bookings: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Count bookings exactly and estimate distinct members in sliding windows of each size.

    Bookings are pre-aggregated into one HyperLogLog sketch per day before the shuffle. The
    sketches are then merged for each window.
    """
    daily_sketches = (
        get_dated_bookings(bookings)
        .groupBy("date")
        .agg(
            count("*").alias("bookings"),
            hll_sketch_agg("member_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.repartitionByRange(
            get_parallelism(bookings.sparkSession), "date"
        )
        .withColumn("window_days", explode(lit(sorted(set(window_sizes)))))
        .withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
        .groupBy(date_add("date", col("age")).alias("activity_date"), "window_days")
        .agg(
            *sum_columns("bookings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_members"),
            bool_or(col("age") == 0).alias("has_booking"),
        )
        .filter("has_booking")
        .drop("has_booking")
    )


def compute_lead_time_by_cohort(onboarding: DataFrame) -> DataFrame:
    """Average members' mean onboarding lead times by signup month, in hours."""
    return onboarding.groupBy("cohort_month").agg(
        count("*").alias("members"),
        count("avg_booking_lead_time").alias("members_with_lead_time"),
        (avg("avg_booking_lead_time") / 3600).alias("avg_lead_hours"),
    )


def estimate_lead_time_percentiles(
    members: DataFrame,
    bookings: DataFrame,
    sessions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of booking-to-class lead time in seconds, per tier and class type."""
    lead_time = integer_divide(
        micros_between("booked_at", "scheduled_at"), MICROS_PER_SECOND
    )
    estimates = percentile_approx(
        lead_time, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        bookings.filter(col("booked_at").isNotNull())
        .join(sessions.filter(col("scheduled_at").isNotNull()), "schedule_id")
        .join(members, "member_id")
        .groupBy("membership_tier", "class_type")
        .agg(
            count("*").alias("bookings"),
            *[estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )
