"""Reports on member engagement and booking behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from studiolake.operators import engagement
from studiolake.plans.star import ReportInput, open_star


def sort_by_member(report: DataFrame) -> DataFrame:
    """Sort a report by ``member_id``, nulls last."""
    return report.orderBy(asc_nulls_last("member_id"))


def churn_implication(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each recently active member's churn signals over the trailing 30 days."""
    star = open_star(spark, source)
    return sort_by_member(
        engagement.compute_churn_signals(star.recent_notices, star.policy)
    )


def cancellation_rate_30d(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each member's cancellation rate over the trailing 30 days."""
    recent_ledger = open_star(spark, source).recent_ledger
    return sort_by_member(
        engagement.compute_outcome_rate(recent_ledger, "cancelled", "cancellation_rate")
    )


def no_show_rate_30d(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each member's no-show rate over the trailing 30 days."""
    recent_ledger = open_star(spark, source).recent_ledger
    return sort_by_member(
        engagement.compute_outcome_rate(recent_ledger, "no_show", "no_show_rate")
    )


def class_diversity_30d(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Count the distinct class types each member booked in the trailing 30 days."""
    star = open_star(spark, source)
    return sort_by_member(
        engagement.compute_class_diversity(star.recent_bookings, star.sessions).drop(
            "bookings"
        )
    )


def attended_class_diversity_30d(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Count the distinct class types each member attended, for bookings in the trailing 30 days."""
    star = open_star(spark, source)
    return engagement.compute_attended_class_diversity(
        star.members, star.recent_ledger, star.sessions
    )


def engagement_by_tier_and_cohort(
    spark: SparkSession, source: ReportInput
) -> DataFrame:
    """Return recent no-show rates and consistency by membership tier and cohort, with subtotals."""
    star = open_star(spark, source)
    signals = engagement.compute_churn_signals(star.recent_notices, star.policy)
    return engagement.aggregate_signals_by_tier_and_cohort(signals, star.members)


def rolling_bookings_per_member(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return booking and exact distinct member counts and their ratio per sliding 30-day window."""
    star = open_star(spark, source)
    return engagement.compute_rolling_activity(star.ledger, star.policy.recent_days)


def approx_rolling_members(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Estimate distinct active members over sliding 7-, 30- and 90-day windows."""
    star = open_star(spark, source)
    return engagement.estimate_rolling_members(
        star.bookings, star.policy.activity_windows
    )


def lead_time_by_cohort(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each signup cohort's booking lead time in its first 30 days, a commitment proxy."""
    return engagement.compute_lead_time_by_cohort(
        open_star(spark, source).member_features_30d
    )


def approx_lead_time_percentiles(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Estimate booking lead time percentiles by membership tier and class type."""
    star = open_star(spark, source)
    return engagement.estimate_lead_time_percentiles(
        star.members, star.bookings, star.sessions
    )
