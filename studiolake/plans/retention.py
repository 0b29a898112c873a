"""Reports on retention and cohorts."""

from pyspark.sql import DataFrame, SparkSession

from studiolake.operators import history, retention
from studiolake.plans.star import ReportInput, Star, open_star


def load_first_week_bookings(star: Star) -> DataFrame:
    """Return the bookings that members made in their first week."""
    return retention.get_first_week_bookings(
        star.members, star.bookings, star.sessions, star.policy
    )


def retained_after_30d_by_member(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Flag whether each member booked in the second 30-day period after signup."""
    star = open_star(spark, source)
    return retention.compute_retention_flags(
        star.members, star.booking_months, star.policy
    )


def retention_rate_30d_view(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the share of members with a booking 30 or more days after signup."""
    star = open_star(spark, source)
    return retention.compute_open_ended_retention(
        star.members, star.booking_spans, star.policy
    )


def class_type_retention_association(
    spark: SparkSession, source: ReportInput
) -> DataFrame:
    """Return retention by the class types members booked in their first week, highest first."""
    star = open_star(spark, source)
    retention_flags = retained_after_30d_by_member(spark, star)
    return retention.compute_retention_by_first_class(
        load_first_week_bookings(star), retention_flags
    )


def retention_confounders(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Stratify class-type retention by time slot and membership tier to check for confounding."""
    star = open_star(spark, source)
    retention_flags = retained_after_30d_by_member(spark, star)
    return retention.compute_stratified_retention(
        load_first_week_bookings(star), retention_flags
    )


def cohort_activity(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Count active members by signup month and activity month."""
    star = open_star(spark, source)
    return retention.cohort_activity(star.members, star.booking_months)


def cohort_retention_curve(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each signup cohort's share of active members by months since signup."""
    star = open_star(spark, source)
    return retention.compute_cohort_curves(
        star.members, star.booking_months, star.policy
    )


def monthly_kpi_backfill(
    spark: SparkSession, source: ReportInput, months: int = 18
) -> DataFrame:
    """Backfill the executive KPIs as of past month starts, since refreshes keep no history."""
    star = open_star(spark, source)
    return history.compute_monthly_kpis(
        star.members, star.notices, star.booking_months, star.policy, months
    )
