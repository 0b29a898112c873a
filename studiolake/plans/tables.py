"""Build individual warehouse tables without validating or writing them."""

from pyspark.sql import DataFrame, SparkSession

from studiolake.operators.features import format_lead_time_interval
from studiolake.operators.ledger import derive_attendance_from_check_ins
from studiolake.plans.star import ReportInput, Star, open_star
from studiolake.sources.operational import Sources


def with_check_in_attendance(sources: Sources) -> Sources:
    """Return sources with attendance derived from check-ins, matched on member and session."""
    attendance = derive_attendance_from_check_ins(
        sources["bookings"], sources["check_ins"]
    )
    return sources.replacing(attendance=attendance)


def fact_bookings(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return every booking with its session and outcome: attended, cancelled or no-show."""
    return open_star(spark, source).fact_bookings


def fact_bookings_from_check_ins(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the booking facts for sites that record attendance by member and session."""
    star = open_star(spark, source)
    return Star(with_check_in_attendance(star.sources), star.policy).fact_bookings


def fact_activity_daily(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return booking and outcome counts per member and booking date."""
    return open_star(spark, source).fact_activity_daily


def fact_class_sessions(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return every scheduled session with its end time, attendance count and fill rate."""
    return open_star(spark, source).fact_class_sessions


def fact_member_activity_windowed(
    spark: SparkSession, source: ReportInput
) -> DataFrame:
    """Return bookings and outcomes per member in 7, 30 and 90 day tumbling windows from signup."""
    return open_star(spark, source).fact_member_activity_windowed


def dim_members(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return every member with their churn flag and churn date."""
    return open_star(spark, source).dim_members


def dim_classes(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return every class with its type, capacity and duration."""
    return open_star(spark, source).dim_classes


def dim_trainers(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return every trainer with their hire date and specialization."""
    return open_star(spark, source).dim_trainers


def dim_time(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return a contiguous date dimension covering all bookings and sessions."""
    return open_star(spark, source).dim_time


def member_features_30d(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return churn model features describing each member's first 30 days."""
    return open_star(spark, source).member_features_30d


def lead_time_export(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each member's mean onboarding lead time as a string for a SQL interval column."""
    return format_lead_time_interval(open_star(spark, source).member_features_30d)


def member_lifetime_summary(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each member's lifetime totals, outcome rates, tenure and churn status."""
    return open_star(spark, source).member_lifetime_summary


def member_engagement_features(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return four engagement scores per member, each from 0 to 1."""
    return open_star(spark, source).member_engagement_features


def member_cohort_assignments(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each member's signup month cohort."""
    return open_star(spark, source).member_cohort_assignments
