"""Reports on member churn and inactivity."""

from pyspark.sql import DataFrame, SparkSession

from studiolake.operators import churn
from studiolake.operators.revenue import aggregate_member_prices
from studiolake.plans.star import ReportInput, open_star


def churn_rate_30d_view(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the share of members whose last booking is more than 30 days old."""
    star = open_star(spark, source)
    return churn.lapsed_share(star.members, star.booking_spans, star.policy)


def inactive_members(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return members with no bookings in the trailing 30 days."""
    star = open_star(spark, source)
    return churn.members_without_booking(star.members, star.recent_bookings)


def days_since_last_booking(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each member's booking recency, an early indicator of churn."""
    star = open_star(spark, source)
    return churn.booking_recency(star.members, star.booking_spans, star.policy)


def churn_definition_overlap(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Measure the overlap between the members flagged by the four churn definitions."""
    star = open_star(spark, source)
    return churn.definition_overlap(star.members, star.booking_months, star.policy)


def vw_trainer_price_churn_features(
    spark: SparkSession, source: ReportInput
) -> DataFrame:
    """Return personal-training price, engagement and churn features for each member."""
    star = open_star(spark, source)
    prices = aggregate_member_prices(star.sources["trainer_sessions"], star.policy)
    return churn.price_and_churn(star.members, star.member_totals, prices, star.policy)


def tenure_by_price_tier(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return tenure and churn by personal-training price tier (low, medium and high)."""
    star = open_star(spark, source)
    prices = aggregate_member_prices(star.sources["trainer_sessions"], star.policy)
    return churn.churn_by_price_tier(
        star.members, star.booking_spans, prices, star.policy
    )


def vw_capacity_churn_rates(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return member churn by the capacity of the classes booked, in ascending capacity order."""
    star = open_star(spark, source)
    return churn.churn_by_capacity(
        star.dim_members, star.bookings, star.sessions, star.policy
    )


def churn_by_capacity_tier(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Compare churn in small and large classes, for all members who booked and for regulars."""
    star = open_star(spark, source)
    return churn.churn_by_class_size(
        star.dim_members, star.ledger, star.sessions, star.policy
    )


def early_behaviour_churn_correlation(
    spark: SparkSession, source: ReportInput
) -> DataFrame:
    """Correlate member behaviour in the first 30 days with later churn."""
    star = open_star(spark, source)
    return churn.early_behaviour_correlations(
        star.member_features_30d, star.dim_members
    )
