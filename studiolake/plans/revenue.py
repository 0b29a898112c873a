"""Revenue reports. These read the operational tables because the warehouse has no revenue data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from studiolake.functions.rules import is_recent
from studiolake.operators import revenue
from studiolake.operators.dashboard import union_panels, build_panel
from studiolake.operators.ledger import join_sessions_to_classes
from studiolake.plans.engagement import sort_by_member
from studiolake.plans.star import ReportInput, Star, open_star


def revenue_per_member(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each member's lifetime revenue."""
    return sort_by_member(
        revenue.compute_member_revenue(open_star(spark, source).sources["payments"])
    )


def revenue_per_member_30d(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each member's revenue over the trailing 30 days."""
    star = open_star(spark, source)
    recent_payments = star.sources["payments"].filter(
        is_recent("payment_date", star.policy)
    )
    return sort_by_member(revenue.compute_member_revenue(recent_payments))


def vw_membership_per_capita_revenue(
    spark: SparkSession, source: ReportInput
) -> DataFrame:
    """Return total revenue and revenue per paying member by membership tier."""
    return (
        _compute_revenue_by_tier(open_star(spark, source))
        .withColumnsRenamed(
            {"units": "members", "revenue_per_unit": "revenue_per_user"}
        )
        .orderBy(desc_nulls_first("revenue_per_user"))
    )


def vw_tenure_influence(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each trainer's personal-training revenue and tenure in days since hire."""
    return (
        _compute_revenue_by_trainer(open_star(spark, source))
        .select("tenure_days", "total_revenue")
        .orderBy(asc_nulls_last("tenure_days"))
    )


def class_type_revenue(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return personal-training revenue by the associated class type."""
    return (
        _compute_revenue_by_class_type(open_star(spark, source))
        .drop("units")
        .withColumnRenamed("revenue_per_unit", "revenue_per_session")
        .orderBy(desc_nulls_first("total_revenue"))
    )


def class_type_payment_revenue(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Attribute revenue to class types using actual payments rather than list prices."""
    tables = open_star(spark, source).sources
    sessions = join_sessions_to_classes(tables["schedules"], tables["classes"])
    return revenue.attribute_payments(
        tables["payments"], tables["trainer_sessions"], tables["bookings"], sessions
    )


def personal_training_reconciliation(
    spark: SparkSession, source: ReportInput
) -> DataFrame:
    """Find personal-training sessions whose payments differ from the list price in revenue views."""
    tables = open_star(spark, source).sources
    return revenue.find_unreconciled_sessions(
        tables["trainer_sessions"], tables["payment_links"], tables["payments"]
    )


def revenue_page(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the revenue dashboard page: revenue by membership tier, class type and trainer."""
    star = open_star(spark, source)
    return union_panels(
        [
            "label",
            "trainer_id",
            "tenure_days",
            "units",
            "total_revenue",
            "revenue_per_unit",
        ],
        build_panel(
            "membership_tier", _compute_revenue_by_tier(star), label="membership_tier"
        ),
        build_panel(
            "class_type", _compute_revenue_by_class_type(star), label="class_type"
        ),
        build_panel("trainer", _compute_revenue_by_trainer(star)),
    )


def _compute_revenue_by_tier(star: Star) -> DataFrame:
    return revenue.compute_tier_revenue(
        star.sources["members"], star.sources["payments"]
    )


def _compute_revenue_by_trainer(star: Star) -> DataFrame:
    tables = star.sources
    return revenue.compute_trainer_revenue(
        tables["trainers"], tables["trainer_sessions"], star.policy
    )


def _compute_revenue_by_class_type(star: Star) -> DataFrame:
    sessions = join_sessions_to_classes(
        star.sources["schedules"], star.sources["classes"]
    )
    return revenue.compute_session_revenue_by_class_type(
        star.sources["trainer_sessions"], sessions
    )
