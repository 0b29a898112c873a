"""Data quality reports for the source tables and the warehouse built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studiolake.functions.clock import utc_date
from studiolake.operators import audits
from studiolake.operators.validation import UNIQUE_KEY, find_failing_keys
from studiolake.plans.star import ReportInput, open_star
from studiolake.sources.folders import checkpoint
from studiolake.sources.schemas import MONEY_TOTAL

# Warehouse checks that can fail because of bad source data. The others hold by construction.
BOOKING_CHECKS = (
    "not_null:member_id",
    "not_null:class_id",
    "booking_before_class",
    UNIQUE_KEY,
)
SESSION_AND_MEMBER_CHECKS = {
    "fact_class_sessions": ("not_null:class_id", "start_before_end"),
    "member_features_30d": ("not_null:cohort_month",),
    "member_cohort_assignments": ("not_null:cohort_month",),
    "member_lifetime_summary": ("tenure_non_negative",),
}


def source_keys(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find null or duplicate keys, duplicate emails, and bookings with multiple outcome records."""
    return audits.find_key_violations(open_star(spark, source).sources)


def source_foreign_keys(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find orphaned rows for every foreign key in the source tables."""
    return audits.find_orphans(
        open_star(spark, source).sources, audits.SOURCE_FOREIGN_KEYS
    )


def source_domains(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find rows that violate the operational database's allowed-value and range constraints."""
    return audits.find_domain_violations(open_star(spark, source).sources)


def source_phone_format(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find members with malformed phone numbers."""
    return audits.find_malformed_phones(open_star(spark, source).sources["members"])


def attendance_reconciliation(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find mismatches between attendance records and check-ins."""
    tables = open_star(spark, source).sources
    return audits.find_attendance_mismatches(
        tables["bookings"], tables["attendance"], tables["check_ins"]
    )


def booking_date_gaps(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find date ranges with no bookings, which suggest an outage or a missing extract."""
    return audits.find_booking_gaps(open_star(spark, source).bookings)


def duplicate_charges(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find duplicate same-day membership charges, which inflate the revenue reports."""
    payments = open_star(spark, source).sources["payments"]
    charges = payments.filter(
        (col("payment_type") == "membership") & (col("amount") > 0)
    )
    dated_charges = charges.withColumn("payment_day", utc_date("payment_date"))
    duplicates = audits.find_duplicate_rows(
        dated_charges, "payment_id", "member_id", "payment_day", "amount"
    )
    excess_amount = col("amount") * (col("copies") - 1)
    return duplicates.withColumn("excess_amount", excess_amount.cast(MONEY_TOTAL))


def duplicate_sessions(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find duplicate sessions, which split a class's bookings and understate fill rates."""
    schedules = open_star(spark, source).schedules
    return audits.find_duplicate_rows(
        schedules, "schedule_id", "class_id", "trainer_id", "scheduled_at"
    )


def cancellation_type_agreement(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Reconcile declared cancellation types with the timestamp-derived types used in reports."""
    star = open_star(spark, source)
    return audits.reconcile_cancellation_notice(
        star.sources["cancellations"], star.bookings, star.schedules, star.policy
    )


def validation_failed_rows(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Find the bookings, sessions and members that fail validation and need fixing upstream."""
    star = open_star(spark, source)
    failures = [find_failing_keys("fact_bookings", star.counted_facts, BOOKING_CHECKS)]
    for table, checks in SESSION_AND_MEMBER_CHECKS.items():
        failures.append(find_failing_keys(table, getattr(star, table), checks))
    return audits.union_all(failures)


def warehouse_referential_integrity(
    spark: SparkSession, source: ReportInput
) -> DataFrame:
    """Find fact rows whose foreign keys have no match in the warehouse dimensions."""
    star = open_star(spark, source)
    table_names = {
        table
        for fk in audits.WAREHOUSE_FOREIGN_KEYS
        for table in (fk.table, *fk.children)
    }
    tables = star.tables(table_names - {"fact_bookings"})
    booking_keys = star.counted_facts[
        "member_id", "class_id", "trainer_id", "class_session_id", "copies"
    ]
    return audits.find_orphans(
        tables | {"fact_bookings": checkpoint(booking_keys)},
        audits.WAREHOUSE_FOREIGN_KEYS,
    )
