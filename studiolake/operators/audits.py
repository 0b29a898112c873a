"""Data quality audits for keys, referential integrity and domain constraints.

A database enforces these constraints on insert. Files do not, so these audits count violations.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from studiolake.functions.clock import utc_date
from studiolake.functions.rates import zero_if_null
from studiolake.functions.rules import is_late_cancellation, is_present
from studiolake.functions.shapes import build_struct, sum_columns, union_all
from studiolake.operators.skew import get_row_weight
from studiolake.policy import Policy
from studiolake.sources import schemas


class TableProvider(Protocol):
    """An object that supports looking up tables by name."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


class ParentTable(NamedTuple):
    """A parent table, its key column, and the child tables with a foreign key of the same name."""

    table: str
    column: str
    children: tuple[str, ...]


# The constraints of the operational database.
PRIMARY_KEYS = {
    "members": ("member_id",),
    "trainers": ("trainer_id",),
    "classes": ("class_id",),
    "schedules": ("schedule_id",),
    "bookings": ("booking_id",),
    "check_ins": ("member_id", "schedule_id"),
    "trainer_sessions": ("session_id",),
    "payments": ("payment_id",),
}
UNIQUE_CONSTRAINTS = {
    ("members", "email"): "email_unique",
    ("trainers", "email"): "email_unique",
    ("cancellations", "booking_id"): "one_per_booking",
    ("attendance", "booking_id"): "one_per_booking",
}
SOURCE_FOREIGN_KEYS = (
    ParentTable(
        "members",
        "member_id",
        ("bookings", "check_ins", "trainer_sessions", "payments"),
    ),
    ParentTable("trainers", "trainer_id", ("classes", "schedules", "trainer_sessions")),
    ParentTable("classes", "class_id", ("schedules",)),
    ParentTable(
        "schedules", "schedule_id", ("bookings", "check_ins", "trainer_sessions")
    ),
    ParentTable("bookings", "booking_id", ("cancellations", "attendance")),
)
DOMAIN_CONSTRAINTS = {
    "members": {"membership_tier": f"IN {schemas.MEMBERSHIP_TIERS}"},
    "trainers": {"hourly_rate": "> 0"},
    "classes": {
        "capacity": "BETWEEN 1 AND 100",
        "duration_minutes": "> 0",
        "class_type": f"IN {schemas.CLASS_TYPES}",
    },
    "schedules": {"status": f"IN {schemas.SCHEDULE_STATUSES}"},
    "cancellations": {"cancellation_type": f"IN {schemas.CANCELLATION_TYPES}"},
    "trainer_sessions": {"duration_minutes": "> 0", "rate_charged": "> 0"},
    "payments": {
        "amount": "> 0",
        "payment_type": f"IN {schemas.PAYMENT_TYPES}",
    },
}
# Ends in \z because $ would accept a trailing line break.
PHONE_FORMAT = r"^[0-9]{3}-[0-9]{3}-[0-9]{4}\z"

# Foreign keys from the warehouse's fact tables to its dimensions.
WAREHOUSE_FOREIGN_KEYS = (
    ParentTable(
        "dim_members",
        "member_id",
        ("fact_bookings", "fact_activity_daily", "fact_member_activity_windowed"),
    ),
    ParentTable("dim_classes", "class_id", ("fact_bookings", "fact_class_sessions")),
    ParentTable("dim_trainers", "trainer_id", ("fact_bookings", "fact_class_sessions")),
    ParentTable("dim_time", "date", ("fact_activity_daily",)),
    ParentTable("fact_class_sessions", "class_session_id", ("fact_bookings",)),
)


def find_key_violations(tables: TableProvider) -> DataFrame:
    """Count null primary keys, duplicate primary keys and unique constraint violations."""
    duplicate_count = F.sum(col("count") - 1)

    def audit(
        table: str, key_counts: DataFrame, checks: Mapping[str, Column]
    ) -> DataFrame:
        report_rows = [
            build_struct(
                table_name=table, check_name=name, violations=zero_if_null(violations)
            )
            for name, violations in checks.items()
        ]
        return _aggregate_report(key_counts, report_rows)

    reports = []
    for table, key in PRIMARY_KEYS.items():
        has_null = expr(" OR ".join(f"{column} IS NULL" for column in key))
        checks = {
            "key_not_null": F.sum(when(has_null, col("count"))),
            "key_unique": duplicate_count,
        }
        reports.append(audit(table, tables[table].groupBy(*key).count(), checks))
    for (table, column), name in UNIQUE_CONSTRAINTS.items():
        key_counts = tables[table].dropna(subset=column).groupBy(column).count()
        reports.append(audit(table, key_counts, {name: duplicate_count}))
    return _with_passed_flag(union_all(reports))


def find_orphans(
    tables: TableProvider, foreign_keys: Sequence[ParentTable]
) -> DataFrame:
    """Count orphaned rows and distinct missing keys per foreign key. Null keys are ignored.

    A parent's child tables are unioned and aggregated by key, so each parent is joined only once.
    """

    def audit(parent: ParentTable) -> DataFrame:
        child_keys = union_all(
            tables[child].select(
                parent.column, get_row_weight(tables[child]).alias(child)
            )
            for child in parent.children
        )
        orphan_keys = (
            child_keys.filter(isnotnull(parent.column))
            .groupBy(parent.column)
            .agg(*sum_columns(*parent.children))
            .join(
                tables[parent.table].select(parent.column), parent.column, "left_anti"
            )
        )
        report_rows = [
            build_struct(
                table_name=child,
                column_name=parent.column,
                parent_table=parent.table,
                violations=zero_if_null(F.sum(child)),
                missing_keys=count(child),
            )
            for child in parent.children
        ]
        return _aggregate_report(orphan_keys, report_rows)

    return _with_passed_flag(union_all(map(audit, foreign_keys)))


def find_domain_violations(tables: TableProvider) -> DataFrame:
    """Count the rows that violate each allowed-value or range constraint. Nulls are ignored."""

    def audit(table: str) -> DataFrame:
        rules = {
            name: expr(f"{name} {rule}")
            for name, rule in DOMAIN_CONSTRAINTS[table].items()
        }
        report_rows = [
            build_struct(
                table_name=table, column_name=name, violations=count_if(~is_valid)
            )
            for name, is_valid in rules.items()
        ]
        return _aggregate_report(tables[table], report_rows)

    return _with_passed_flag(union_all(map(audit, DOMAIN_CONSTRAINTS)))


def find_malformed_phones(members: DataFrame) -> DataFrame:
    """Members whose phone number is given but is not like ``555-010-0001``."""
    return members.filter(~col("phone").rlike(PHONE_FORMAT)).select(
        "member_id", "phone"
    )


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Return each column's position and null count, along with the table's row count."""
    row_count = count("*")
    report_rows = [
        build_struct(
            table_name=table,
            column_name=name,
            column_position=position,
            row_count=row_count,
            null_count=row_count - count(name),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return _aggregate_report(df, report_rows)


def count_default_usage(
    table: str, df: DataFrame, defaults: Mapping[str, Column]
) -> DataFrame:
    """Count the nulls and default values in each column that has a default."""
    report_rows = [
        build_struct(
            table_name=table,
            column_name=name,
            row_count=count("*"),
            null_count=count_if(isnull(name)),
            default_count=count_if(col(name) == default),
        )
        for name, default in defaults.items()
    ]
    return _aggregate_report(df, report_rows)


def find_attendance_mismatches(
    bookings: DataFrame, attendance: DataFrame, check_ins: DataFrame
) -> DataFrame:
    """Return visits marked present in either ``attendance`` or ``check_ins``, but not both."""
    visit_key = ["member_id", "schedule_id"]
    attended = (
        attendance.filter(is_present("status"))
        .groupBy("booking_id")
        .agg(lit(1).alias("roll"))
    )
    booking_attendance = bookings.dropna(subset=visit_key).join(
        attended, "booking_id", "left"
    )
    check_in_flags = check_ins.select(
        *visit_key, is_present("attendance_status").alias("checked_in")
    )
    visits = (
        booking_attendance.select(*visit_key, "roll")
        .unionByName(check_in_flags, allowMissingColumns=True)
        .groupBy(*visit_key)
        .agg(
            count_if(isnull("checked_in")).alias("bookings"),
            (count("roll") > 0).alias("on_roll"),
            bool_or("checked_in").alias("checked_in"),
        )
    )
    issue = (
        when(col("bookings") == 0, "no_booking")
        .when(col("checked_in"), "not_on_roll")
        .when(isnull("checked_in"), "no_check_in_row")
        .otherwise("check_in_differs")
    )
    return visits.filter(col("on_roll") != col("checked_in").eqNullSafe(True)).select(
        *visit_key, issue.alias("issue"), "bookings"
    )


def find_booking_gaps(bookings: DataFrame) -> DataFrame:
    """Return date ranges with no bookings. The unpartitioned window sorts only distinct dates."""
    booking_dates = (
        bookings.select(utc_date("booked_at").alias("date")).dropna().distinct()
    )
    return (
        booking_dates.withColumn("previous", lag("date").over(Window.orderBy("date")))
        .select(
            date_add("previous", 1).alias("gap_start"),
            date_sub("date", 1).alias("gap_end"),
            (datediff("date", "previous") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def find_duplicate_rows(df: DataFrame, id_column: str, *key_columns: str) -> DataFrame:
    """Return the row count (``copies``) and lowest ID per duplicate key. Keys with nulls are ignored."""
    return (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.min(id_column).alias(f"first_{id_column}"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def reconcile_cancellation_notice(
    cancellations: DataFrame, bookings: DataFrame, schedules: DataFrame, policy: Policy
) -> DataFrame:
    """Count cancellations by their declared type and the notice derived from their timestamps.

    ``notice`` is null if either timestamp is missing. ``conflicting`` flags early cancellations
    declared as late, and vice versa.
    """
    is_late = is_late_cancellation("cancelled_at", "scheduled_at", policy)
    declared_type = col("cancellation_type")
    is_conflicting = declared_type.isin("early", "late") & (
        declared_type != col("notice")
    )
    return (
        cancellations.groupBy("booking_id", "cancelled_at", declared_type)
        .count()
        .join(bookings, "booking_id", "left")
        .join(schedules, "schedule_id", "left")
        .groupBy(
            declared_type, when(is_late, "late").when(~is_late, "early").alias("notice")
        )
        .agg(F.sum("count").alias("records"))
        .withColumn("conflicting", is_conflicting.eqNullSafe(True))
    )


def _aggregate_report(df: DataFrame, report_rows: Sequence[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one pass and return one row each, even for empty input."""
    return df.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def _with_passed_flag(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", col("violations") == 0)
