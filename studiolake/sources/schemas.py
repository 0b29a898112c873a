"""Declared schemas of the operational tables and of the warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl

from studiolake.functions.clock import utc_midnight
from studiolake.policy import Policy

Schema = dict[str, str]

MONEY_TOTAL = "decimal(28,2)"

# The values that the operational database allows in its categorical columns.
MEMBERSHIP_TIERS = ("basic", "standard", "premium")
CLASS_TYPES = ("cardio", "strength", "flexibility", "hiit")
SCHEDULE_STATUSES = ("scheduled", "completed", "cancelled")
CANCELLATION_TYPES = ("early", "late", "system")
PAYMENT_TYPES = ("membership", "personal_training", "drop_in")

SOURCE_SCHEMAS: dict[str, Schema] = {
    "members": {
        "member_id": "bigint",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "date_of_birth": "date",
        "join_date": "date",
        "membership_tier": "string",
        "is_active": "boolean",
    },
    "trainers": {
        "trainer_id": "bigint",
        "full_name": "string",
        "email": "string",
        "hire_date": "date",
        "specialty": "string",
        "hourly_rate": "decimal(18,2)",
    },
    "classes": {
        "class_id": "bigint",
        "class_name": "string",
        "trainer_id": "bigint",
        "capacity": "int",
        "duration_minutes": "int",
        "class_type": "string",
    },
    "schedules": {
        "schedule_id": "bigint",
        "class_id": "bigint",
        "trainer_id": "bigint",
        "scheduled_at": "timestamp",
        "capacity": "int",
        "status": "string",
    },
    "bookings": {
        "booking_id": "bigint",
        "member_id": "bigint",
        "schedule_id": "bigint",
        "booked_at": "timestamp",
    },
    "cancellations": {
        "booking_id": "bigint",
        "cancelled_at": "timestamp",
        "cancellation_type": "string",
    },
    "attendance": {"booking_id": "bigint", "status": "string"},
    "check_ins": {
        "member_id": "bigint",
        "schedule_id": "bigint",
        "check_in_time": "timestamp",
        "attendance_status": "string",
    },
    "trainer_sessions": {
        "session_id": "bigint",
        "trainer_id": "bigint",
        "member_id": "bigint",
        "session_date": "date",
        "duration_minutes": "int",
        "rate_charged": "decimal(5,2)",
        "schedule_id": "bigint",
    },
    "payments": {
        "payment_id": "bigint",
        "member_id": "bigint",
        "amount": "decimal(18,2)",
        "payment_date": "timestamp",
        "payment_type": "string",
        "notes": "string",
    },
    "payment_links": {
        "payment_id": "bigint",
        "booking_id": "bigint",
        "session_id": "bigint",
    },
    "waitlist": {
        "entry_id": "bigint",
        "member_id": "bigint",
        "schedule_id": "bigint",
        "joined_at": "timestamp",
        "confirmed_at": "timestamp",
        "withdrawn_at": "timestamp",
    },
}

# Not every site has these tables, so they are extracted only on request.
OPTIONAL_TABLES = ("check_ins", "payment_links", "waitlist")
EXTRACTED_TABLES = tuple(name for name in SOURCE_SCHEMAS if name not in OPTIONAL_TABLES)

_OUTCOME_COUNTS: Schema = {
    "bookings": "bigint",
    "attended": "bigint",
    "cancelled": "bigint",
    "no_show": "bigint",
    "attendance_rate": "double",
}

DIMENSION_SCHEMAS: dict[str, Schema] = {
    "dim_members": {
        "member_id": "bigint",
        "signup": "timestamp",
        "churned": "boolean",
        "churn_date": "timestamp",
        "membership_type": "string",
    },
    "dim_classes": {
        "class_id": "bigint",
        "class_type": "string",
        "capacity": "int",
        "duration_minutes": "int",
    },
    "dim_trainers": {
        "trainer_id": "bigint",
        "hire_date": "timestamp",
        "specialization": "string",
    },
    "dim_time": {
        "date": "date",
        "day_of_week": "int",
        "week_of_year": "int",
        "month": "int",
        "quarter": "int",
        "is_weekend": "boolean",
    },
}

FACT_SCHEMAS: dict[str, Schema] = {
    "fact_bookings": {
        "booking_id": "bigint",
        "member_id": "bigint",
        "class_id": "bigint",
        "trainer_id": "bigint",
        "booking_time": "timestamp",
        "class_time": "timestamp",
        "status": "string",
        "cancellation_time": "timestamp",
        "is_cancelled": "boolean",
        "is_late_cancel": "boolean",
        "is_no_show": "boolean",
        "is_attended": "boolean",
        "class_session_id": "bigint",
    },
    "fact_activity_daily": {"date": "date", "member_id": "bigint", **_OUTCOME_COUNTS},
    "fact_class_sessions": {
        "class_session_id": "bigint",
        "class_id": "bigint",
        "trainer_id": "bigint",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "capacity": "int",
        "attended_count": "bigint",
        "fill_rate": "double",
    },
    "fact_member_activity_windowed": {
        "member_id": "bigint",
        "window_start": "date",
        "window_end": "date",
        "window_type": "string",
        **_OUTCOME_COUNTS,
    },
}

FEATURE_SCHEMAS: dict[str, Schema] = {
    "member_features_30d": {
        "member_id": "bigint",
        "cohort_month": "date",
        "booking_count_30d": "bigint",
        "attendance_rate_30d": "double",
        "cancellation_rate_30d": "double",
        "late_cancel_rate_30d": "double",
        "no_show_rate_30d": "double",
        "avg_booking_lead_time": "bigint",
    },
    "member_lifetime_summary": {
        "member_id": "bigint",
        "signup_date": "timestamp",
        "churned": "boolean",
        "churn_date": "timestamp",
        "tenure_days": "int",
        "total_bookings": "bigint",
        "total_attended": "bigint",
        "attendance_rate": "double",
        "cancellation_rate": "double",
        "no_show_rate": "double",
        "last_booking_date": "date",
    },
    "member_engagement_features": {
        "member_id": "bigint",
        "booking_frequency_score": "double",
        "attendance_consistency_score": "double",
        "late_cancel_rate": "double",
        "no_show_rate": "double",
    },
    "member_cohort_assignments": {
        "member_id": "bigint",
        "cohort_month": "date",
        "signup_date": "timestamp",
    },
}

WAREHOUSE_SCHEMAS = DIMENSION_SCHEMAS | FACT_SCHEMAS | FEATURE_SCHEMAS

# Columns that are stored under another name: DATE is a reserved word in many databases.
STORED_COLUMN_NAMES = {"dim_time": {"date": "date_pk"}}

# Durations in whole seconds, which a database may store as an interval or an interval string.
DURATION_COLUMNS = {"member_features_30d": "avg_booking_lead_time"}


class SchemaError(ValueError):
    """A table or one of its required columns is missing."""


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_column_defaults(policy: Policy) -> dict[str, dict[str, Column]]:
    """Return the operational database's default values for omitted columns, by table."""
    now = utc_midnight(policy.as_of)
    return {
        "members": {"join_date": lit(policy.as_of), "is_active": lit(True)},
        "schedules": {"status": lit("scheduled")},
        "bookings": {"booked_at": now},
        "payments": {"payment_date": now},
    }


def conform_to_schema(
    df: DataFrame,
    table: str,
    schema: Schema,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select exactly the declared columns, in order, and cast them to their declared types.

    Defaults apply only to missing columns. Nulls in an existing column stay null,
    and NaN becomes null.

    Raises:
        SchemaError: A declared column is missing and has no default.
    """
    columns = dict(defaults or {}) | {
        name.lower(): col(f"`{name}`") for name in df.columns
    }
    missing = [name for name in schema if name not in columns]
    if missing:
        raise SchemaError(f"table {table} lacks the column(s) {', '.join(missing)}")

    def cast_column(name: str, dtype: str) -> Column:
        column = columns[name].cast(dtype)
        return nanvl(column, lit(None).cast(dtype)) if dtype == "double" else column

    return df.select(
        *[cast_column(name, dtype).alias(name) for name, dtype in schema.items()]
    )
