"""The booking ledger: one row per booking, with its outcome and fact table row count.

Cancellations and attendance have no unique key, and the fact table has one row for each
combination of a booking's records in the two tables. Joining them directly causes fan-out. The
ledger instead pre-aggregates each side per booking and multiplies the counts, so reports can sum
those counts without materializing the combinations.

Ledger columns, following those of ``bookings``:

``status``, ``cancelled_at``
    The booking's deduplicated outcome and earliest cancellation time.
``facts``
    The number of fact rows for the booking.
``attended``, ``cancelled``, ``no_show``
    Fact row counts by outcome, which sum to ``facts``.
``facts_per_cancellation``
    The number of fact rows produced by each cancellation record.
``times_differ``
    Whether the booking has conflicting cancellation times. Only then are its records read again.

Bookings already enriched with session and member data may include ``SESSION_COLUMNS`` and
``days_since_signup``, which avoids shuffling the whole ledger to look them up again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    unix_date,
    when,
)

from studiolake.functions.clock import month_start, utc_date, utc_midnight
from studiolake.functions.masks import bit_mask
from studiolake.functions.rates import zero_if_null
from studiolake.functions.rules import (
    is_late_cancellation,
    is_present,
    derive_booking_status,
)
from studiolake.functions.shapes import explode_structs, build_struct, sum_columns
from studiolake.policy import Policy

BOOKING_COLUMNS = ("booking_id", "member_id", "schedule_id", "booked_at")
SESSION_COLUMNS = ("class_id", "trainer_id", "scheduled_at")
COUNT_COLUMNS = ("facts", "attended", "cancelled", "no_show")


def count_outcome_records(cancellations: DataFrame, attendance: DataFrame) -> DataFrame:
    """Count each booking's cancellation and attendance records in a single shuffle."""
    records = cancellations.select("booking_id", "cancelled_at").unionByName(
        attendance.select("booking_id", is_present("status").alias("present")),
        allowMissingColumns=True,
    )
    return records.groupBy("booking_id").agg(
        (count("*") - count("present")).alias("cancellation_rows"),
        count("cancelled_at").alias("timed_rows"),
        F.min("cancelled_at").alias("cancelled_at"),
        F.max("cancelled_at").alias("last_cancelled_at"),
        count("present").alias("attendance_rows"),
        count_if("present").alias("present_rows"),
    )


def build_booking_ledger(
    bookings: DataFrame, cancellations: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Build the ledger using one join and one scan of each table."""
    facts_per_cancellation = greatest("attendance_rows", lit(1))
    cancellation_rows = greatest("cancellation_rows", lit(1))
    timestamped_rows = zero_if_null("timed_rows")
    present_rows = zero_if_null("present_rows")
    null_timestamp_rows = cancellation_rows - timestamped_rows
    return bookings.join(
        count_outcome_records(cancellations, attendance), "booking_id", "left"
    ).select(
        *bookings.columns,
        derive_booking_status(timestamped_rows > 0, present_rows > 0).alias("status"),
        "cancelled_at",
        (cancellation_rows * facts_per_cancellation).alias("facts"),
        (null_timestamp_rows * present_rows).alias("attended"),
        (timestamped_rows * facts_per_cancellation).alias("cancelled"),
        (null_timestamp_rows * (facts_per_cancellation - present_rows)).alias(
            "no_show"
        ),
        facts_per_cancellation.alias("facts_per_cancellation"),
        (col("last_cancelled_at") > col("cancelled_at"))
        .eqNullSafe(True)
        .alias("times_differ"),
    )


def get_booking_columns(ledger: DataFrame) -> list[str]:
    """Return the booking column names, plus the session columns if the ledger has them all."""
    return [
        *BOOKING_COLUMNS,
        *(SESSION_COLUMNS if set(SESSION_COLUMNS) <= set(ledger.columns) else ()),
    ]


def with_session_columns(df: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add the session columns unless already present. They are null for unmatched sessions."""
    if set(SESSION_COLUMNS) <= set(df.columns):
        return df
    return df.join(schedules, "schedule_id", "left")


def has_multiple_fact_rows() -> Column:
    """Build a predicate matching ledger bookings with more than one row in the fact table."""
    # Plan branches that reference the same columns from both sides of the join can reuse the
    # ledger's two shuffle exchanges.
    return when(col("times_differ") | (col("facts") > 1), col("booking_id")).isNotNull()


def expand_conflicting_cancellations(
    ledger: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Expand bookings with conflicting cancellation times to one row per record, with its ``time``.

    The join key is null for all other bookings, which leaves the ledger's plan unchanged so its
    shuffle exchanges are reused. The few affected bookings are shuffled separately, letting Spark
    broadcast them or split the skewed join so that a hot booking does not overload one task.
    """
    records = cancellations.filter(isnotnull("cancelled_at")).select(
        col("booking_id").alias("varied_id"), col("cancelled_at").alias("time")
    )
    keyed_ledger = ledger.withColumn(
        "varied_id", when(col("times_differ"), col("booking_id"))
    )
    return keyed_ledger.join(records, "varied_id").drop("varied_id")


def varied_times(ledger: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Aggregate :func:`expand_conflicting_cancellations` to one row per booking and ``time``.

    ``at_that_time`` holds the fact row count.
    """
    return (
        expand_conflicting_cancellations(ledger, cancellations)
        .groupBy(*ledger.drop("status", "facts").columns, "time")
        .agg(F.sum("facts_per_cancellation").alias("at_that_time"))
    )


def with_cancellation_notice(
    ledger: DataFrame, schedules: DataFrame, cancellations: DataFrame, policy: Policy
) -> DataFrame:
    """Return the ledger counts with ``scheduled_at`` and ``late`` and ``early`` cancellations.

    A cancellation with no class time is neither late nor early. The result is intended for
    aggregation: a booking with conflicting cancellation times has an extra row per record. If the
    ledger has a ``time`` column, it already includes those rows and ``cancellations`` is not read.
    """
    is_expanded_row = col("time").isNotNull()
    base_cancelled_count = when(col("times_differ"), 0).otherwise(col("cancelled"))
    outcome_struct = when(
        is_expanded_row,
        build_struct(
            at=col("time"),
            attended=0,
            cancelled=col("facts_per_cancellation"),
            no_show=0,
        ),
    ).otherwise(
        build_struct(
            at=col("cancelled_at"),
            attended=col("attended"),
            cancelled=base_cancelled_count,
            no_show=col("no_show"),
        )
    )
    if "time" not in ledger.columns:
        expanded_rows = expand_conflicting_cancellations(ledger, cancellations)
        ledger = ledger.unionByName(expanded_rows, allowMissingColumns=True)
    outcomes = ledger.select(
        *get_booking_columns(ledger), explode_structs(outcome_struct)
    )
    is_late = is_late_cancellation("at", "scheduled_at", policy)
    cancelled_count = col("cancelled")
    return with_session_columns(outcomes, schedules).select(
        *BOOKING_COLUMNS,
        "scheduled_at",
        (col("attended") + cancelled_count + col("no_show")).alias("facts"),
        *COUNT_COLUMNS[1:],
        when(is_late, cancelled_count).otherwise(0).alias("late"),
        when(~is_late, cancelled_count).otherwise(0).alias("early"),
    )


def build_notices_from_facts(fact_bookings: DataFrame) -> DataFrame:
    """Convert stored facts to the :func:`with_cancellation_notice` format, each with weight 1."""
    is_early = (
        col("is_cancelled") & ~col("is_late_cancel") & col("class_time").isNotNull()
    )
    return fact_bookings.select(
        "booking_id",
        "member_id",
        col("class_session_id").alias("schedule_id"),
        col("booking_time").alias("booked_at"),
        col("class_time").alias("scheduled_at"),
        col("cancellation_time").alias("cancelled_at"),
        lit(1).cast("long").alias("facts"),
        col("is_attended").cast("long").alias("attended"),
        col("is_cancelled").cast("long").alias("cancelled"),
        col("is_no_show").cast("long").alias("no_show"),
        col("is_late_cancel").cast("long").alias("late"),
        is_early.cast("long").alias("early"),
    )


def build_ledger_from_facts(fact_bookings: DataFrame, assume_unique: bool) -> DataFrame:
    """Reduce stored facts to one row per booking. ``assume_unique`` skips the aggregation."""
    df = build_notices_from_facts(fact_bookings)
    if not assume_unique:
        first_cancelled_at = F.min("cancelled_at").alias("cancelled_at")
        df = df.groupBy(*BOOKING_COLUMNS).agg(
            first_cancelled_at, *sum_columns(*COUNT_COLUMNS)
        )
    status = derive_booking_status(col("cancelled") > 0, col("attended") > 0)
    return df.select(
        *BOOKING_COLUMNS, status.alias("status"), "cancelled_at", *COUNT_COLUMNS
    )


def derive_attendance_from_check_ins(
    bookings: DataFrame, check_ins: DataFrame
) -> DataFrame:
    """Derive attendance by matching each check-in to all bookings for its member and session."""
    return bookings.join(check_ins, ["member_id", "schedule_id"]).select(
        "booking_id", col("attendance_status").alias("status")
    )


def get_first_cancellations(cancellations: DataFrame) -> DataFrame:
    """Return the earliest ``cancelled_at`` for each booking."""
    return cancellations.groupBy("booking_id").agg(
        F.min("cancelled_at").alias("cancelled_at")
    )


def member_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger counts and first and last booking dates per member id, including null."""
    count_aggs = sum_columns(
        *[name for name in (*COUNT_COLUMNS, "late", "early") if name in ledger.columns]
    )
    return ledger.groupBy("member_id").agg(*count_aggs, *_booking_date_range_aggs())


def booking_spans(bookings: DataFrame) -> DataFrame:
    """Return ``first_booking_date`` and ``last_booking_date`` per member id, over all outcomes."""
    return bookings.groupBy("member_id").agg(*_booking_date_range_aggs())


def get_span_endpoints(spans: DataFrame) -> DataFrame:
    """Explode the first and last dates from :func:`booking_spans` into ``booked_at`` rows."""
    endpoints = array(
        utc_midnight("first_booking_date"), utc_midnight("last_booking_date")
    )
    return spans.select(explode(endpoints).alias("booked_at"))


def get_dated_bookings(bookings: DataFrame) -> DataFrame:
    """Filter to bookings with a non-null member id and timestamp, and add their UTC ``date``."""
    return bookings.filter(
        col("member_id").isNotNull() & col("booked_at").isNotNull()
    ).withColumn("date", utc_date("booked_at"))


def booking_months(bookings: DataFrame) -> DataFrame:
    """Compute ``last_booking_date`` and ``booked_days`` per member id and ``month`` with a booking.

    ``booked_days`` is a bitmask where bit 0 represents the first day of the month.
    """
    return (
        get_dated_bookings(bookings)
        .groupBy("member_id", month_start("date").alias("month"))
        .agg(
            F.max("date").alias("last_booking_date"),
            bit_or(bit_mask(dayofmonth("date") - 1)).alias("booked_days"),
        )
    )


def aggregate_bookings_by_block(bookings: DataFrame, block_days: int) -> DataFrame:
    """Compute ``first_date``, ``last_date`` and ``bookings`` per member id and block.

    Blocks are tumbling windows of ``block_days`` days.
    """
    return (
        get_dated_bookings(bookings)
        .groupBy("member_id", floor(unix_date("date") / block_days).alias("block"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("bookings"),
        )
        .drop("block")
    )


def filter_onboarding_bookings(
    bookings: DataFrame, members: DataFrame, days: int
) -> DataFrame:
    """Return bookings made in each member's first ``days`` days, joined to the member columns."""
    if "days_since_signup" in bookings.columns:
        bookings = bookings.filter(col("days_since_signup").between(0, days - 1))
    return bookings.join(members, "member_id").filter(
        days_since_signup().between(0, days - 1)
    )


def days_since_signup() -> Column:
    """Return the number of days from a member's ``join_date`` to the UTC date of ``booked_at``."""
    return datediff(utc_date("booked_at"), "join_date")


def join_sessions_to_classes(
    schedules: DataFrame, classes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich sessions with ``class_type``, ``class_capacity`` and ``duration_minutes``.

    Use ``how="left"`` to keep sessions with no matching class.
    """
    class_attributes = classes.select(
        "class_id",
        "class_type",
        col("capacity").alias("class_capacity"),
        "duration_minutes",
    )
    return schedules.withColumnRenamed("status", "schedule_status").join(
        class_attributes, "class_id", how
    )


def _booking_date_range_aggs() -> list[Column]:
    return [
        utc_date(F.min("booked_at")).alias("first_booking_date"),
        utc_date(F.max("booked_at")).alias("last_booking_date"),
    ]
