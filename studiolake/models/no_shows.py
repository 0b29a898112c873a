"""No-show prediction from features available at booking time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, greatest, least, lit, when

from studiolake.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    utc_midnight,
)
from studiolake.functions.rules import CANCELLED, NO_SHOW, UTILIZATION_SLOTS, is_past
from studiolake.functions.shapes import explode_structs, build_struct, sum_columns
from studiolake.models.risk import RiskModel
from studiolake.operators.ledger import join_sessions_to_classes
from studiolake.plans.star import ReportInput, open_star
from studiolake.sources.folders import checkpoint, get_shared_folder
from studiolake.sources.schemas import CLASS_TYPES, MEMBERSHIP_TIERS
from studiolake.sources.store import StoreTarget, open_store

MODEL = "no_show_model"

# Rounding bounds the number of distinct feature vectors, which keeps training cheap at any scale.
FEATURE_EXPRESSIONS = {
    # The member's historical no-show log odds, smoothed with a prior of one no-show and four visits.
    "record": "rint(8 * ln((missed_before + 1) / (held_before - missed_before + 4)))",
    "experience": "rint(log1p(held_before))",
    "log_lead_hours": "rint(sign(lead_hours) * log1p(abs(lead_hours)))",
    "log_tenure": "rint(log1p(tenure_days))",
    "stranger": "tenure_days IS NULL",
    "weekend": "weekday(class_date) >= 5",
    **{f"slot_{slot}": f"slot = '{slot}'" for slot in UTILIZATION_SLOTS.times},
    **{
        f"type_{class_type}": f"class_type <=> '{class_type}'"
        for class_type in CLASS_TYPES
    },
    **{f"tier_{tier}": f"membership_tier <=> '{tier}'" for tier in MEMBERSHIP_TIERS},
}


def no_show_risk(
    spark: SparkSession, source: ReportInput, target: StoreTarget = None
) -> DataFrame:
    """Score uncancelled bookings for sessions from the start of last month onwards.

    The model is trained on earlier sessions only and saved with its evaluation metrics for last
    month. ``is_no_show`` is null for sessions on or after the reporting date.
    """
    star = open_star(spark, source)
    sessions = join_sessions_to_classes(star.schedules, star.classes, "left")
    last_month_start = add_months(lit(star.policy.as_of.replace(day=1)), -1)
    is_training = col("scheduled_at") < utc_midnight(last_month_start)
    with get_shared_folder(spark).scratch("no-show-model") as scratch:
        bookings = scratch.keep("held", get_uncancelled_bookings(star.ledger, sessions))
        features = scratch.keep("features", with_member_history(bookings, star.members))
        model = RiskModel.fit(
            features.filter(is_training),
            "is_no_show",
            FEATURE_EXPRESSIONS,
            penalty=0.001,
        )
        scoring_df = checkpoint(features.filter(~is_training))
    has_outcome = is_past("scheduled_at", star.policy)
    metrics = model.evaluate(scoring_df.filter(has_outcome), "is_no_show")
    model.save(open_store(spark, target, "models"), MODEL, metrics)
    return scoring_df.select(
        "booking_id",
        "member_id",
        when(has_outcome, col("is_no_show")).alias("is_no_show"),
        model.probability().alias("no_show_probability"),
    )


def get_uncancelled_bookings(ledger: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return uncancelled bookings with their session attributes and no-show label.

    Bookings with a null ``booked_at`` or ``scheduled_at`` are excluded.
    """
    return (
        ledger.filter((col("status") != CANCELLED) & col("booked_at").isNotNull())
        .join(sessions.filter(col("scheduled_at").isNotNull()), "schedule_id")
        .select(
            "booking_id",
            "member_id",
            "scheduled_at",
            "class_type",
            UTILIZATION_SLOTS.of("scheduled_at").alias("slot"),
            utc_date("booked_at").alias("booking_date"),
            utc_date("scheduled_at").alias("class_date"),
            (micros_between("booked_at", "scheduled_at") / MICROS_PER_HOUR).alias(
                "lead_hours"
            ),
            (col("status") == NO_SHOW).alias("is_no_show"),
        )
    )


def with_member_history(bookings: DataFrame, members: DataFrame) -> DataFrame:
    """Add point-in-time member features to each uncancelled booking.

    Features are as of the start of ``date``, matching what a nightly job would produce. ``date``
    is the booking date, or the class date for a booking entered after the class, which prevents
    data leakage from later sessions.
    """
    bookings = bookings.withColumn("date", least("booking_date", "class_date"))
    return bookings.join(
        _build_daily_history(bookings, members), ["member_id", "date"], "left"
    ).fillna({"held_before": 0, "missed_before": 0})


def _build_daily_history(bookings: DataFrame, members: DataFrame) -> DataFrame:
    """Build each member's features as of the start of each ``date`` in their bookings.

    An outcome is available once both the class date and the booking date have passed. Aggregating
    by day first limits each window partition to one row per day, regardless of booking volume.
    """
    booking_event = build_struct(date=col("date"), booked=1, held=0, missed=0)
    outcome_date = greatest("booking_date", "class_date")
    outcome_event = build_struct(
        date=outcome_date, booked=0, held=1, missed=col("is_no_show").cast("int")
    )
    history_window = Window.partitionBy("member_id").orderBy("date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    has_joined = col("join_date") <= col("date")
    return (
        bookings.filter(col("member_id").isNotNull())
        .select("member_id", explode_structs(booking_event, outcome_event))
        .groupBy("member_id", "date")
        .agg(*sum_columns("booked", "held", "missed"))
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(history_window)
                for name in ("held", "missed")
            }
        )
        .filter(col("booked") > 0)
        .join(members, "member_id", "left")
        .select(
            "member_id",
            "date",
            "held_before",
            "missed_before",
            when(has_joined, datediff("date", "join_date")).alias("tenure_days"),
            when(has_joined, col("membership_tier")).alias("membership_tier"),
        )
    )
