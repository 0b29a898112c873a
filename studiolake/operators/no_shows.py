"""No-show analysis: wasted seats, penalties, reminders and member re-engagement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    lit,
    posexplode,
    row_number,
    unix_seconds,
    when,
)

from studiolake.functions.clock import add_hours, utc_month
from studiolake.functions.rules import (
    NO_SHOW,
    UTILIZATION_SLOTS,
    is_late_cancellation,
    is_past,
    is_session_active,
)
from studiolake.functions.shapes import explode_structs, build_struct, sum_columns
from studiolake.operators.ledger import get_dated_bookings, get_first_cancellations
from studiolake.operators.skew import compute_running_totals
from studiolake.policy import Policy
from studiolake.sources.folders import checkpoint


def count_wasted_seats(
    ledger: DataFrame, sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Count no-shows and late cancellations for past sessions by class type and time slot."""
    no_shows = count_if(col("status") == NO_SHOW)
    late_cancellations = count_if(
        is_late_cancellation("cancelled_at", "scheduled_at", policy)
    )
    return (
        ledger.join(sessions.filter(is_past("scheduled_at", policy)), "schedule_id")
        .groupBy(
            "class_type",
            UTILIZATION_SLOTS.of("scheduled_at").alias("class_time_bucket"),
        )
        .agg(
            count("*").alias("bookings"),
            no_shows.alias("no_shows"),
            late_cancellations.alias("late_cancellations"),
            ((no_shows + late_cancellations) / count("*")).alias("wasted_rate"),
        )
    )


def find_penalized_no_shows(
    ledger: DataFrame,
    schedules: DataFrame,
    policy: Policy,
    threshold: int,
    window_days: int,
) -> DataFrame:
    """Return no-shows that bring a member's count within ``window_days`` to ``threshold`` or more.

    Each no-show emits +1 at its class time and -1 when the window expires, so the rolling count
    can be computed as a running total. Cancelled sessions are excluded.
    """
    no_shows = checkpoint(
        _get_past_no_shows(
            ledger, schedules.filter(is_session_active("status")), policy
        ).drop("booked_at")
    )
    strike_event = build_struct(at=col("class_time"), strikes=1)
    expiry_event = build_struct(
        at=add_hours("class_time", 24 * window_days), strikes=-1
    )
    deltas = no_shows.select("member_id", explode_structs(strike_event, expiry_event))
    threshold_breaches = (
        compute_running_totals(deltas, ["member_id"], "at", ["strikes"])
        .filter(col("strikes_total") >= threshold)
        .withColumnsRenamed({"at": "class_time", "strikes_total": "no_shows_30d"})
    )
    return no_shows.join(threshold_breaches, ["member_id", "class_time"]).select(
        "booking_id", "member_id", "class_time", "no_shows_30d"
    )


def compute_reengagement(
    ledger: DataFrame,
    bookings: DataFrame,
    schedules: DataFrame,
    policy: Policy,
    within_days: int,
) -> DataFrame:
    """Count, per month, the no-shows and members with a follow-up booking within ``within_days``.

    Time is bucketed into blocks the length of the follow-up window, so each window spans the end
    of one block and the start of the next. Only a member's last two bookings in the first block
    and first two in the second are needed (two, because one may be the no-show booking itself).
    Each no-show is compared with those four, regardless of the member's booking volume.
    """
    window_hours = 24 * within_days

    def get_block_index(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / (3600 * window_hours))

    def flag_follow_up(timestamp_col: str) -> Column:
        ts = col(timestamp_col)
        in_window = (ts > col("class_time")) & (
            ts <= add_hours("class_time", window_hours)
        )
        return in_window.eqNullSafe(True).cast("int")

    no_show_counts = (
        _get_past_no_shows(ledger, schedules, policy)
        .groupBy("member_id", "class_time", flag_follow_up("booked_at").alias("own"))
        .agg(count("*").alias("no_shows"))
        .withColumn("block", get_block_index("class_time"))
    )
    block_index = get_block_index("booked_at")
    last_in_block = _get_top_two_per_block(
        bookings, block_index, desc("booked_at"), "closing"
    )
    first_in_next_block = _get_top_two_per_block(
        bookings, block_index - 1, asc("booked_at"), "opening"
    )
    follow_up_count = sum(
        map(flag_follow_up, ["closing_1", "closing_2", "opening_1", "opening_2"])
    )
    followed_up_no_shows = when(
        follow_up_count > col("own"), col("no_shows")
    ).otherwise(0)
    reengaged_count = count_if(col("followed_up") > 0)
    return (
        no_show_counts.join(last_in_block, ["member_id", "block"], "left")
        .join(first_in_next_block, ["member_id", "block"], "left")
        .groupBy(utc_month("class_time").alias("class_month"), "member_id")
        .agg(*sum_columns("no_shows"), F.sum(followed_up_no_shows).alias("followed_up"))
        .groupBy("class_month")
        .agg(
            *sum_columns("no_shows", "followed_up"),
            count("*").alias("members"),
            reengaged_count.alias("reengaged_members"),
            (reengaged_count / count("*")).alias("reengagement_rate"),
        )
    )


def build_reminders(
    bookings: DataFrame,
    schedules: DataFrame,
    cancellations: DataFrame,
    hours_before: Sequence[int],
) -> DataFrame:
    """Build one reminder per member, session and lead time with an open booking at send time.

    All lead times are counted in one aggregation per member and session, then exploded into rows.
    """
    lead_times = sorted(set(hours_before))

    def is_booking_open(hours: int) -> Column:
        send_at = add_hours("scheduled_at", -hours)
        return (col("booked_at") <= send_at) & ~(
            col("cancelled_at") <= send_at
        ).eqNullSafe(True)

    open_counts = array(
        *[count_if(is_booking_open(hours)) for hours in lead_times]
    ).cast("array<bigint>")
    return (
        get_dated_bookings(bookings)
        .join(get_first_cancellations(cancellations), "booking_id", "left")
        .join(schedules.filter(is_session_active("status")), "schedule_id")
        .groupBy("member_id", "schedule_id", "scheduled_at")
        .agg(open_counts.alias("counts"))
        .select("*", posexplode(lit(lead_times)).alias("place", "hours_before"))
        .select(
            "member_id",
            "schedule_id",
            "hours_before",
            add_hours("scheduled_at", -col("hours_before")).alias("send_at"),
            get("counts", "place").alias("open_bookings"),
        )
        .filter(col("open_bookings") > 0)
    )


def _get_past_no_shows(
    ledger: DataFrame, schedules: DataFrame, policy: Policy
) -> DataFrame:
    return (
        ledger.filter((col("status") == NO_SHOW) & col("member_id").isNotNull())
        .join(schedules.filter(is_past("scheduled_at", policy)), "schedule_id")
        .select(
            "booking_id",
            "member_id",
            "booked_at",
            col("scheduled_at").alias("class_time"),
        )
    )


def _get_top_two_per_block(
    bookings: DataFrame, block_index: Column, order_by: Column, prefix: str
) -> DataFrame:
    """Return the top two booking times per member and block. Spark applies the rank limit before the shuffle."""
    rank = row_number().over(Window.partitionBy("member_id", "block").orderBy(order_by))
    pivot_aggs = [
        F.max(when(col("rank") == position, col("booked_at"))).alias(
            f"{prefix}_{position}"
        )
        for position in (1, 2)
    ]
    return (
        get_dated_bookings(bookings)
        .select("member_id", "booked_at", block_index.alias("block"))
        .withColumn("rank", rank)
        .filter(col("rank") <= 2)
        .groupBy("member_id", "block")
        .agg(*pivot_aggs)
    )
