"""Timetable optimization: coverage gaps and proposals to move sessions to high-demand slots."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    bool_or,
    ceil,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from studiolake.functions.clock import (
    MICROS_PER_MINUTE,
    micros_between,
    minute_of_day,
    add_minutes,
    utc_date,
    utc_midnight,
)
from studiolake.functions.rules import (
    ATTENDED,
    CANCELLED,
    UTILIZATION_SLOTS,
    is_past,
    is_session_active,
)
from studiolake.functions.shapes import build_struct
from studiolake.operators.utilization import fill_percent, session_minutes
from studiolake.policy import Policy
from studiolake.sources.folders import checkpoint

# A rescheduled session starts on a half-hour boundary within a regular time slot.
START_MINUTES = [
    minute for span in UTILIZATION_SLOTS.minutes.values() for minute in span[::30]
]
# Candidates with equal booked percentages are hashed into this many buckets, ranked in parallel.
LOTS = 1024
# Low-discrepancy steps: their multiples modulo 1 spread evenly across a day's moves and across days.
_STEP_PER_MOVE = (5**0.5 - 1) / 2
_STEP_PER_DAY = 2**0.5 - 1


@dataclass(frozen=True)
class ReschedulingRules:
    """Constraints on when a session may be rescheduled.

    Attributes:
        lookback_days: Number of days before the reporting date used to measure demand.
        notice_days: Sessions starting fewer than this many days after the reporting date are not moved.
        horizon_days: Sessions starting at least this many days after the reporting date are excluded.
        min_gain_percent: Minimum fill rate gain of the new slot over the old, in percentage points.
        max_booked_percent: Sessions booked above this are not moved, to avoid disrupting members.
        moves_per_crowded: Number of extra sessions allowed in a slot per crowded session.
    """

    lookback_days: int = 90
    notice_days: int = 2
    horizon_days: int = 28
    min_gain_percent: int = 5
    max_booked_percent: int = 50
    moves_per_crowded: float = 1


def find_uncovered_slots(sessions: DataFrame, class_type: str) -> DataFrame:
    """Return the regular time slots with no ``class_type`` session, for each day with active sessions."""
    slot = col("class_time_bucket")
    session_counts = (
        sessions.filter(
            is_session_active("schedule_status") & col("scheduled_at").isNotNull()
        )
        .groupBy(
            utc_date("scheduled_at").alias("date"),
            UTILIZATION_SLOTS.of("scheduled_at").alias("offered_in"),
            col("class_type").eqNullSafe(class_type).alias("wanted"),
        )
        .count()
    )
    in_slot = col("offered_in") == slot
    return (
        session_counts.withColumn(
            "class_time_bucket", explode(lit(list(UTILIZATION_SLOTS.times)))
        )
        .groupBy("date", slot)
        .agg(
            F.sum(when(in_slot, col("count")).otherwise(0)).alias("other_sessions"),
            bool_or(in_slot & col("wanted")).alias("covered"),
        )
        .filter(~col("covered"))
        .drop("covered")
    )


def filter_sessions_in_planning_window(
    sessions: DataFrame, policy: Policy, rules: ReschedulingRules
) -> DataFrame:
    """Return active sessions that overlap the window from the lookback start to the planning horizon."""
    window_start = utc_midnight(policy.as_of - timedelta(days=rules.lookback_days))
    window_end = utc_midnight(policy.as_of + timedelta(days=rules.horizon_days))
    return sessions.withColumns(
        {
            "minutes": session_minutes(policy),
            "ends_at": add_minutes("scheduled_at", session_minutes(policy)),
            "date": utc_date("scheduled_at"),
            "from_slot": UTILIZATION_SLOTS.of("scheduled_at"),
        }
    ).filter(
        is_session_active("schedule_status")
        & (col("minutes") > 0)
        & (col("ends_at") > window_start)
        & (col("scheduled_at") < window_end)
    )


def propose_moves(
    sessions_in_window: DataFrame,
    trainers: DataFrame,
    ledger: DataFrame,
    policy: Policy,
    rules: ReschedulingRules,
) -> DataFrame:
    """Propose moving upcoming sessions to the crowded slot with the best fill rate for their class type.

    ``sessions_in_window`` comes from ``filter_sessions_in_planning_window``.

    A session keeps its date and trainer, so workloads are unchanged. Each trainer gets at most one
    move per day, so proposals cannot conflict. Daily and overall quotas per slot and class type are
    prorated from the crowded sessions in the lookback window and rounded up; the least-booked
    candidates take priority. A day's target start times follow the distribution of those crowded
    sessions, and each move takes the nearest start at which its trainer is free for the full session.
    """
    start_date = policy.as_of + timedelta(days=rules.notice_days)
    end_date = policy.as_of + timedelta(days=rules.horizon_days)
    sessions = checkpoint(_with_seat_counts(sessions_in_window, ledger))
    candidates = (
        sessions.filter(col("date") >= lit(start_date))
        .filter(
            (col("capacity") > 0) & (col("booked_percent") <= rules.max_booked_percent)
        )
        .join(trainers, "trainer_id", "left_semi")
        .join(_find_target_slots(sessions, policy, rules), ["class_type", "from_slot"])
        .join(
            _find_next_busy_times(sessions, start_date, end_date),
            ["trainer_id", "date"],
        )
        .withColumn("free_minutes", _available_start_minutes())
        .filter(size("free_minutes") > 0)
    )
    best_per_trainer_day = checkpoint(
        candidates.groupBy("trainer_id", "date")
        .agg(min_by(struct("*"), struct("booked_percent", "schedule_id")).alias("move"))
        .select("move.*")
    )
    daily_moves = _rank_moves(
        best_per_trainer_day, ["class_type", "date"], "rank_in_day"
    )
    daily_moves = checkpoint(
        daily_moves.filter(col("rank_in_day") <= col("daily_quota"))
    )
    selected_moves = _rank_moves(daily_moves, ["class_type"], "rank").filter(
        col("rank") <= col("quota")
    )
    return selected_moves.select(
        "schedule_id",
        "class_id",
        "class_type",
        "trainer_id",
        "booked_seats",
        col("scheduled_at").alias("current_start"),
        add_minutes(utc_midnight("date"), _nearest_available_start_minute()).alias(
            "proposed_start"
        ),
        "from_slot",
        "to_slot",
        (col("from_fill") / 100).alias("from_slot_fill_rate"),
        (col("to_fill") / 100).alias("to_slot_fill_rate"),
    )


def _with_seat_counts(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    seat_counts = ledger.groupBy("schedule_id").agg(
        count_if(col("status") != CANCELLED).alias("booked_seats"),
        count_if(col("status") == ATTENDED).alias("attended_seats"),
    )
    return (
        sessions.join(seat_counts, "schedule_id", "left")
        .fillna({"booked_seats": 0, "attended_seats": 0})
        .withColumn("booked_percent", fill_percent(col("booked_seats")))
    )


def _find_target_slots(
    sessions: DataFrame, policy: Policy, rules: ReschedulingRules
) -> DataFrame:
    """Return the best-filled crowded slot and its move quotas for each class type and underused slot."""
    attended_percent = fill_percent(col("attended_seats"))
    is_crowded = attended_percent > policy.crowded_percent
    start_minute = minute_of_day("scheduled_at")
    cumulative_crowded_counts = [
        count_if(is_crowded & (start_minute < minute + 30)) for minute in START_MINUTES
    ]
    slot_stats = (
        sessions.filter(is_past("scheduled_at", policy) & (col("capacity") > 0))
        .groupBy("class_type", "from_slot")
        .agg(
            avg(attended_percent).alias("from_fill"),
            count_if(is_crowded).alias("crowded"),
            array(*cumulative_crowded_counts).alias("crowded_by"),
        )
    )
    planned_days = rules.horizon_days - rules.notice_days
    lookback_quota = col("crowded") * rules.moves_per_crowded
    target_slot = build_struct(
        to_fill=col("from_fill"),
        to_slot=col("from_slot"),
        quota=ceil(lookback_quota * planned_days / rules.lookback_days),
        daily_quota=ceil(lookback_quota / rules.lookback_days),
        crowded_by=col("crowded_by"),
    )
    is_eligible = (col("crowded") > 0) & (col("from_slot") != UTILIZATION_SLOTS.rest)
    best_slot = F.max(when(is_eligible, target_slot)).over(
        Window.partitionBy("class_type")
    )
    return (
        slot_stats.withColumn("best", best_slot)
        .select("class_type", "from_slot", "from_fill", "best.*")
        .filter(col("to_fill") - col("from_fill") >= rules.min_gain_percent)
        .filter(col("to_slot") != col("from_slot"))
    )


def _find_next_busy_times(
    sessions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each trainer's next busy time for every candidate start time on each planned day.

    Each day holds one value per start time, regardless of how many sessions the trainer has.
    """
    overlap_start = greatest("date", lit(start_date))
    overlap_end = least(utc_date("ends_at"), lit(end_date))
    end_minute = col("end_minute")
    session_start = col("scheduled_at")
    next_busy_times = [
        F.min(when(end_minute > minute, session_start)) for minute in START_MINUTES
    ]
    end_minute_expr = (
        micros_between(utc_midnight("date"), "ends_at") / MICROS_PER_MINUTE
    )
    return (
        sessions.filter(overlap_start <= overlap_end)
        .withColumn(
            "day", explode(sequence(unix_date(overlap_start), unix_date(overlap_end)))
        )
        .withColumn("date", date_from_unix_date("day"))
        .withColumn("end_minute", end_minute_expr)
        .groupBy("trainer_id", "date")
        .agg(array(*next_busy_times).alias("busy_from"))
    )


def _available_start_minutes() -> Column:
    """Return target-slot starts at which the session ends by the trainer's next session and by midnight."""

    def is_available(minute: Column, index: Column) -> Column:
        available_until = least(
            col("busy_from")[index], utc_midnight(date_add("date", 1))
        )
        start_time = add_minutes(utc_midnight("date"), minute)
        ends_in_time = add_minutes(start_time, col("minutes")) <= available_until
        return ends_in_time & (UTILIZATION_SLOTS.of_minute(minute) == col("to_slot"))

    return F.filter(lit(START_MINUTES), is_available)


def _nearest_available_start_minute() -> Column:
    """Return the available start nearest a quantile of the crowded start times, preferring the earlier on ties."""
    sequence_value = (
        col("rank_in_day") * _STEP_PER_MOVE + unix_date("date") * _STEP_PER_DAY
    )
    quantile = pmod(sequence_value, 1)
    preceding_bins = F.filter(
        "crowded_by", lambda count: count <= quantile * array_max("crowded_by")
    )
    target_minute = lit(START_MINUTES)[size(preceding_bins)]
    distances = transform(
        "free_minutes",
        lambda start: build_struct(off=F.abs(start - target_minute), minute=start),
    )
    return array_min(distances)["minute"]


def _rank_moves(moves: DataFrame, group_keys: list[str], name: str) -> DataFrame:
    """Rank moves within each group by ascending booked percentage, starting at 1.

    A move's rank is its row number within its hash bucket plus the size of all preceding buckets,
    so no task has to sort a whole group.
    """
    moves = moves.withColumn("lot", pmod(xxhash64("schedule_id"), LOTS))
    bucket_keys = [*group_keys, "booked_percent", "lot"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("booked_percent", "lot")
    )
    offsets = (
        moves.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - col("count")).alias("ahead"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("schedule_id")
    )
    return (
        moves.join(offsets, bucket_keys)
        .withColumn(name, col("ahead") + rank_in_bucket)
        .drop("ahead")
    )
