"""Reallocation of freed seats to waitlisted members in FIFO order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from studiolake.functions.rules import CANCELLED, NO_SHOW, is_past, is_session_active
from studiolake.functions.shapes import explode_structs, build_struct, union_all
from studiolake.operators.skew import add_prefix_counts
from studiolake.policy import Policy
from studiolake.sources.folders import checkpoint

# Maximum entries of one waitlist that a task holds per batch. Each batch is processed in chunks.
ENTRIES_PER_PIECE = 2**18
ENTRIES_PER_CHUNK = 2**9

# Tie-breaker for equal timestamps: joins and withdrawals sort before seat assignments.
_JOINS, _LEAVES, _SEAT = range(3)


def find_freed_seats(
    ledger: DataFrame, schedules: DataFrame, policy: Policy
) -> DataFrame:
    """Return bookings that freed a seat, with the ``reason`` and ``freed_at`` timestamp.

    A cancellation counts if made by the session start. A no-show frees its seat at a past session's start.
    """
    status = col("status")
    session_start = col("scheduled_at")
    is_cancelled_by_start = (status == CANCELLED) & (
        col("cancelled_at") <= session_start
    )
    is_past_no_show = (status == NO_SHOW) & is_past("scheduled_at", policy)
    freed_at = when(is_cancelled_by_start, col("cancelled_at")).otherwise(session_start)
    return (
        ledger.join(
            schedules.filter(is_session_active("status")).drop("status"), "schedule_id"
        )
        .filter(is_cancelled_by_start | is_past_no_show)
        .select(
            "booking_id",
            "schedule_id",
            status.alias("reason"),
            freed_at.alias("freed_at"),
        )
    )


def reallocate_seats(freed_seats: DataFrame, waitlist: DataFrame) -> DataFrame:
    """Match each freed seat to the earliest waitlist entry still waiting at that time, if any.

    Seats are indexed by session and time, so the seats freed while an entry was waiting form a
    contiguous index range. Entries are processed in FIFO order, and each gets the first
    unassigned seat in its range.
    """
    max_micros = lit(2**63 - 1)
    valid_entries = waitlist.dropna(subset=["member_id", "schedule_id", "joined_at"])
    join_event = build_struct(at=unix_micros("joined_at"), event=_JOINS)
    leave_event = build_struct(
        at=coalesce(unix_micros("withdrawn_at"), max_micros), event=_LEAVES
    )
    events = union_all(
        [
            freed_seats.withColumns(
                {"at": unix_micros("freed_at"), "event": lit(_SEAT)}
            ),
            valid_entries.select(
                "schedule_id",
                "entry_id",
                "member_id",
                explode_structs(join_event, leave_event),
            ),
        ]
    )
    event_type = col("event")
    indexed_events = add_prefix_counts(
        events,
        ["schedule_id", "at", "event", "booking_id", "entry_id"],
        {"seat": event_type == _SEAT, "place": event_type == _JOINS},
    )
    claims = (
        indexed_events.filter(event_type != _SEAT)
        .groupBy("entry_id", "schedule_id", "member_id")
        .agg(
            F.max(when(event_type == _JOINS, col("place"))).alias("place"),
            F.max(when(event_type == _JOINS, col("seat"))).alias("first"),
            F.max(when(event_type == _LEAVES, col("seat"))).alias("end"),
        )
        .filter(col("first") < col("end"))
    )
    indexed_seats = indexed_events.filter(event_type == _SEAT).select(
        *freed_seats.columns, "seat"
    )
    return indexed_seats.join(_assign_seats(claims), "seat", "left").drop("seat")


def _assign_seats(claims: DataFrame) -> DataFrame:
    """Assign seats to claims and return (seat, entry_id, member_id) rows.

    Each assignment depends on all earlier entries, so a waitlist is processed sequentially. Each
    iteration runs one batch per waitlist in parallel, resuming from its next free seat index.
    """
    claim = struct("place", "first", "end", "entry_id", "member_id")
    batch_id = floor(col("place") / ENTRIES_PER_PIECE).alias("piece")
    sorted_claims = sort_array(collect_list(claim)).alias("claims")
    batches = checkpoint(claims.groupBy("schedule_id", batch_id).agg(sorted_claims))
    queues = batches.groupBy("schedule_id").agg(
        sort_array(collect_list("piece")).alias("to_do")
    )
    queues = queues.withColumn("free", lit(0).cast("long"))
    results = []
    while not results or not queues.isEmpty():
        queue_heads = queues.withColumn("piece", col("to_do")[0])
        current_batches = queue_heads.join(batches, ["schedule_id", "piece"])
        remaining_batch_ids = F.slice("to_do", 2, size("to_do")).alias("to_do")
        batch_result = explode_structs(_fold_seat_claims(col("claims"), col("free")))
        results.append(
            checkpoint(
                current_batches.select("schedule_id", remaining_batch_ids, batch_result)
            )
        )
        queues = results[-1].filter(size("to_do") > 0).drop("served")
    return union_all(df.select(inline("served")) for df in results)


def _fold_seat_claims(claims: Column, free: Column) -> Column:
    """Fold claims into the next ``free`` index and ``served`` entries. Chunking keeps array appends cheap."""
    empty_assignments = array().cast(
        "array<struct<seat:bigint,entry_id:bigint,member_id:bigint>>"
    )

    def apply_claim(acc: Column, claim: Column) -> Column:
        seat = greatest(acc["free"], claim["first"])
        assignment = build_struct(
            seat=seat, entry_id=claim["entry_id"], member_id=claim["member_id"]
        )
        next_acc = build_struct(
            free=seat + 1, served=concat(acc["served"], array(assignment))
        )
        return when(seat < claim["end"], next_acc).otherwise(acc)

    def apply_chunk(acc: Column, offset: Column) -> Column:
        return aggregate(
            transform(
                sequence(offset, least(offset + ENTRIES_PER_CHUNK, size(claims)) - 1),
                lambda index: claims[index],
            ),
            build_struct(free=acc["free"], served=empty_assignments),
            apply_claim,
            lambda result: build_struct(
                free=result["free"], served=concat(acc["served"], result["served"])
            ),
        )

    chunk_offsets = sequence(lit(0), size(claims) - 1, lit(ENTRIES_PER_CHUNK))
    return aggregate(
        chunk_offsets, build_struct(free=free, served=empty_assignments), apply_chunk
    )
