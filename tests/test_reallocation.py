"""Tests that waitlist seat reallocation matches a sequential reference implementation."""

import random
from datetime import timedelta

from studiolake.operators import reallocation
from studiolake.plans.operations import waitlist_seat_reallocation
from tests import datasets
from tests.comparing import assert_same_rows
from tests.datasets import at, rows


def simulate_reallocation(tables: dict[str, list[dict]]) -> list[tuple]:
    schedules = {row["schedule_id"]: row for row in tables["schedules"]}
    attended_ids = {
        row["booking_id"] for row in tables["attendance"] if row["status"] == "attended"
    }
    freed_seats = []
    for booking in tables["bookings"]:
        booking_id, session = booking["booking_id"], schedules.get(
            booking["schedule_id"], {}
        )
        if (
            not (start := session.get("scheduled_at"))
            or session.get("status") == "cancelled"
        ):
            continue
        cancel_times = [
            row["cancelled_at"]
            for row in tables["cancellations"]
            if row["booking_id"] == booking_id
        ]
        cancelled_at = min(filter(None, cancel_times), default=None)
        if cancelled_at and cancelled_at <= start:
            freed_seats.append(
                (cancelled_at, booking_id, session["schedule_id"], "cancelled")
            )
        elif (
            not cancelled_at
            and booking_id not in attended_ids
            and start < at("2024-07-01")
        ):
            freed_seats.append((start, booking_id, session["schedule_id"], "no_show"))

    queue = [
        row
        for row in tables["waitlist"]
        if row["joined_at"] and row["member_id"] is not None
    ]
    queue.sort(key=lambda row: (row["joined_at"], row["entry_id"]))
    result = []
    for freed_at, booking_id, session, reason in sorted(freed_seats):
        eligible = [
            row
            for row in queue
            if row["schedule_id"] == session
            and row["joined_at"] <= freed_at < (row["withdrawn_at"] or at("9999-01-01"))
        ]
        entry = queue.pop(queue.index(eligible[0])) if eligible else {}
        result.append(
            (
                booking_id,
                session,
                reason,
                freed_at,
                entry.get("entry_id"),
                entry.get("member_id"),
            )
        )
    return result


def test_reallocation_matches_reference_on_dirty_data(spark, awkward):
    expected = simulate_reallocation(datasets.make_dirty_dataset())
    assert sum(row[-1] is not None for row in expected) > 30
    assert_same_rows(waitlist_seat_reallocation(spark, awkward), expected)


def test_chunked_waitlist_with_many_ties_matches_reference(spark, gym, monkeypatch):
    monkeypatch.setattr(reallocation, "ENTRIES_PER_PIECE", 100)
    monkeypatch.setattr(reallocation, "ENTRIES_PER_CHUNK", 7)
    rng, start = random.Random(1), at("2024-06-10")

    def sample_time():
        return start - timedelta(hours=rng.randrange(20))

    tables = {
        "schedules": rows("schedule_id scheduled_at", (1, start), (2, start)),
        "bookings": rows(
            "booking_id schedule_id", *[(key, 1 + (key > 20)) for key in range(200)]
        ),
        "cancellations": rows(
            "booking_id cancelled_at", *[(key, sample_time()) for key in range(170)]
        ),
        "attendance": [],
        "waitlist": rows(
            "entry_id member_id schedule_id joined_at withdrawn_at",
            *[
                (-n, 1, 1 + (n > 9), sample_time(), rng.choice([None, sample_time()]))
                for n in range(350)
            ],
        ),
    }
    assert_same_rows(
        waitlist_seat_reallocation(spark, gym(**tables)), simulate_reallocation(tables)
    )


def test_empty_input_returns_no_rows(spark, empty):
    assert waitlist_seat_reallocation(spark, empty).count() == 0
