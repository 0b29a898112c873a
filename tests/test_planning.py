"""Tests for timetable rebalancing, waitlist reconstruction and payment attribution."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from statistics import mean
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from studiolake import plain_sql
from studiolake.operators import timetable
from studiolake.operators.timetable import ReschedulingRules
from studiolake.plans.operations import (
    timetable_rebalancing,
    waitlist_conversion,
    waitlist_entry_outcomes,
)
from studiolake.plans.revenue import class_type_payment_revenue
from studiolake.sources.operational import Sources
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.datasets import at, day, rows


@pytest.fixture
def crowded_evenings(gym):
    """Build a cardio dataset with one full evening, one empty morning and upcoming mornings."""
    return gym(
        trainers=rows("trainer_id", (1,), (2,), (3,)),
        classes=rows(
            "class_id class_type duration_minutes", (1, "cardio", 60), (2, "hiit", 1500)
        ),
        schedules=rows(
            "schedule_id class_id trainer_id scheduled_at capacity",
            (1, 1, 1, at("2024-06-29 18:00"), 1),
            (2, 1, 1, at("2024-06-29 08:00"), 1),
            (3, 1, 1, at("2024-07-05 08:00"), 4),
            (
                4,
                1,
                1,
                at("2024-07-05 10:00"),
                4,
            ),  # the trainer's second candidate that day
            (5, 1, 1, at("2024-07-05 17:15"), 4),  # keeps the trainer busy until 18:15
            (6, 1, 2, at("2024-07-05 08:00"), 1),  # fully booked
            (7, 1, 2, at("2024-07-02 08:00"), 4),  # too soon to reschedule
            (8, 1, 9, at("2024-07-05 08:00"), 4),  # unknown trainer
            (9, 1, 3, at("2024-07-05 08:00"), 4),
            (
                10,
                2,
                3,
                at("2024-07-04 20:00"),
                4,
            ),  # keeps trainer 3 busy through the next evening
            (11, 1, 2, at("2024-07-06 08:00"), 4),  # one seat booked
        ),
        bookings=rows("booking_id schedule_id", (1, 1), (2, 6), (3, 11)),
        attendance=rows("booking_id status", (1, "attended")),
    )


def test_moves_use_available_start_nearest_peak_time(spark, crowded_evenings):
    moves_df = timetable_rebalancing(
        spark, crowded_evenings, ReschedulingRules(lookback_days=3)
    )
    assert_same_rows(
        moves_df.select("schedule_id", "proposed_start", "from_slot", "to_slot"),
        [
            (3, at("2024-07-05 18:30"), "morning", "evening"),
            (11, at("2024-07-06 18:00"), "morning", "evening"),
        ],
    )


def test_low_demand_moves_only_least_booked_session(spark, crowded_evenings):
    assert collect_rows(
        timetable_rebalancing(spark, crowded_evenings).select("schedule_id")
    ) == [(3,)]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_moves_do_not_double_book_trainers(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = f"""
        SELECT schedule_id, trainer_id, class_time, minutes
        FROM ({plain_sql.load_statement("utc_sessions")})
        WHERE schedule_status IS DISTINCT FROM 'cancelled' AND class_time IS NOT NULL"""
    sessions = {
        key: fields for key, *fields in connect_duckdb(data_dir).sql(query).fetchall()
    }
    moves_df = timetable_rebalancing(spark, data_dir)
    gain_col = col("to_slot_fill_rate") - col("from_slot_fill_rate")
    proposals = collect_rows(
        moves_df.select("schedule_id", "trainer_id", "proposed_start", gain_col)
    )
    assert proposals or data != "sample"
    assert len({(trainer, start.date()) for _, trainer, start, _ in proposals}) == len(
        proposals
    )
    for schedule_id, trainer, start, gain in proposals:
        _, current_start, minutes = sessions[schedule_id]
        assert (
            start.date() == current_start.date() >= day("2024-07-03") and gain > 0.049
        )
        for other_trainer, other_start, other_minutes in sessions.values():
            if other_trainer == trainer and other_minutes > 0:
                offset = (other_start - start) / timedelta(minutes=1)
                assert offset >= minutes or -offset >= other_minutes


def generate_random_timetable(seed: int) -> dict[str, list[dict]]:
    """Generate sessions around the reporting date, with higher demand later in the day."""
    rng = random.Random(seed)
    classes = rows(
        "class_id class_type duration_minutes",
        *[
            (1, "cardio", 45),
            (2, "cardio", None),
            (3, "hiit", 200),
            (4, None, 30),
            (5, "hiit", 0),
        ],
    )
    schedules, bookings = [], []
    for schedule_id in range(600):
        start_hour = rng.randrange(20, 96) / 4
        start = at("2024-07-01") + timedelta(
            days=rng.randrange(-9, 9), hours=start_hour
        )
        schedules += rows(
            "schedule_id class_id trainer_id scheduled_at capacity status",
            (
                schedule_id,
                rng.choice([1, 1, 2, 3, 3, 4, 5, 404, None]),
                rng.choice([*range(8), None]),
                start,
                rng.choice([4, 4, 4, 0, None]),
                rng.choice(["scheduled", "scheduled", None, "cancelled"]),
            ),
        )
        for _ in range(rng.randrange(int(start_hour / 3))):
            bookings += rows("booking_id schedule_id", (len(bookings), schedule_id))
    return {
        "trainers": rows("trainer_id", *[(trainer_id,) for trainer_id in range(7)]),
        "classes": classes,
        "schedules": schedules,
        "bookings": bookings,
        "attendance": [booking | {"status": "attended"} for booking in bookings],
    }


def find_moves_by_brute_force(tables: dict[str, list[dict]]) -> list[tuple]:
    """Return expected moves, assuming all bookings attended, all sessions in range and no quota."""
    slots = {"morning": (6, 12), "afternoon": (12, 16.5), "evening": (16.5, 21)}
    classes = {row["class_id"]: row for row in tables["classes"]}
    booking_counts = Counter(row["schedule_id"] for row in tables["bookings"])
    sessions = []
    fill_rates = defaultdict(list)
    crowded_hours = defaultdict(list)
    for row in tables["schedules"]:
        class_row = classes.get(
            row["class_id"], {"class_type": None, "duration_minutes": None}
        )
        if row["status"] == "cancelled" or class_row["duration_minutes"] == 0:
            continue
        session = SimpleNamespace(
            **row, kind=class_row["class_type"], start=row["scheduled_at"]
        )
        session.length = timedelta(minutes=class_row["duration_minutes"] or 60)
        hour = session.start.hour + session.start.minute / 60
        session.slot = next(
            (s for s, (lower, upper) in slots.items() if lower <= hour < upper), "off"
        )
        session.fill = min(booking_counts[session.schedule_id] * 25, 100)
        sessions.append(session)
        if session.capacity and session.kind and session.start < at("2024-07-01"):
            fill_rates[session.kind, session.slot].append(session.fill)
            crowded_hours[session.kind, session.slot] += [int(2 * hour) / 2] * (
                session.fill == 100
            )

    moves = {}
    for session in sorted(sessions, key=lambda s: (s.fill, s.schedule_id)):
        current_rates = fill_rates[session.kind, session.slot]
        crowded_slots = [
            slot for slot in slots if 100 in fill_rates[session.kind, slot]
        ]
        is_movable = (
            session.capacity and session.fill <= 50 and session.trainer_id in range(7)
        )
        if not (
            current_rates
            and crowded_slots
            and is_movable
            and session.start >= at("2024-07-03")
        ):
            continue
        best_rate, slot = max(
            (mean(fill_rates[session.kind, slot]), slot) for slot in crowded_slots
        )
        midnight = session.start.replace(hour=0, minute=0)
        for half_hours in range(*[int(2 * hour) for hour in slots[slot]]):
            start = midnight + timedelta(hours=half_hours / 2)
            has_conflict = any(
                start < other.start + other.length
                and other.start < start + session.length
                for other in sessions
                if other.trainer_id == session.trainer_id
            )
            if best_rate - mean(current_rates) >= 5 and not has_conflict:
                selected_session, _, free_starts = moves.setdefault(
                    (session.trainer_id, midnight), (session, slot, [])
                )
                free_starts += [start] * (selected_session is session)

    ranks, proposals = Counter(), []
    for (_, midnight), (session, slot, free_starts) in moves.items():
        ranks[session.kind, midnight] += 1
        epoch_days = (midnight - at("1970-01-01")).days
        quantile = (
            ranks[session.kind, midnight] * (5**0.5 - 1) / 2 + epoch_days * (2**0.5 - 1)
        ) % 1
        hours = sorted(crowded_hours[session.kind, slot])
        target = midnight + timedelta(hours=hours[int(quantile * len(hours))])
        proposals.append(
            (
                session.schedule_id,
                min((abs(start - target), start) for start in free_starts)[1],
            )
        )
    return proposals


@pytest.mark.parametrize("seed", [1, 2])
def test_moves_match_brute_force_reference(spark, gym, monkeypatch, seed):
    monkeypatch.setattr(timetable, "LOTS", 1)
    tables = generate_random_timetable(seed)
    high_quota_rules = ReschedulingRules(lookback_days=10, moves_per_crowded=1000)
    moves_df = timetable_rebalancing(spark, gym(**tables), high_quota_rules)
    expected = find_moves_by_brute_force(tables)
    assert len(expected) > 5
    assert_same_rows(moves_df.select("schedule_id", "proposed_start"), expected)


def test_move_count_equals_quota_when_limit_falls_mid_bucket(spark, gym, monkeypatch):
    monkeypatch.setattr(timetable, "LOTS", 2)
    data_dir = gym(
        trainers=rows("trainer_id", *[(trainer_id,) for trainer_id in range(40)]),
        classes=rows("class_id class_type", (1, "cardio")),
        schedules=rows(
            "schedule_id class_id trainer_id scheduled_at capacity",
            (100, 1, 1, at("2024-06-29 18:00"), 1),
            (101, 1, 1, at("2024-06-29 08:00"), 1),
            *[(i, 1, i, at(f"2024-07-{3 + i % 26:02} 08:00"), 4) for i in range(40)],
        ),
        bookings=rows("booking_id schedule_id", (1, 100)),
        attendance=rows("booking_id status", (1, "attended")),
    )
    # One crowded session in a 2-day lookback gives a quota of 13 over the 26-day planning horizon.
    assert (
        timetable_rebalancing(
            spark, data_dir, ReschedulingRules(lookback_days=2)
        ).count()
        == 13
    )


def test_moves_respect_daily_quota_and_spread_across_peak_hours(spark, gym):
    crowded_sessions = [
        (-i, 1, 1, at(f"2024-06-29 {17 + i % 3}:00"), 1) for i in range(1, 13)
    ]
    data_dir = gym(
        trainers=rows("trainer_id", *[(trainer_id,) for trainer_id in range(40)]),
        classes=rows("class_id class_type", (1, "cardio")),
        schedules=rows(
            "schedule_id class_id trainer_id scheduled_at capacity",
            *crowded_sessions,
            (100, 1, 1, at("2024-06-29 08:00"), 1),
            *[(i, 1, i, at(f"2024-07-0{5 + i % 2} 08:00"), 4) for i in range(40)],
        ),
        bookings=rows("booking_id schedule_id", *[(i, -i) for i in range(1, 13)]),
        attendance=rows("booking_id status", *[(i, "attended") for i in range(1, 13)]),
    )
    moves_df = timetable_rebalancing(
        spark, data_dir, ReschedulingRules(lookback_days=2)
    )
    start_counts = Counter(
        start for (start,) in collect_rows(moves_df.select("proposed_start"))
    )
    assert Counter(start.day for start in start_counts.elements()) == {5: 6, 6: 6}
    assert {start.hour for start in start_counts} == {17, 18, 19}
    assert len(start_counts) == 6 and max(start_counts.values()) <= 3


def test_cancellation_promotes_first_remaining_waitlisted_booking(spark, gym):
    data_dir = gym(
        schedules=rows(
            "schedule_id scheduled_at capacity", (1, at("2024-05-10 18:00"), 1)
        ),
        bookings=rows(
            "booking_id schedule_id booked_at",
            *[(i, 1, at(f"2024-05-0{i}")) for i in (1, 2, 3, 4)],
        ),
        cancellations=rows(
            "booking_id cancelled_at", (2, at("2024-05-05")), (1, at("2024-05-06"))
        ),
    )
    expected_row = (day("2024-05-01"), 1, 3, 1, 1, 1, 1 / 3)
    assert_same_rows(waitlist_conversion(spark, data_dir), [expected_row])


def test_waitlist_entries_for_past_sessions_have_exactly_one_outcome(spark, gym):
    june = at("2024-06-30 23:59")
    july = at("2024-07-01")
    data_dir = gym(
        schedules=rows("schedule_id scheduled_at", (1, june), (2, july)),
        waitlist=rows(
            "schedule_id confirmed_at withdrawn_at",
            *[
                (1, june, None),
                (1, june, june),
                (1, None, june),
                (1, None, None),
                (2, june, None),
            ],
        ),
    )
    assert_same_rows(
        waitlist_entry_outcomes(spark, data_dir), [(day("2024-06-01"), 4, 2, 1, 1, 0.5)]
    )


def test_payments_are_attributed_by_monthly_member_usage(spark, gym):
    may = at("2024-05-10")
    data_dir = gym(
        classes=rows("class_id class_type", (1, "cardio"), (2, "hiit")),
        schedules=rows("schedule_id class_id scheduled_at", (1, 1, may), (2, 2, may)),
        bookings=rows(
            "booking_id member_id schedule_id", (1, 1, 1), (2, 1, 2), (3, 1, 2)
        ),
        trainer_sessions=rows(
            "session_id member_id session_date schedule_id",
            (1, 1, may.date(), 1),
            (2, 1, may.date(), None),
        ),
        payments=rows(
            "payment_id member_id amount payment_date payment_type",
            (1, 1, Decimal("100.00"), may, "membership"),
            (2, 1, Decimal("80.00"), may, "personal_training"),
            (3, 1, Decimal("7.00"), at("2024-06-01"), "membership"),
            (4, None, Decimal("5.00"), may, "drop_in"),
        ),
    )
    assert_same_rows(
        class_type_payment_revenue(spark, data_dir),
        [
            ("classes", True, "cardio", 1, 1, Decimal("33.33"), 33.33, 33.33),
            ("classes", True, "hiit", 2, 1, Decimal("66.67"), 33.335, 66.67),
            ("classes", False, None, 0, 0, Decimal("12.00"), None, None),
            ("personal_training", True, "cardio", 1, 1, Decimal("40.00"), 40.0, 40.0),
            ("personal_training", False, None, 0, 0, Decimal("40.00"), None, None),
        ],
    )


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_attributed_revenue_reconciles_with_payments(spark, request, data):
    data_dir = request.getfixturevalue(data)
    attributed_df = class_type_payment_revenue(spark, data_dir).agg(
        F.sum("total_revenue")
    )
    assert_same_rows(
        attributed_df,
        Sources.from_files(spark, data_dir)["payments"].agg(F.sum("amount")),
    )
