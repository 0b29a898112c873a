"""Test dataset builders. All people, addresses and phone numbers are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from studiolake.sources.schemas import SOURCE_SCHEMAS

Rows = list[dict]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
MICROSECOND = timedelta(microseconds=1)

at = datetime.fromisoformat
day = date.fromisoformat


def rows(columns: str, *values: Sequence) -> Rows:
    """Build row dicts from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_table(
    path: Path, table: str, records: Rows, omit: Sequence[str] = ()
) -> None:
    """Write one Parquet file with the table's schema. Missing fields are written as null."""
    columns = SOURCE_SCHEMAS[table].items()
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in columns if name not in omit]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> Path:
    """Write all source tables, leaving any not provided empty."""
    for table in SOURCE_SCHEMAS:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return output_dir


def small_gym() -> dict[str, Rows]:
    """Build a dataset of four members, six sessions and eight bookings that passes every check."""
    return {
        "members": rows(
            "member_id join_date membership_tier is_active",
            (1, day("2024-01-01"), "basic", False),
            (2, day("2024-03-03"), "premium", False),
            (3, day("2024-06-01"), "premium", True),
            (4, day("2024-02-15"), "standard", False),
        ),
        "trainers": rows(
            "trainer_id hire_date", (1, day("2023-07-01")), (2, day("2024-01-01"))
        ),
        "classes": rows(
            "class_id class_type capacity duration_minutes",
            (1, "flexibility", 20, 60),
            (2, "strength", 10, 45),
            (3, "cardio", 30, 30),
        ),
        "schedules": rows(
            "schedule_id class_id trainer_id scheduled_at capacity",
            (1, 1, 1, at("2024-01-09 06:00"), 2),
            (2, 2, 2, at("2024-02-01 12:00"), 8),
            (3, 3, 1, at("2024-05-03 16:30"), 0),
            (4, 1, 1, at("2024-06-10 19:00"), 40),
            (5, 2, 2, at("2024-06-20 21:00"), 1),
            (6, 3, 2, at("2024-07-03 11:59"), 5),
        ),
        "bookings": rows(
            "booking_id member_id schedule_id booked_at",
            (1, 1, 1, at("2024-01-01 00:00")),  # exactly at signup
            (2, 1, 2, at("2024-01-08 00:00")),  # just after the first week
            (3, 1, 3, at("2024-01-31 00:00")),  # first day of the retention window
            (
                4,
                2,
                3,
                at("2024-05-02 10:00"),
            ),  # just past the retention window and churn threshold
            (
                5,
                3,
                4,
                at("2024-06-01 00:00"),
            ),  # exactly at the start of the trailing window
            (6, 3, 5, at("2024-06-15 09:00")),
            (7, 3, 6, at("2024-06-30 12:00")),  # for a future class
            (
                8,
                3,
                5,
                at("2024-05-31 23:59"),
            ),  # before signup and before the trailing window
        ),
        "cancellations": rows(
            "booking_id cancelled_at",
            (3, at("2024-05-02 16:30")),  # exactly 24 hours before the class starts
            (6, at("2024-06-20 22:00")),  # after the class starts
        ),
        "attendance": rows(
            "booking_id status",
            *[(b, "attended") for b in (1, 2, 4, 5, 6)],
            (8, "no_show"),
        ),
        "trainer_sessions": rows(
            "session_id trainer_id member_id rate_charged schedule_id",
            (1, 1, 1, Decimal("24.99"), 1),
            (2, 1, 1, Decimal("25.00"), 1),
            (3, 2, 3, Decimal("75.00"), None),
        ),
        "payments": rows(
            "payment_id member_id amount payment_date",
            (1, 1, Decimal("30.00"), at("2024-01-01")),
            (2, 2, Decimal("90.00"), at("2024-03-03")),
            (3, 3, Decimal("90.00"), at("2024-06-01")),
            (4, 3, Decimal("20.00"), at("2024-05-31 23:59")),
        ),
        "payment_links": rows("payment_id session_id", (1, 1), (4, 3), (404, 2)),
    }


def make_dirty_dataset(seed: int = 1) -> dict[str, Rows]:
    """Build a dirty dataset with nulls, orphaned keys, duplicates, extreme values and ties."""
    rng = random.Random(seed)

    def pick_or_null(*choices):
        return None if rng.random() < 0.06 else rng.choice(choices)

    def make_ids(count: int) -> list[int]:
        return [
            2**63 - 1,
            -(2**63),
            0,
            *(rng.getrandbits(64) - 2**63 for _ in range(count - 3)),
        ]

    def pick_fk(keys: Sequence[int], hot_key_fraction: float = 0.0) -> int | None:
        return (
            keys[0]
            if rng.random() < hot_key_fraction
            else pick_or_null(*keys, 404, 405)
        )

    def offset_time(timestamp: datetime | None, *hours: int) -> datetime | None:
        jitter = rng.choice((-1, 0, 0, 1)) * MICROSECOND
        base_time = timestamp or at("2024-06-01")
        return pick_or_null(base_time + timedelta(hours=rng.choice(hours)) + jitter)

    def pick_date() -> date:
        return day("2024-02-01") + timedelta(days=rng.randrange(170))

    def pick_amount(*amounts: str) -> Decimal | None:
        return pick_or_null(*map(Decimal, amounts))

    member_ids = make_ids(60)
    trainer_ids = make_ids(8)
    class_ids = make_ids(12)
    schedule_ids = make_ids(150)
    booking_ids = make_ids(900)
    texts = (
        "",
        " ",
        "NULL",
        "Zoë \U0001f3cb",
        "two\nlines",
        'it\'s "quoted"',
        "x" * 40_000,
    )
    emails = ("a@example.com", "A@example.com", "a@example.com ", "")
    phones = (
        "555-010-0001",
        "555-010-0001\n",
        " 555-010-0001",
        "５５５-010-0001",
        "5550100001",
        "",
    )
    members = [
        {
            "member_id": key,
            "full_name": pick_or_null(*texts),
            "email": pick_or_null(*emails),
            "phone": pick_or_null(*phones),
            "date_of_birth": pick_or_null(
                day("0001-01-01"), day("1582-10-10"), day("9999-12-31")
            ),
            "join_date": pick_or_null(
                *[pick_date()] * 12, day("1969-12-15"), day("2024-08-01")
            ),
            "membership_tier": pick_or_null(
                "basic", "premium", "Premium", "basic ", ""
            ),
            "is_active": pick_or_null(True, False, False),
        }
        for key in member_ids
    ]
    times = (
        "00:00",
        "05:59:59.999999",
        "06:00",
        "12:00",
        "16:29:59",
        "16:30",
        "19:00",
        "21:00",
    )
    schedules = [
        {
            "schedule_id": key,
            "class_id": pick_fk(class_ids),
            "trainer_id": pick_fk(trainer_ids),
            "scheduled_at": pick_or_null(
                *[at(f"{pick_date()} {rng.choice(times)}")] * 30,
                at("2024-07-01"),
                at("1969-12-31 23:59:59.5"),
            ),
            "capacity": pick_or_null(-1, 0, 1, 2, 3, 8, 20, 40, 2**31 - 1),
            "status": pick_or_null(
                "scheduled", "completed", "completed", "cancelled", "Cancelled"
            ),
        }
        for key in schedule_ids
    ]
    for row in schedules[-3:]:
        row.update(
            class_id=class_ids[0],
            trainer_id=trainer_ids[0],
            scheduled_at=at("2024-06-09"),
        )
    start_times = {row["schedule_id"]: row["scheduled_at"] for row in schedules}
    signups = {
        m["member_id"]: m["join_date"] and at(str(m["join_date"])) for m in members
    }
    bookings = []
    for key in booking_ids:
        member, schedule = pick_fk(member_ids[:-5], 1 / 3), pick_fk(schedule_ids, 0.1)
        # Half of the members stop booking soon after signup, so that some of them churn.
        if member in member_ids[30:] or rng.random() < 0.2:
            booked_at = offset_time(
                signups.get(member), *[24 * days for days in (0, 1, 7, 30, 60)]
            )
        else:
            booked_at = offset_time(
                start_times.get(schedule), -720, -168, -30, -24, -2, 0, 1, 168
            )
        bookings += rows(
            "booking_id member_id schedule_id booked_at",
            (key, member, schedule, booked_at),
        )
    class_times = {
        row["booking_id"]: start_times.get(row["schedule_id"]) for row in bookings
    }
    cancellations = [
        {
            "booking_id": key,
            "cancelled_at": offset_time(class_times.get(key), -48, -24, -24, -2, 0, 1),
            "cancellation_type": pick_or_null("early", "late", "LATE"),
        }
        for key in (pick_fk(booking_ids, 0.04) for _ in range(220))
    ]
    statuses = (*["attended"] * 5, "no_show", "Attended", "attended ", "")
    check_in_keys = {(row["member_id"], row["schedule_id"]) for row in bookings[::2]}
    check_in_keys |= {(pick_fk(member_ids), pick_fk(schedule_ids)) for _ in range(30)}
    tables = {
        "members": members,
        "trainers": [
            {
                "trainer_id": key,
                "email": pick_or_null(*emails),
                "hire_date": pick_or_null(
                    day("2020-02-29"), day("2024-07-02"), day("1960-01-01")
                ),
                "specialty": pick_or_null(*texts),
                "hourly_rate": pick_amount("-1", "0", "0.01"),
            }
            for key in trainer_ids
        ],
        "classes": [
            {
                "class_id": key,
                "trainer_id": pick_fk(trainer_ids),
                "capacity": pick_or_null(0, 1, 19, 20, 100, 101),
                "duration_minutes": pick_or_null(-30, 0, 30, 45, 60, 90, 2**31 - 1),
                "class_type": pick_or_null(
                    "strength", "strength", "hiit", "HIIT", "～", "\U0001f3cb"
                ),
            }
            for key in class_ids
        ],
        "schedules": schedules,
        "bookings": bookings,
        "cancellations": cancellations + cancellations[:25],
        "attendance": [
            {
                "booking_id": pick_fk(booking_ids, 0.02),
                "status": pick_or_null(*statuses),
            }
            for _ in range(800)
        ],
        "check_ins": [
            {
                "member_id": member,
                "schedule_id": schedule,
                "check_in_time": offset_time(start_times.get(schedule), 0),
                "attendance_status": pick_or_null(*statuses),
            }
            for member, schedule in sorted(
                key for key in check_in_keys if None not in key
            )
        ],
        "trainer_sessions": [
            {
                "session_id": key,
                "trainer_id": pick_fk(trainer_ids),
                "member_id": pick_fk(member_ids),
                "session_date": pick_or_null(pick_date()),
                "duration_minutes": pick_or_null(0, 30),
                "rate_charged": pick_amount(
                    "-99.99", "0", "24.99", "25", "74.99", "75", "999.99"
                ),
                "schedule_id": pick_fk(schedule_ids),
            }
            for key in make_ids(120)
        ],
    }
    session_ids = [row["session_id"] for row in tables["trainer_sessions"]]
    payment_ids = make_ids(250)
    return tables | {
        "payments": [
            {
                "payment_id": key,
                "member_id": pick_fk(member_ids, 1 / 3),
                "amount": pick_amount(
                    "-0.01", "0", "0.01", "10", "49.99", "9999999999999999.99"
                ),
                "payment_date": offset_time(pick_or_null(at(str(pick_date()))), 0),
                "payment_type": pick_or_null(
                    "membership", "personal_training", "drop_in", "voucher"
                ),
                "notes": pick_or_null(*texts[:-1]),
            }
            for key in payment_ids
        ],
        "payment_links": [
            {
                "payment_id": key,
                "booking_id": pick_fk(booking_ids),
                "session_id": pick_fk(session_ids),
            }
            for key in [404, *payment_ids[:200]]
        ],
        "waitlist": [
            {
                "entry_id": key,
                "member_id": pick_fk(member_ids, 1 / 3),
                "schedule_id": (schedule := pick_fk(schedule_ids, 0.2)),
                "joined_at": offset_time(
                    start_times.get(schedule), -72, -48, -24, -2, 0, 1
                ),
                "confirmed_at": pick_or_null(
                    None, None, offset_time(start_times.get(schedule), -24)
                ),
                "withdrawn_at": pick_or_null(
                    None, offset_time(start_times.get(schedule), -48, -24, -2, 0)
                ),
            }
            for key in make_ids(400)
        ],
    }
