"""Property-based tests that operators using month or day buckets are exact for any span or window."""

from dataclasses import replace
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from studiolake.functions.clock import utc_midnight
from studiolake.operators import engagement, no_shows, retention
from studiolake.operators.ledger import booking_months
from studiolake.policy import DEFAULT_POLICY
from studiolake.session import create_report_df
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import day

# Start just before the Unix epoch to cover both negative and positive bucket indices.
BASE_DATE = day("1969-11-20")

property_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
days = st.integers(0, 110)
members = st.integers(0, 3)


def date_at_offset(offset: int):
    return BASE_DATE + timedelta(offset)


def make_no_show_ledger(spark, bookings):
    """Build a no-show ledger from (member ID, day offset) pairs, with one session per booking."""
    rows = [
        (i, i, member, date_at_offset(offset))
        for i, (member, offset) in enumerate(bookings)
    ]
    schema = "booking_id bigint, schedule_id bigint, member_id bigint, booked_at date"
    return create_report_df(spark, rows, schema).withColumns(
        {
            "booked_at": utc_midnight("booked_at"),
            "facts": lit(1),
            "status": lit("no_show"),
        }
    )


def make_schedules(spark, class_days):
    rows = [(i, date_at_offset(offset), None) for i, offset in enumerate(class_days)]
    df = create_report_df(
        spark, rows, "schedule_id bigint, scheduled_at date, status string"
    )
    return df.withColumn("scheduled_at", utc_midnight("scheduled_at"))


@property_settings
@given(st.lists(st.tuples(members | st.none(), days), min_size=15), st.integers(1, 45))
def test_rolling_members_for_any_window(spark, bookings, window_days):
    def compute_totals(end: int) -> tuple:
        member_ids = [
            member for member, offset in bookings if end - window_days < offset <= end
        ]
        return date_at_offset(end), len(member_ids), len(set(member_ids) - {None})

    rolling_df = engagement.compute_rolling_activity(
        make_no_show_ledger(spark, bookings), window_days
    )
    assert_same_rows(
        rolling_df.select(rolling_df.columns[:3]),
        {compute_totals(end) for _, end in bookings},
    )


@property_settings
@given(st.sets(days, min_size=2, max_size=4), st.integers(0, 60), st.integers(1, 40))
def test_retention_for_any_span(spark, booking_days, span_start, span_days):
    signup_days = range(-70, 110)
    members_df = create_report_df(
        spark,
        [(n, date_at_offset(n)) for n in signup_days],
        "member_id bigint, join_date date",
    )
    ledger_df = make_no_show_ledger(
        spark, [(member, offset) for member in signup_days for offset in booking_days]
    )
    policy = replace(
        DEFAULT_POLICY, retention_span=(span_start, span_start + span_days)
    )
    assert_same_rows(
        retention.compute_retention_flags(
            members_df, booking_months(ledger_df), policy
        ),
        [
            (n, int(any(0 <= d - n - span_start < span_days for d in booking_days)))
            for n in signup_days
        ],
    )


@property_settings
@given(st.lists(st.tuples(members, days, days), min_size=15), st.integers(1, 45))
def test_penalties_and_follow_ups_for_any_period(spark, bookings, period):
    ledger_df = make_no_show_ledger(spark, [booking[:2] for booking in bookings])
    schedules_df = make_schedules(spark, [booking[2] for booking in bookings])
    no_show_counts, follow_up_count = {}, 0
    for booking_id, (member, _, class_day) in enumerate(bookings):
        member_bookings = {
            k: (b, c) for k, (m, b, c) in enumerate(bookings) if m == member
        }
        no_show_counts[booking_id] = sum(
            class_day - period < c <= class_day for _, c in member_bookings.values()
        )
        follow_up_count += any(
            0 < b - class_day <= period
            for k, (b, _) in member_bookings.items()
            if k != booking_id
        )

    penalties_df = no_shows.find_penalized_no_shows(
        ledger_df, schedules_df, DEFAULT_POLICY, threshold=2, window_days=period
    )
    assert_same_rows(
        penalties_df.select("booking_id", "no_shows_30d"),
        [
            (booking_id, count)
            for booking_id, count in no_show_counts.items()
            if count >= 2
        ],
    )
    monthly_df = no_shows.compute_reengagement(
        ledger_df, ledger_df, schedules_df, DEFAULT_POLICY, period
    )
    assert collect_rows(monthly_df.agg(F.sum("followed_up"))) == [(follow_up_count,)]
