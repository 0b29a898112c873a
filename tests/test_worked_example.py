"""Tests that reports on a small dataset match hand-calculated values."""

from dataclasses import replace
from decimal import Decimal

import pytest

from studiolake.operators import dashboard
from studiolake.plans import REPORTS, Star
from studiolake.policy import DEFAULT_POLICY
from studiolake.sources.operational import Sources
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import at, day, rows

EXPECTED = {
    "fact_bookings": (
        "booking_id status is_late_cancel",
        [(b, "attended", False) for b in (1, 2, 4, 5)]
        + [(3, "cancelled", False), (6, "cancelled", True)]
        + [(7, "no_show", False), (8, "no_show", False)],
    ),
    "fact_class_sessions": (
        "class_session_id fill_rate",
        [(1, 0.5), (2, 0.12), (3, 0.0), (4, 0.02), (5, 0.0), (6, 0.0)],
    ),
    "dim_members": (
        "member_id churn_date",
        [(1, at("2024-03-31")), (2, at("2024-07-01")), (3, None), (4, None)],
    ),
    "member_features_30d": (
        "member_id booking_count_30d attendance_rate_30d late_cancel_rate_30d",
        [(1, 2, 1.0, 0.0), (2, 0, 0.0, 0.0), (3, 3, 0.33, 0.33), (4, 0, 0.0, 0.0)],
    ),
    "lead_time_export": (
        "*",
        [(1, "393:00:00"), (2, None), (3, "146:19:40"), (4, None)],
    ),
    "member_lifetime_summary": (
        "member_id tenure_days total_bookings attendance_rate",
        [(1, 182, 3, 0.67), (2, 120, 1, 1.0), (3, 30, 4, 0.25), (4, 137, 0, 0.0)],
    ),
    "member_engagement_features": (
        "member_id booking_frequency_score",
        [(1, 0.12), (2, 0.06), (3, 1.0), (4, 0.0)],
    ),
    "churn_implication": ("*", [(3, 3, 1, 1, 0, 1, 1 / 3, 30, 0.375, 0.5, 1 / 3)]),
    "retained_after_30d_by_member": ("*", [(1, 1), (2, 0), (3, 0), (4, 0)]),
    "class_type_retention_association": ("*", [("flexibility", 2, 0.5)]),
    "vw_trainer_price_churn_features": (
        "member_id avg_session_price pct_low_price pct_high_price",
        [
            (1, 24.995, 0.5, 0.0),
            (2, None, None, None),
            (3, 75.0, 0.0, 1.0),
            (4, None, None, None),
        ],
    ),
    "vw_capacity_churn_rates": (
        "*",
        [
            ("Low capacity (<20)", 2, 1, 50.0),
            ("High capacity (≥20)", 2, 1, 50.0),
            ("High capacity (≥20)", 3, 2, 66.7),
        ],
    ),
    "vw_time_slot_utilization": (
        "*",
        [
            ("evening", 1, 1, 1.0, 0.02),
            ("morning", 1, 0, 0.0, 0.0),
            ("off_hours", 1, 0, 0.0, 0.0),
        ],
    ),
    "vw_average_utilization": (
        "*",
        [("evening", 1, 1, 1.0, 0.02), ("morning", 1, 0, 0.0, 0.0)],
    ),
    "vw_time_attendance_rate": ("*", [("closed", 2, 1, 0.5), ("morning", 1, 0, 0.0)]),
    "vw_membership_per_capita_revenue": (
        "*",
        [
            ("premium", 2, Decimal("200.00"), 100.0),
            ("basic", 1, Decimal("30.00"), 30.0),
        ],
    ),
    "vw_tenure_influence": ("*", [(182, Decimal("75.00")), (366, Decimal("49.99"))]),
    "class_type_revenue": ("*", [("flexibility", Decimal("49.99"), 24.995)]),
    "churn_rate_30d_view": ("*", [(0.5,)]),
    "retention_rate_30d_view": ("*", [(0.5, 2, 4)]),
    "revenue_per_member_30d": ("*", [(3, Decimal("90.00"))]),
    "trainer_workload": ("*", [(1, 2.5), (2, 2.0)]),
    "inactive_members": ("*", [(1,), (2,), (4,)]),
    "executive_kpis": ("*", [(0.25, 0.75, 1 / 3, 1 / 3)]),
    "fact_activity_daily": (
        "date member_id attended cancelled no_show attendance_rate",
        [
            (day("2024-01-01"), 1, 1, 0, 0, 1.0),
            (day("2024-01-08"), 1, 1, 0, 0, 1.0),
            (day("2024-01-31"), 1, 0, 1, 0, 0.0),
            (day("2024-05-02"), 2, 1, 0, 0, 1.0),
            (day("2024-05-31"), 3, 0, 0, 1, 0.0),
            (day("2024-06-01"), 3, 1, 0, 0, 1.0),
            (day("2024-06-15"), 3, 0, 1, 0, 0.0),
            (day("2024-06-30"), 3, 0, 0, 1, 0.0),
        ],
    ),
    "fact_member_activity_windowed": (
        "member_id window_type window_start bookings",
        [(1, "7d", day(f"2024-01-{start_day}"), 1) for start_day in ("01", "08", "29")]
        + [(1, "30d", day("2024-01-01"), 2), (1, "30d", day("2024-01-31"), 1)]
        + [(1, "90d", day("2024-01-01"), 3), (2, "90d", day("2024-03-03"), 1)]
        + [(2, "7d", day("2024-04-28"), 1), (2, "30d", day("2024-05-02"), 1)]
        + [
            (3, "7d", day(f"2024-06-{start_day}"), 1)
            for start_day in ("01", "15", "29")
        ]
        + [(3, window_type, day("2024-06-01"), 3) for window_type in ("30d", "90d")],
    ),
    "dim_classes": (
        "*",
        [(1, "flexibility", 20, 60), (2, "strength", 10, 45), (3, "cardio", 30, 30)],
    ),
    "dim_trainers": ("*", [(1, at("2023-07-01"), None), (2, at("2024-01-01"), None)]),
    "member_cohort_assignments": (
        "member_id cohort_month",
        [
            (member, day(f"2024-0{month}-01"))
            for member, month in [(1, 1), (2, 3), (3, 6), (4, 2)]
        ],
    ),
    "cohort_activity": (
        "*",
        [
            (at(f"2024-0{cohort}-01"), at(f"2024-0{month}-01"), 1)
            for cohort, month in [(1, 1), (3, 5), (6, 5), (6, 6)]
        ],
    ),
    "rolling_bookings_per_member": (
        "*",
        [
            (day("2024-01-01"), 1, 1, 1.0),
            (day("2024-01-08"), 2, 1, 2.0),
            (day("2024-01-31"), 2, 1, 2.0),
            (day("2024-05-02"), 1, 1, 1.0),
            (day("2024-05-31"), 2, 2, 1.0),
            (day("2024-06-01"), 2, 1, 2.0),
            (day("2024-06-15"), 3, 1, 3.0),
            (day("2024-06-30"), 3, 1, 3.0),
        ],
    ),
    "cancellation_rate_30d": ("*", [(3, 1 / 3)]),
    "no_show_rate_30d": ("*", [(3, 1 / 3)]),
    "class_diversity_30d": ("*", [(3, 3)]),
    "revenue_per_member": (
        "*",
        [(1, Decimal("30.00")), (2, Decimal("90.00")), (3, Decimal("110.00"))],
    ),
    "attended_per_class": ("*", [(1, 2), (2, 1), (3, 1)]),
    "retention_by_class_type": ("*", [("flexibility", 0.5)]),
    "price_vs_tenure": (
        "*",
        [(Decimal("24.995000"), 182.0), (Decimal("75.000000"), 31.0)],
    ),
    "filter_options": (
        "option_value option_position",
        [("flexibility", 1), ("evening", 1), ("morning", 2), ("off_hours", 3)],
    ),
    "executive_page": (
        "*",
        [
            ("retention_rate", None, None, 0.25),
            ("churn_rate", None, None, 0.75),
            ("avg_no_show", None, None, 1 / 3),
            ("avg_late_cancel", None, None, 1 / 3),
            ("no_show_rate", None, 3, 1 / 3),
            ("attendance_consistency", None, 3, 0.5),
            ("retention_by_class_type", "flexibility", None, 0.5),
        ],
    ),
    "retention_page": (
        "*",
        [
            ("no_show_rate", 3, None, 1 / 3),
            ("late_cancellation_rate", 3, None, 1 / 3),
            ("price_vs_tenure", None, Decimal("24.995000"), 182.0),
            ("price_vs_tenure", None, Decimal("75.000000"), 31.0),
        ],
    ),
    "operations_page": (
        "*",
        [
            ("attendance", "closed", 2, 1, 0.5, None),
            ("attendance", "morning", 1, 0, 0.0, None),
            ("utilization", "evening", 1, 1, 1.0, 0.02),
            ("utilization", "morning", 1, 0, 0.0, 0.0),
        ],
    ),
    "revenue_page": (
        "*",
        [
            ("membership_tier", "premium", None, None, 2, Decimal("200.00"), 100.0),
            ("membership_tier", "basic", None, None, 1, Decimal("30.00"), 30.0),
            ("class_type", "flexibility", None, None, 2, Decimal("49.99"), 24.995),
            ("trainer", None, 1, 366, 2, Decimal("49.99"), 24.995),
            ("trainer", None, 2, 182, 1, Decimal("75.00"), 75.0),
        ],
    ),
    "dashboard_selections": (
        "class_filter slot_filter total_bookings avg_no_show avg_late_cancel",
        [(None, None, 3, 1 / 3, 1 / 3)]
        + [
            (*selection, 1, no_show_rate, late_cancel_rate)
            for class_type, slot, no_show_rate, late_cancel_rate in [
                ("flexibility", "evening", 0.0, 0.0),
                ("strength", "off_hours", 0.0, 1.0),
                ("cardio", "morning", 1.0, 0.0),
            ]
            for selection in [(class_type, slot), (class_type, None), (None, slot)]
        ],
    ),
    "personal_training_reconciliation": (
        "session_id payments balance finding",
        [
            (1, 1, Decimal("-5.01"), "overpaid"),
            (2, 0, Decimal("25.00"), "unpaid"),
            (3, 1, Decimal("55.00"), "underpaid"),
        ],
    ),
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_hand_calculated_values(spark, small_gym, report):
    columns, expected = EXPECTED[report]
    assert_same_rows(
        REPORTS[report](spark, small_gym).select(*columns.split()), expected
    )


def test_dashboard_filters_apply_to_member_metrics(spark, small_gym):
    cardio_filter = dashboard.Selection("cardio", "morning")
    executive_df = REPORTS["executive_page"](spark, small_gym, cardio_filter).select(
        "panel", "value"
    )
    assert dict(collect_rows(executive_df)) == {
        "retention_rate": 0.25,
        "churn_rate": 0.75,
        "avg_no_show": 1.0,
        "avg_late_cancel": 0.0,
        "no_show_rate": 1.0,
        "attendance_consistency": 0.0,
        "retention_by_class_type": 0.5,
    }
    retention_df = REPORTS["retention_page"](
        spark, small_gym, dashboard.Selection("strength")
    )
    assert_same_rows(
        retention_df.filter("member_id = 3").select("panel", "value"),
        [("no_show_rate", 0.0), ("late_cancellation_rate", 1.0)],
    )
    no_match_kpis_df = REPORTS["executive_kpis"](
        spark, small_gym, dashboard.Selection("cardio", "evening")
    )
    assert collect_rows(no_match_kpis_df) == [(0.25, 0.75, None, None)]


def test_source_audits_count_only_constraint_violations(spark, gym):
    # The phone numbers are fictitious.
    folder = gym(
        members=rows(
            "member_id membership_tier phone",
            (1, "basic", "555-010-0001"),
            (2, "Basic", "555-010-0001\n"),
            (3, None, "555-0100-001"),
            (4, "premium", None),
        ),
        classes=rows(
            "class_id capacity", (1, 0), (2, 1), (3, 100), (4, 101), (5, None)
        ),
        payments=rows(
            "payment_id member_id amount", (1, 1, Decimal("0.01")), (2, 9, Decimal(0))
        ),
        bookings=rows("booking_id member_id", (1, 9), (2, 9), (3, None), (4, 1)),
    )

    def get_violations(report: str):
        violations_df = REPORTS[report](spark, folder).filter("violations > 0")
        return violations_df.select("table_name", "violations")

    assert_same_rows(
        get_violations("source_foreign_keys"), [("bookings", 2), ("payments", 1)]
    )
    assert_same_rows(
        get_violations("source_domains"),
        [("members", 1), ("classes", 2), ("payments", 1)],
    )
    invalid_phones_df = REPORTS["source_phone_format"](spark, folder)
    assert_same_rows(invalid_phones_df.select("member_id"), [(2,), (3,)])


def test_backfill_is_point_in_time_correct(spark, small_gym):
    dates = [day(f"2024-0{month}-01") for month in (1, 2, 6, 7)]
    backfill_df = REPORTS["monthly_kpi_backfill"](spark, small_gym)
    assert_same_rows(
        backfill_df.filter(backfill_df.as_of_date.isin(dates)),
        [
            (dates[0], 0, None, 0, None, None),
            (dates[1], 1, 1.0, 1, 0.0, 0.0),
            (dates[2], 3, 1 / 3, 2, 0.5, 0.0),
            (dates[3], 4, 0.25, 1, 1 / 3, 1 / 3),
        ],
    )


def test_custom_policy_overrides_thresholds(spark, small_gym):
    policy = replace(
        DEFAULT_POLICY,
        as_of=day("2024-06-30"),
        late_cancel_hours=25,
        activity_windows=(14,),
    )
    star = Star(Sources.from_files(spark, small_gym), policy)
    assert_same_rows(star.dim_members.filter("churned").select("member_id"), [(1,)])
    assert_same_rows(
        star.fact_bookings.filter("is_late_cancel").select("booking_id"), [(3,), (6,)]
    )
    windows_df = star.fact_member_activity_windowed.filter("member_id = 1")
    assert_same_rows(
        windows_df.select("window_start", "window_type", "bookings"),
        [(day("2024-01-01"), "14d", 2), (day("2024-01-29"), "14d", 1)],
    )


def test_calendar_uses_iso_weeks(spark, gym):
    bookings = rows(
        "booking_id booked_at", (1, at("2021-01-03")), (2, at("2021-01-04"))
    )
    assert collect_rows(REPORTS["dim_time"](spark, gym(bookings=bookings))) == [
        (day("2021-01-03"), 6, 53, 1, 1, True),
        (day("2021-01-04"), 0, 1, 1, 1, False),
    ]


def test_equal_frequencies_score_zero_and_missing_join_date_scores_null(spark, gym):
    members = rows(
        "member_id join_date", (1, day("2024-01-01")), (2, day("2024-09-01")), (3, None)
    )
    scores_df = REPORTS["member_engagement_features"](spark, gym(members=members))
    assert_same_rows(
        scores_df.select("member_id", "booking_frequency_score"),
        [(1, 0.0), (2, 0.0), (3, None)],
    )


def test_dashboard_helpers_skip_unset_filters_and_missing_columns(spark, small_gym):
    classes_df = REPORTS["dim_classes"](spark, small_gym)
    filters = {
        "class_type": "strength",
        "capacity": None,
        "class_time_bucket": "evening",
    }
    assert_same_rows(
        dashboard.apply_filters(classes_df, filters).select("class_id"), [(2,)]
    )
    kpis_df = classes_df.agg(
        dashboard.mean_or_zero(classes_df, "capacity"),
        dashboard.mean_or_zero(classes_df, "other"),
    )
    assert collect_rows(kpis_df) == [(20.0, 0.0)]
    assert collect_rows(dashboard.mean_by(classes_df, "class_type", "other")) == []
