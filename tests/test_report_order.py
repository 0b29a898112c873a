"""Tests that reports with a guaranteed sort order return sorted rows."""

import pytest

from studiolake.plans import REPORTS
from tests.comparing import collect_rows

# Nulls sort as the largest value: last when ascending, first when descending.
ASCENDING_SORT_KEYS = {
    "churn_implication": "member_id",
    "cancellation_rate_30d": "member_id",
    "no_show_rate_30d": "member_id",
    "class_diversity_30d": "member_id",
    "revenue_per_member": "member_id",
    "revenue_per_member_30d": "member_id",
    "vw_tenure_influence": "tenure_days",
    "cohort_activity": "cohort_month activity_month",
    "rolling_bookings_per_member": "activity_date",
}
DESCENDING_SORT_KEYS = {
    "class_type_retention_association": "retention_rate_30d",
    "vw_capacity_churn_rates": "capacity_bucket",
    "vw_time_slot_utilization": "attendance_rate",
    "vw_time_attendance_rate": "attendance_rate",
    "vw_average_utilization": "attendance_rate",
    "vw_membership_per_capita_revenue": "revenue_per_user",
    "class_type_revenue": "total_revenue",
}


@pytest.mark.parametrize(
    ("report", "columns"), (ASCENDING_SORT_KEYS | DESCENDING_SORT_KEYS).items()
)
def test_report_is_sorted(spark, awkward, report, columns):
    result = collect_rows(REPORTS[report](spark, awkward).select(*columns.split()))
    sort_keys = [[(value is None, value) for value in row] for row in result]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys, reverse=report in DESCENDING_SORT_KEYS)
