"""Tests that approximate aggregates stay within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from studiolake import plain_sql
from studiolake.plans.engagement import (
    approx_lead_time_percentiles,
    approx_rolling_members,
)
from tests.comparing import connect_duckdb, collect_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_rolling_members_are_within_five_percent(spark, folder):
    members_by_date = defaultdict(list)
    query = f"SELECT booking_date, member_id FROM ({plain_sql.load_statement('utc_bookings')})"
    for date, member_id in connect_duckdb(folder).sql(query).fetchall():
        if date and member_id is not None:
            members_by_date[date].append(member_id)

    estimates = collect_rows(approx_rolling_members(spark, folder))
    assert sorted(row[:2] for row in estimates) == [
        (date, days) for date in sorted(members_by_date) for days in (7, 30, 90)
    ]
    for date, days, booking_count, estimate in estimates:
        member_ids = [
            m
            for lag in range(days)
            for m in members_by_date.get(date - timedelta(lag), [])
        ]
        exact_count = len(set(member_ids))
        assert booking_count == len(member_ids)
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_lead_time_percentile_rank_error_is_within_half_percent(spark, folder):
    lead_times = defaultdict(list)
    query = f"""
        SELECT membership_tier, class_type, epoch_us(class_time) - epoch_us(booking_time) AS lead
        FROM ({plain_sql.load_statement("booking_outcomes")}) JOIN members USING (member_id)
        WHERE has_class AND lead IS NOT NULL ORDER BY lead"""
    for tier, class_type, micros in connect_duckdb(folder).sql(query).fetchall():
        lead_times[tier, class_type].append(math.trunc(micros / 10**6))

    estimates = collect_rows(approx_lead_time_percentiles(spark, folder))
    assert len(estimates) == len(lead_times)
    for tier, class_type, count, *percentiles in estimates:
        values = lead_times[tier, class_type]
        assert count == len(values)
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
