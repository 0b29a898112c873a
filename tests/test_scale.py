"""Tests that query plans scale to large, skewed tables."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
)

from studiolake.operators import lookups
from studiolake.operators.skew import repeat_rows, compute_running_totals
from studiolake.plans import REPORTS, Star
from studiolake.session import create_report_df, run_concurrently, get_parallelism
from studiolake.sources.operational import Sources
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast joins disabled and an 8 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def count_table_scans(plan: str) -> Counter:
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))


def extract_final_plan(plan: str) -> str:
    """Return the final AQE plan tree and the details of its scan nodes."""
    tree = plan[: plan.index("== Initial Plan ==")]
    scan_ids = tuple(re.findall(r"Scan parquet +(\(\d+\))", tree))
    return "\n".join(
        [
            tree,
            *(
                section
                for section in plan.split("\n\n")
                if section.strip().startswith(scan_ids)
            ),
        ]
    )


def test_reports_avoid_cross_joins_and_python_udfs(
    spark, small_gym, plan_of, monkeypatch
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    star = Star(Sources.from_files(spark, small_gym))
    report_dfs = run_concurrently(
        spark, lambda name: REPORTS[name](spark, star), REPORTS
    )
    assert checkpointed_dfs
    for name, df in [*report_dfs.items(), *enumerate(checkpointed_dfs)]:
        assert not re.search(
            "Cartesian|NestedLoop|Python|InPandas|InArrow", plan_of(df)
        ), name


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [("fact_bookings", 9), ("member_features_30d", 10), ("churn_implication", 8)],
)
def test_ledger_scans_bookings_once(as_if_large, awkward, plan_of, report, shuffles):
    result_df = REPORTS[report](as_if_large, awkward)
    result_df.collect()
    plan = extract_final_plan(plan_of(result_df))
    scan_counts = count_table_scans(plan)
    assert [scan_counts[name] for name in ("bookings", "attendance", "schedules")] == [
        1,
        1,
        1,
    ]
    assert len(re.findall(r"\bExchange", plan)) <= shuffles


def test_key_range_pruning_skips_gaps_between_keys(spark, small_gym, plan_of):
    keys_df = create_report_df(
        spark, [(1,), (7,), (8,), (None,), (-(2**63),)], "booking_id bigint"
    )
    pruned_df = lookups.prune_by_key_ranges(
        Sources.from_files(spark, small_gym)["bookings"], keys_df, "booking_id"
    )
    assert "PushedFilters: [Or(" in plan_of(pruned_df)
    assert_same_rows(pruned_df.select("booking_id"), [(1,), (7,), (8,)])


def test_unused_ledger_joins_are_eliminated(spark, small_gym, plan_of):
    plan = plan_of(REPORTS["fact_activity_daily"](spark, small_gym))
    assert count_table_scans(plan) == {
        "bookings": 1,
        "cancellations": 1,
        "attendance": 1,
    }


@pytest.mark.parametrize(
    ("report", "column"),
    [("churn_implication", "booked_at"), ("revenue_per_member_30d", "payment_date")],
)
def test_lookback_filter_is_pushed_down_to_scan(
    spark, small_gym, plan_of, report, column
):
    plan = plan_of(REPORTS[report](spark, small_gym))
    assert f"GreaterThanOrEqual({column}," in plan
    assert "notes" not in plan and "cancellation_type" not in plan


def test_rank_limits_apply_before_shuffle(spark, small_gym, plan_of):
    plan = plan_of(REPORTS["reengagement_after_no_show"](spark, small_gym))
    assert len(re.findall(r"row_number\(\), 2, Partial", plan)) == 2


def test_reminders_are_aggregated_before_exploding_lead_times(
    spark, small_gym, plan_of
):
    plan = plan_of(REPORTS["class_reminders"](spark, small_gym))
    assert plan.index("Generate") < plan.index("HashAggregate")


def test_fact_bookings_branches_reuse_aggregation_exchange(spark, awkward, plan_of):
    fact_df = REPORTS["fact_bookings"](spark, awkward)
    fact_df.collect()
    plan = extract_final_plan(plan_of(fact_df))
    assert "ReusedExchange" in plan and count_table_scans(plan)["attendance"] == 1


@pytest.mark.parametrize(
    "report", ["fact_bookings", "member_features_30d", "class_reminders"]
)
def test_row_level_joins_split_skewed_partitions(
    as_if_large, small_gym, plan_of, report
):
    skewed_key = when(col("id") % 3 == 0, 1).otherwise(col("id"))
    bookings_df = as_if_large.range(60_000, numPartitions=8).select(
        col("id").alias("booking_id"),
        skewed_key.alias("member_id"),
        skewed_key.alias("schedule_id"),
        timestamp_seconds(1_704_067_200 + col("id")).alias("booked_at"),
    )
    sources = Sources.from_files(as_if_large, small_gym).replacing(bookings=bookings_df)
    result_df = REPORTS[report](as_if_large, sources)
    result_df.toArrow()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(("limit", "broadcast"), [(3, True), (2, False)])
def test_lookup_keys_are_broadcast_only_within_limit(
    as_if_large, plan_of, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", limit)
    keys_df = create_report_df(as_if_large, [(1,), (1,), (None,)], "id bigint")
    matched_df = lookups.filter_by_keys(as_if_large.range(5), keys_df, "id")
    assert ("Broadcast" in plan_of(matched_df)) == broadcast
    assert collect_rows(matched_df) == [(1,)]


def test_trillion_row_join_fanout_is_counted_without_materializing(spark, small_gym):
    records_df = spark.range(10**6).withColumn("booking_id", lit(5).cast("long"))
    class_time = 1_718_046_000
    # One cancellation per second before the class; those in the final 24 hours count as late.
    cancelled_at = timestamp_seconds(class_time - col("id")).alias("cancelled_at")
    sources = Sources.from_files(spark, small_gym).replacing(
        cancellations=records_df.select("booking_id", cancelled_at),
        attendance=records_df.select("booking_id", lit("attended").alias("status")),
    )
    signals_df = REPORTS["churn_implication"](spark, sources)
    assert collect_rows(signals_df.select("total_bookings", "late_cancellations")) == [
        (10**12 + 2, 86_400 * 10**6)
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = [("none", 0), ("one", 1), ("chunk", 10), ("hot", 2001)]
    counts_df = create_report_df(spark, counts, "name string, copies bigint")
    repeated_df = repeat_rows(counts_df, rows_per_chunk=10)
    assignments = collect_rows(repeated_df.withColumn("task", spark_partition_id()))
    assert Counter(name for name, _ in assignments) == dict(counts[1:])
    avg_partition_rows = len(assignments) / get_parallelism(spark)
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values())
        <= 2 * avg_partition_rows + 100
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-200, 200), st.integers(-5, 5)))
)
def test_time_sliced_running_totals_match_reference(spark, changes):
    df = create_report_df(spark, changes, "key int, second int, amount int")
    timestamped_df = df.withColumn("at", timestamp_seconds("second"))
    totals_df = compute_running_totals(
        timestamped_df, ["key"], "at", ["amount"], slice_minutes=1
    )
    assert_same_rows(
        totals_df.select("key", unix_seconds("at"), "amount_total"),
        {
            (key, second, sum(a for k, s, a in changes if k == key and s <= second))
            for key, second, _ in changes
        },
    )
