"""Historical snapshots of the executive KPIs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    avg,
    col,
    count,
    datediff,
    explode,
    lit,
    when,
)

from studiolake.functions.clock import month_start
from studiolake.functions.rates import zero_if_null
from studiolake.functions.shapes import sum_columns
from studiolake.operators.ledger import get_dated_bookings
from studiolake.operators.retention import add_member_milestones
from studiolake.policy import Policy


def get_month_starts(end_date: date, num_months: int) -> list[date]:
    """Return ``num_months`` ascending month start dates, ending with the month of ``end_date``."""
    end = end_date.year * 12 + end_date.month
    return [
        date(month // 12, month % 12 + 1, 1) for month in range(end - num_months, end)
    ]


def compute_monthly_kpis(
    members: DataFrame,
    ledger: DataFrame,
    booking_months: DataFrame,
    policy: Policy,
    num_months: int,
) -> DataFrame:
    """Compute monthly snapshots of retention, no-show and late-cancellation rates.

    Snapshots cover the last ``num_months`` month starts. Each includes only earlier signups and
    bookings, but uses their final outcomes. All snapshots are computed in a single pass.
    """
    snapshot_dates = lit(get_month_starts(policy.as_of, num_months))
    as_of = col("as_of_date")

    retained_count = F.sum(when(col("retained_in") < as_of, col("count")).otherwise(0))
    retention = (
        add_member_milestones(
            members.select("member_id", "join_date"), booking_months, policy
        )
        .groupBy(month_start("join_date").alias("joined_in"), "retained_in")
        .count()
        .withColumn("as_of_date", explode(snapshot_dates))
        .filter(col("joined_in") < as_of)
        .groupBy("as_of_date")
        .agg(
            F.sum("count").alias("members"),
            (retained_count / F.sum("count")).alias("retention_rate"),
        )
    )

    # A booking falls within the lookback window of only the next few month starts.
    months_ahead = lit(list(range(1, policy.recent_days // 28 + 2)))
    booking_metrics = (
        get_dated_bookings(ledger)
        .withColumn("months_ahead", explode(months_ahead))
        .withColumn("as_of_date", add_months(month_start("date"), col("months_ahead")))
        .filter(datediff(as_of, "date") <= policy.recent_days)
        .filter(as_of.between(array_min(snapshot_dates), array_max(snapshot_dates)))
        .groupBy("as_of_date", "member_id")
        .agg(*sum_columns("facts", "no_show", "late"))
        .groupBy("as_of_date")
        .agg(
            count("*").alias("active_members"),
            avg(col("no_show") / col("facts")).alias("avg_no_show"),
            avg(col("late") / col("facts")).alias("avg_late_cancel"),
        )
    )

    return (
        members.sparkSession.tvf.explode(snapshot_dates)
        .toDF("as_of_date")
        .join(retention, "as_of_date", "left")
        .join(booking_metrics, "as_of_date", "left")
        .withColumns(
            {name: zero_if_null(name) for name in ("members", "active_members")}
        )
    )
