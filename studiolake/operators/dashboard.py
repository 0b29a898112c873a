"""Dashboard data transformations: filters, KPI cards, chart series and pages."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count_if,
    explode,
    lit,
    row_number,
    signum,
    try_divide,
    when,
)

from studiolake.functions.clock import days_until
from studiolake.functions.rates import divide_half_up
from studiolake.functions.shapes import build_struct, sum_columns, union_all
from studiolake.policy import Policy
from studiolake.session import create_report_df


class Selection(NamedTuple):
    """A combination of dashboard filter values, one per column. ``None`` leaves a filter unset."""

    class_type: str | None = None
    class_time_bucket: str | None = None


def matches_filters(filters: Mapping[str, object], columns: Collection[str]) -> Column:
    """Build a predicate matching all filter values, ignoring unset filters and missing columns."""
    conditions = [
        col(name) == value
        for name, value in filters.items()
        if value is not None and name in columns
    ]
    return reduce(lambda left, right: left & right, conditions, lit(True))


def apply_filters(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the rows that match the filters."""
    return df.filter(matches_filters(filters, df.columns))


def options(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a categorical column, numbered in code point order."""
    position = row_number().over(
        Window.partitionBy("filter_name").orderBy("option_value")
    )
    return (
        df.unpivot([], column, "filter_name", "option_value")
        .dropna()
        .distinct()
        .withColumn("option_position", position)
    )


def mean_or_zero(df: DataFrame, column: str) -> Column:
    """Return a mean aggregate for a KPI card, or 0 if the column is missing."""
    return avg(column) if column in df.columns else lit(0.0)


def mean_by(df: DataFrame, key: str, column: str) -> DataFrame:
    """Average a column per non-null key. The result is empty if the column is missing."""
    if column not in df.columns:
        df = df.filter(lit(False)).withColumn(column, lit(0.0))
    return df.dropna(subset=key).groupBy(key).agg(avg(column).alias(column))


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metrics into ``panel`` and ``value``, with one row per input row and metric."""
    return df.unpivot(list(keys), list(metrics), "panel", "value")


def union_panels(columns: Sequence[str], *panels: DataFrame) -> DataFrame:
    """Union panels into one table, filling missing columns with nulls."""
    return union_all(panels).select("panel", *columns)


def build_panel(name: str, df: DataFrame, **aliases: str) -> DataFrame:
    """Add a ``panel`` label and rename columns for display, given as ``new="old"``."""
    rename_map = {old: new for new, old in aliases.items()}
    return df.withColumnsRenamed(rename_map).withColumn("panel", lit(name))


def compute_headline_kpis(retention_flags: DataFrame, signals: DataFrame) -> DataFrame:
    """Compute one row of retention, churn, no-show and late-cancellation rates.

    Members are weighted equally.
    """
    retention = retention_flags.agg(
        mean_or_zero(retention_flags, "retained_after_30d")
    ).scalar()
    return signals.agg(
        mean_or_zero(signals, "no_show_rate").alias("avg_no_show"),
        mean_or_zero(signals, "late_cancellation_rate").alias("avg_late_cancel"),
    ).select(
        retention.alias("retention_rate"), (1 - retention).alias("churn_rate"), "*"
    )


def compute_tenure_by_price(
    members: DataFrame, spans: DataFrame, prices: DataFrame, policy: Policy
) -> DataFrame:
    """Average days since first booking, grouped by mean session price rounded to six decimals."""
    cents = col("price_total") * 100
    avg_price = signum(cents) * divide_half_up(
        F.abs(cents), col("priced_sessions") * 100, 6
    )
    member_metrics = (
        prices.join(members, "member_id", "left_semi")
        .join(spans, "member_id", "left")
        .select(
            avg_price.cast("decimal(9,6)").alias("avg_session_price"),
            days_until("first_booking_date", policy.as_of).alias("tenure_days"),
        )
    )
    return mean_by(member_metrics, "avg_session_price", "tenure_days")


def compute_signals_by_selection(
    ledger: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    """Compute no-show and late-cancellation rates per member id and selection in one pass."""
    matching_selections = [
        when(
            matches_filters(selection._asdict(), ledger.columns),
            build_struct(
                class_filter=lit(selection.class_type).cast("string"),
                slot_filter=lit(selection.class_time_bucket).cast("string"),
            ),
        )
        for selection in dict.fromkeys(selections)
    ]
    fact_count = F.sum("facts")
    return (
        ledger.withColumn("selection", explode(array(*matching_selections)))
        .filter(col("selection").isNotNull())
        .groupBy("selection.class_filter", "selection.slot_filter", "member_id")
        .agg(
            fact_count.alias("total_bookings"),
            (F.sum("no_show") / fact_count).alias("no_show_rate"),
            (F.sum("late") / fact_count).alias("late_cancellation_rate"),
        )
    )


def compute_kpis_by_selection(
    enriched_ledger: DataFrame, retention_flags: DataFrame
) -> DataFrame:
    """Compute headline KPIs, both unfiltered and for each selection that matches a booking.

    Retention is a member-level metric, so booking filters do not affect it.
    """
    filter_columns = ["class_filter", "slot_filter"]
    count_aggs = sum_columns("facts", "no_show", "late")
    fact_count = col("facts")

    def explode_value_and_null(column: str) -> Column:
        return explode(array_distinct(array(column, lit(None))))

    member_counts = (
        enriched_ledger.withColumn("class_filter", explode_value_and_null("class_type"))
        .withColumn("slot_filter", explode_value_and_null("class_time_bucket"))
        .groupBy(*filter_columns, "member_id")
        .agg(*count_aggs)
    )
    unfiltered_placeholder = create_report_df(
        enriched_ledger.sparkSession, [(0,)], "facts bigint"
    )
    retention = retention_flags.agg(
        mean_or_zero(retention_flags, "retained_after_30d")
    ).scalar()
    kpis = (
        union_all([member_counts, unfiltered_placeholder])
        .groupBy(*filter_columns)
        .agg(
            F.sum(fact_count).alias("total_bookings"),
            count_if(fact_count > 0).alias("members"),
            avg(try_divide("no_show", fact_count)).alias("avg_no_show"),
            avg(try_divide("late", fact_count)).alias("avg_late_cancel"),
        )
    )
    return kpis.select(
        *kpis.columns[:4],
        retention.alias("retention_rate"),
        (1 - retention).alias("churn_rate"),
        *kpis.columns[4:],
    )
