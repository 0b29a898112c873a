"""Dashboard pages and filters. Each page is a table with one row per KPI card or chart point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studiolake.functions.rules import UTILIZATION_SLOTS
from studiolake.operators import dashboard, utilization
from studiolake.operators.dashboard import (
    Selection,
    union_panels,
    build_panel,
    unpivot_metrics,
)
from studiolake.operators.engagement import compute_churn_signals
from studiolake.operators.ledger import join_sessions_to_classes
from studiolake.operators.retention import compute_retention_by_first_class
from studiolake.operators.revenue import aggregate_member_prices
from studiolake.plans.retention import (
    class_type_retention_association,
    load_first_week_bookings,
    retained_after_30d_by_member,
)
from studiolake.plans.star import ReportInput, Star, open_star
from studiolake.session import run_concurrently
from studiolake.sources.folders import checkpoint

# The unfiltered baseline, plus the strength and evening filters applied separately and together.
DEFAULT_SELECTIONS = (
    Selection(),
    Selection(class_type="strength"),
    Selection(class_time_bucket="evening"),
    Selection(class_type="strength", class_time_bucket="evening"),
)


def executive_kpis(
    spark: SparkSession, source: ReportInput, selection: Selection = Selection()
) -> DataFrame:
    """Return the retention, churn, no-show and late-cancellation KPIs in a single row.

    ``selection`` filters only the bookings used for the no-show and late-cancellation KPIs.
    """
    star = open_star(spark, source)
    signals = _compute_filtered_signals(star, selection)
    return dashboard.compute_headline_kpis(
        retained_after_30d_by_member(spark, star), signals
    )


def retention_by_class_type(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return chart data for retention by first-week class type, excluding null class types."""
    class_retention = class_type_retention_association(spark, source)
    return dashboard.mean_by(
        class_retention, "class_type", "retention_rate_30d"
    ).orderBy("class_type")


def price_vs_tenure(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return chart data for mean tenure by members' mean personal-training price."""
    star = open_star(spark, source)
    prices = aggregate_member_prices(star.sources["trainer_sessions"], star.policy)
    return dashboard.compute_tenure_by_price(
        star.members, star.booking_spans, prices, star.policy
    )


def executive_page(
    spark: SparkSession, source: ReportInput, selection: Selection = Selection()
) -> DataFrame:
    """Return the headline KPIs, two per-member engagement series and retention by class type.

    ``selection`` filters the bookings used for every metric except retention and churn.
    """
    star = open_star(spark, source)
    reused_dfs = [
        retained_after_30d_by_member(spark, star),
        _compute_filtered_signals(star, selection),
    ]
    retention_flags, signals = run_concurrently(spark, checkpoint, reused_dfs).values()
    kpis = dashboard.compute_headline_kpis(retention_flags, signals)
    class_retention = compute_retention_by_first_class(
        load_first_week_bookings(star), retention_flags
    )
    class_retention = dashboard.mean_by(
        class_retention, "class_type", "retention_rate_30d"
    )
    return union_panels(
        ["class_type", "member_id", "value"],
        unpivot_metrics(kpis, [], kpis.columns),
        unpivot_metrics(
            signals, ["member_id"], ["no_show_rate", "attendance_consistency"]
        ),
        build_panel(
            "retention_by_class_type", class_retention, value="retention_rate_30d"
        ),
    )


def retention_page(
    spark: SparkSession, source: ReportInput, selection: Selection = Selection()
) -> DataFrame:
    """Return per-member no-show and late-cancellation rates, and tenure by personal-training price.

    ``selection`` filters only the bookings used for the rates.
    """
    star = open_star(spark, source)
    signals = _compute_filtered_signals(star, selection)
    return union_panels(
        ["member_id", "avg_session_price", "value"],
        unpivot_metrics(
            signals, ["member_id"], ["no_show_rate", "late_cancellation_rate"]
        ),
        build_panel(
            "price_vs_tenure", price_vs_tenure(spark, star), value="tenure_days"
        ),
    )


def operations_page(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return recent attendance and fill rate by time slot."""
    usage = checkpoint(open_star(spark, source).recent_usage)
    slot_utilization = utilization.compute_regular_slot_utilization(usage)
    return union_panels(
        slot_utilization.columns,
        build_panel("attendance", utilization.compute_slot_attendance(usage)),
        build_panel("utilization", slot_utilization),
    )


def filter_options(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the available values for the class-type and time-slot filters."""
    star = open_star(spark, source)
    slots = star.recent_schedules.select(
        UTILIZATION_SLOTS.of("scheduled_at").alias("class_time_bucket")
    )
    return dashboard.options(load_first_week_bookings(star), "class_type").unionByName(
        dashboard.options(slots, "class_time_bucket")
    )


def filtered_member_signals(
    spark: SparkSession,
    source: ReportInput,
    selections: Sequence[Selection] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Return members' recent no-show and late-cancellation rates for each filter selection."""
    return dashboard.compute_signals_by_selection(
        _get_filterable_bookings(open_star(spark, source)), selections
    )


def dashboard_selections(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the executive KPIs for every selectable class-type and time-slot combination."""
    star = open_star(spark, source)
    retention_flags = retained_after_30d_by_member(spark, star)
    return dashboard.compute_kpis_by_selection(
        _get_filterable_bookings(star), retention_flags
    )


def _get_filterable_bookings(star: Star) -> DataFrame:
    """Return recent booking counts enriched with the dashboard's filter columns."""
    sessions = join_sessions_to_classes(star.schedules, star.classes, "left").select(
        "schedule_id",
        "class_type",
        UTILIZATION_SLOTS.of("scheduled_at").alias("class_time_bucket"),
    )
    return star.recent_notices.join(sessions, "schedule_id", "left")


def _compute_filtered_signals(star: Star, selection: Selection) -> DataFrame:
    recent_bookings = (
        star.recent_notices
        if selection == Selection()
        else _get_filterable_bookings(star)
    )
    return compute_churn_signals(
        dashboard.apply_filters(recent_bookings, selection._asdict()), star.policy
    )
