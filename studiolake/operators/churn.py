"""Member churn and inactivity metrics, and the factors correlated with them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from studiolake.functions.clock import days_until
from studiolake.functions.rates import amount_per_unit, divide_half_up
from studiolake.functions.rules import (
    ATTENDED,
    PRICE_TIERS,
    churn_columns,
    is_large_class,
    price_tier,
)
from studiolake.functions.shapes import build_struct
from studiolake.operators.dimensions import add_churn_status
from studiolake.operators.retention import add_member_milestones
from studiolake.policy import Policy

EARLY_BEHAVIOURS = (
    "booking_count_30d",
    "attendance_rate_30d",
    "cancellation_rate_30d",
    "late_cancel_rate_30d",
    "no_show_rate_30d",
    "avg_booking_lead_time",
)


def lapsed_share(
    members: DataFrame, booking_spans: DataFrame, policy: Policy
) -> DataFrame:
    """Return the ratio of member IDs that last booked before the trailing period to total members."""
    is_lapsed = col("member_id").isNotNull() & _is_inactive(policy)
    member_count = members.agg(count("*")).scalar()
    return booking_spans.agg(count_if(is_lapsed).alias("lapsed")).select(
        try_divide("lapsed", member_count).alias("churn_rate_30d")
    )


def members_without_booking(members: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the IDs of members with no rows in ``bookings``."""
    members_with_bookings = bookings.select("member_id").distinct()
    return members.select("member_id").join(
        members_with_bookings, "member_id", "left_anti"
    )


def booking_recency(
    members: DataFrame, booking_spans: DataFrame, policy: Policy
) -> DataFrame:
    """Return each member's last booking date and the number of days since."""
    return members.join(booking_spans, "member_id", "left").select(
        "member_id",
        "last_booking_date",
        days_until("last_booking_date", policy.as_of).alias("days_since_last_booking"),
    )


def definition_overlap(
    members: DataFrame, monthly_activity: DataFrame, policy: Policy
) -> DataFrame:
    """Count members per combination of the four churn definitions used in the reports."""
    accounts = members.select("member_id", "join_date", "is_active")
    member_count = members.agg(count("*")).scalar()
    return (
        add_member_milestones(accounts, monthly_activity, policy)
        .groupBy(
            churn_columns("is_active", "last_booking_date", policy)["churned"].alias(
                "churned"
            ),
            coalesce(_is_inactive(policy), lit(False)).alias("lapsed_30d"),
            coalesce(_is_inactive(policy), lit(True)).alias("inactive_30d"),
            col("retained_in").isNull().alias("not_retained"),
        )
        .agg(count("*").alias("members"))
        .withColumn("member_share", col("members") / member_count)
    )


def price_and_churn(
    members: DataFrame,
    booking_totals: DataFrame,
    member_prices: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return each member's personal-training prices, booking metrics and churn status.

    ``member_prices`` is the output of ``revenue.aggregate_member_prices``. Price or booking
    metrics are null if the member has no rows in the corresponding input.
    """
    return (
        add_churn_status(members, booking_totals, policy)
        .join(member_prices, "member_id", "left")
        .select(
            "member_id",
            "churned",
            amount_per_unit("price_total", "priced_sessions").alias(
                "avg_session_price"
            ),
            *[
                try_divide(f"{tier}_sessions", "total_sessions").alias(
                    f"pct_{tier}_price"
                )
                for tier in PRICE_TIERS
            ],
            "total_sessions",
            col("facts").alias("total_bookings"),
            try_divide("attended", "facts").alias("attendance_rate"),
            days_until("first_booking_date", policy.as_of).alias("tenure_days"),
        )
    )


def churn_by_price_tier(
    members: DataFrame,
    booking_spans: DataFrame,
    member_prices: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Aggregate churn and days since first booking by the tier of each member's mean session price."""
    tier = price_tier(col("price_total"), policy, col("priced_sessions"))
    return (
        add_churn_status(members, booking_spans, policy)
        .join(member_prices.filter(col("priced_sessions") > 0), "member_id")
        .groupBy(tier.alias("price_tier"))
        .agg(
            count("*").alias("members"),
            count_if("churned").alias("churned_members"),
            avg(days_until("first_booking_date", policy.as_of)).alias(
                "avg_tenure_days"
            ),
        )
    )


def churn_by_capacity(
    dim_members: DataFrame, bookings: DataFrame, sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Compute the churn rate per booked class capacity, labelling each row only as low or high."""
    is_large = is_large_class("class_capacity", policy)
    threshold = policy.large_class_capacity
    label = when(is_large, f"High capacity (≥{threshold})").otherwise(
        f"Low capacity (<{threshold})"
    )
    member_capacities = bookings.join(sessions, "schedule_id").select(
        "member_id", "class_capacity"
    )
    return (
        _compute_churn_rates(
            member_capacities.distinct(), dim_members, "class_capacity"
        )
        .orderBy(asc_nulls_first("class_capacity"))
        .withColumn("class_capacity", label)
        .withColumnRenamed("class_capacity", "capacity_bucket")
    )


def churn_by_class_size(
    dim_members: DataFrame, ledger: DataFrame, sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Compute churn per class-size tier, for members who booked it and those who mostly attended it."""
    is_large = is_large_class("class_capacity", policy)
    is_attended = col("status") == ATTENDED
    member_stats = (
        ledger.join(sessions, "schedule_id")
        .groupBy("member_id")
        .agg(
            bool_or(is_large).alias("booked_large"),
            bool_or(~is_large).alias("booked_small"),
            (
                count_if(is_attended & is_large) - count_if(is_attended & ~is_large)
            ).alias("large_lead"),
        )
    )
    group_conditions = {
        ("booked", "high"): col("booked_large"),
        ("booked", "low"): col("booked_small"),
        ("mostly_attended", "high"): col("large_lead") > 0,
        ("mostly_attended", "low"): col("large_lead") < 0,
    }
    groups = [
        when(condition, build_struct(basis=basis, capacity_tier=tier))
        for (basis, tier), condition in group_conditions.items()
    ]
    member_groups = member_stats.select(
        "member_id", inline(array_compact(array(*groups)))
    )
    return _compute_churn_rates(member_groups, dim_members, "basis", "capacity_tier")


def early_behaviour_correlations(
    onboarding_features: DataFrame, dim_members: DataFrame
) -> DataFrame:
    """Compute each early-behaviour feature's mean by churn status and Pearson correlation with churn."""
    churned = col("churned")

    def summarise_feature(feature: str) -> Column:
        value = col(feature).cast("double")
        label = when(value.isNotNull(), churned.cast("double"))
        has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
        stddev_product = stddev_pop(value) * stddev_pop(label)
        return build_struct(
            feature=feature,
            members=count(value),
            mean_churned=avg(when(churned, value)),
            mean_not_churned=avg(when(~churned, value)),
            correlation=when(
                has_variance, try_divide(covar_pop(value, label), stddev_product)
            ),
        )

    return (
        onboarding_features.join(dim_members, "member_id")
        .agg(array(*map(summarise_feature, EARLY_BEHAVIOURS)).alias("summaries"))
        .select(inline("summaries"))
    )


def _is_inactive(policy: Policy) -> Column:
    return col("last_booking_date") < lit(policy.recent_from)


def _compute_churn_rates(
    member_groups: DataFrame, dim_members: DataFrame, *group_columns: str
) -> DataFrame:
    """Compute the churn rate per group. Expects at most one row per member and group."""
    member_count = count("*")
    churned_count = count_if("churned")
    return (
        member_groups.join(dim_members, "member_id")
        .groupBy(*group_columns)
        .agg(
            member_count.alias("total_members"),
            churned_count.alias("churned_members"),
            divide_half_up(churned_count * 100, member_count, 1).alias(
                "churn_rate_pct"
            ),
        )
    )
