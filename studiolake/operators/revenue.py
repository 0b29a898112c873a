"""Revenue by member, tier, trainer and class type. Money is summed as exact decimals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from studiolake.functions.clock import days_until, month_start, utc_month
from studiolake.functions.rates import WIDE_INTEGER, amount_per_unit, zero_if_null
from studiolake.functions.rules import PRICE_TIERS, price_tier
from studiolake.functions.shapes import union_all
from studiolake.policy import Policy
from studiolake.sources.schemas import MONEY_TOTAL

PERSONAL_TRAINING = "personal_training"
CLASSES = "classes"


def sum_money(amount_col: str) -> Column:
    """Return the exact sum of a monetary column, or null if all amounts are null."""
    return F.sum(col(amount_col).cast(MONEY_TOTAL)).cast(MONEY_TOTAL)


def compute_member_revenue(payments: DataFrame) -> DataFrame:
    """Compute ``total_revenue`` per member ID, including the null ID."""
    return payments.groupBy("member_id").agg(sum_money("amount").alias("total_revenue"))


def compute_tier_revenue(members: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute revenue per membership tier; ``units`` counts paying members."""
    return (
        compute_member_revenue(payments)
        .join(members, "member_id")
        .groupBy("membership_tier")
        .agg(*_revenue_aggs("total_revenue", count("*")))
    )


def compute_trainer_revenue(
    trainers: DataFrame, trainer_sessions: DataFrame, policy: Policy
) -> DataFrame:
    """Compute personal-training revenue and ``tenure_days`` per trainer; ``units`` counts sessions."""
    tenure_days = days_until("hire_date", policy.as_of).alias("tenure_days")
    return (
        trainer_sessions.groupBy("trainer_id")
        .agg(*_revenue_aggs("rate_charged", count("*")))
        .join(trainers.select("trainer_id", tenure_days), "trainer_id")
    )


def compute_session_revenue_by_class_type(
    trainer_sessions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute personal-training add-on revenue by class type; ``units`` counts the add-on sessions."""
    return (
        trainer_sessions.groupBy("schedule_id")
        .agg(*_revenue_aggs("rate_charged", count("*")))
        .join(sessions, "schedule_id")
        .groupBy("class_type")
        .agg(*_revenue_aggs("total_revenue", F.sum("units")))
    )


def aggregate_member_prices(trainer_sessions: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate personal-training session counts (overall and by price tier) and total price per member ID."""
    tier = price_tier(col("rate_charged"), policy)
    return trainer_sessions.groupBy("member_id").agg(
        count("*").alias("total_sessions"),
        count("rate_charged").alias("priced_sessions"),
        sum_money("rate_charged").alias("price_total"),
        *[count_if(tier == name).alias(f"{name}_sessions") for name in PRICE_TIERS],
    )


def attribute_payments(
    payments: DataFrame,
    trainer_sessions: DataFrame,
    bookings: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Attribute payments to class types pro rata by each member's usage in the payment month.

    Dues are not tied to a class, so usage is the proxy for all payments. Personal-training payments
    are allocated by the member's personal sessions, which inherit the type of their linked class,
    if any. All other payments are allocated by the member's bookings, by class month. Unattributed
    revenue is reported with ``attributed`` false, so the result reconciles with payments to the cent.

    In the result, ``seats`` counts the bookings or personal sessions that a class type's revenue
    was allocated to, and ``sessions`` counts the distinct class sessions they belong to.
    """
    allocation_keys = ["member_id", "month", "service"]
    service = when(col("payment_type") == PERSONAL_TRAINING, PERSONAL_TRAINING)
    payment_totals = (
        payments.filter(col("amount").isNotNull())
        .withColumns(
            {"month": utc_month("payment_date"), "service": service.otherwise(CLASSES)}
        )
        .groupBy(*allocation_keys)
        .agg((F.sum("amount") * 100).cast(WIDE_INTEGER).alias("cents"))
    )
    class_usage = bookings.join(sessions, "schedule_id").withColumns(
        {"month": utc_month("scheduled_at"), "service": lit(CLASSES)}
    )
    training_usage = trainer_sessions.join(
        sessions.select("schedule_id", "class_type"), "schedule_id", "left"
    ).withColumns(
        {"month": month_start("session_date"), "service": lit(PERSONAL_TRAINING)}
    )
    usage = union_all(
        df.select(*allocation_keys, "class_type", "schedule_id")
        for df in (class_usage, training_usage)
    )
    seat_counts = usage.groupBy(*allocation_keys, "class_type").agg(
        count("*").alias("seats")
    )
    session_counts = (
        usage.join(
            payment_totals.select(*allocation_keys).hint("rebalance"),
            allocation_keys,
            "left_semi",
        )
        .groupBy("service", "class_type")
        .agg(count_distinct("schedule_id").alias("sessions"))
    )
    is_attributed = col("class_type").isNotNull()
    return (
        payment_totals.join(seat_counts, allocation_keys, "left")
        .withColumn("share", coalesce(_allocate_cents(allocation_keys), "cents") / 100)
        .groupBy("service", "class_type")
        .agg(
            F.sum(when(is_attributed, col("seats")).otherwise(0)).alias("seats"),
            sum_money("share").alias("total_revenue"),
        )
        .join(session_counts, ["service", "class_type"], "left")
        .select(
            "service",
            is_attributed.alias("attributed"),
            "class_type",
            "seats",
            zero_if_null("sessions").alias("sessions"),
            "total_revenue",
            amount_per_unit("total_revenue", "seats").alias("revenue_per_seat"),
            amount_per_unit("total_revenue", "sessions").alias("revenue_per_session"),
        )
    )


def find_unreconciled_sessions(
    trainer_sessions: DataFrame, payment_links: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return personal-training sessions whose linked payments do not sum to their listed price.

    All linked payments count regardless of payer, including refunds and duplicate charges.
    """
    payment_totals = (
        payment_links.join(payments, "payment_id")
        .groupBy("session_id")
        .agg(count("*").alias("payments"), sum_money("amount").alias("paid_amount"))
    )
    paid_amount = coalesce("paid_amount", lit(0)).cast(MONEY_TOTAL)
    balance = (col("rate_charged") - paid_amount).cast(MONEY_TOTAL)
    finding = (
        when(balance.isNull(), "unpriced")
        .when(balance < 0, "overpaid")
        .when(isnull("payments"), "unpaid")
        .otherwise("underpaid")
    )
    return (
        trainer_sessions.join(payment_totals, "session_id", "left")
        .filter(~balance.eqNullSafe(0))
        .select(
            *("session_id", "member_id", "trainer_id", "rate_charged"),
            zero_if_null("payments").alias("payments"),
            paid_amount.alias("paid_amount"),
            balance.alias("balance"),
            finding.alias("finding"),
        )
    )


def _revenue_aggs(amount_col: str, units: Column) -> list[Column]:
    total = sum_money(amount_col)
    return [
        units.alias("units"),
        total.alias("total_revenue"),
        amount_per_unit(total, units).alias("revenue_per_unit"),
    ]


def _allocate_cents(allocation_keys: list[str]) -> Column:
    """Allocate whole cents to class types pro rata. Truncating cumulative amounts preserves the total."""
    window = Window.partitionBy(*allocation_keys)
    total_seats = F.sum("seats").over(window)
    cumulative_seats = F.sum("seats").over(window.orderBy("class_type"))

    def prorate_cents(seats: Column) -> Column:
        # Truncate toward zero so that a refund is split exactly like the charge it reverses.
        numerator = col("cents") * seats
        return (numerator - numerator % total_seats) / total_seats

    return prorate_cents(cumulative_seats) - prorate_cents(
        cumulative_seats - col("seats")
    )
