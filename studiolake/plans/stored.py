"""Run reports from stored warehouse tables instead of rejoining the sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rint

from studiolake.functions.clock import utc_date
from studiolake.operators.utilization import (
    recent_count_aggs,
    get_recently_booked_sessions,
)
from studiolake.plans.star import Star
from studiolake.policy import DEFAULT_POLICY, Policy, PolicyMismatch
from studiolake.sources.operational import Sources
from studiolake.sources.warehouse import Warehouse


def load_star_from_warehouse(
    warehouse: Warehouse, sources: Sources, policy: Policy | None = None
) -> Star:
    """Build a ``Star`` backed by the tables available in the warehouse.

    Other tables, such as payments, come from ``sources``. ``policy`` defaults to the stored policy.

    Raises:
        PolicyMismatch: The tables were built with a different policy. Churn flags, tenures and
            lateness are computed at build time, so reports under the requested one would be wrong.
    """
    stored_policy = warehouse.policy(fallback=policy or DEFAULT_POLICY)
    if policy and policy != stored_policy:
        requested = policy.encoded()
        diff = ", ".join(
            f"{k} {v}" for k, v in stored_policy.encoded().items() if v != requested[k]
        )
        raise PolicyMismatch(
            f"the warehouse was built with {diff}; use that, or refresh it"
        )
    star = Star(sources, stored_policy)
    tables = warehouse.read_all()
    for table, df in tables.items():
        setattr(star, table, df)
    if "dim_classes" in tables:
        star.classes = star.dim_classes
    if "dim_members" in tables:
        star.members = _reconstruct_members(star.dim_members)
    if "fact_bookings" in tables:
        is_validated = warehouse.notes().get("fact_bookings", {}).get("checked", False)
        star.use_facts(star.fact_bookings, unique=is_validated)
        star.counted_facts = star.fact_bookings.withColumn("copies", lit(1))
    if "fact_class_sessions" in tables:
        sessions = _reconstruct_sessions(star.fact_class_sessions)
        star.schedules = sessions.drop("attended_count", "fill_percent")
        recent_counts = star.recent_ledger.groupBy("schedule_id").agg(
            *recent_count_aggs(stored_policy)
        )
        star.session_usage = sessions.join(recent_counts, "schedule_id", "left")
        star.recent_usage = get_recently_booked_sessions(star.session_usage)
    return star


def _reconstruct_members(dim_members: DataFrame) -> DataFrame:
    """Reconstruct the members table from ``dim_members``.

    Account status is not stored, so ``is_active`` is derived as "not churned". This yields the
    same churn results for the stored reporting date.
    """
    return dim_members.select(
        "member_id",
        utc_date("signup").alias("join_date"),
        col("membership_type").alias("membership_tier"),
        (~col("churned")).alias("is_active"),
    )


def _reconstruct_sessions(fact_class_sessions: DataFrame) -> DataFrame:
    return fact_class_sessions.select(
        col("class_session_id").alias("schedule_id"),
        "class_id",
        "trainer_id",
        col("start_time").alias("scheduled_at"),
        "capacity",
        "attended_count",
        rint(col("fill_rate") * 100).cast("int").alias("fill_percent"),
    )
