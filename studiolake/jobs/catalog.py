"""Catalog of named KPI views for dashboards and SQL users."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from studiolake.functions.shapes import union_all
from studiolake.plans import churn, engagement, operations, retention, revenue
from studiolake.plans.star import Star
from studiolake.plans.stored import load_star_from_warehouse
from studiolake.policy import DEFAULT_POLICY, Policy, PolicyMismatch
from studiolake.session import run_concurrently
from studiolake.sources.folders import checkpoint
from studiolake.sources.operational import Source, Sources, open_sources
from studiolake.sources.schemas import SchemaError
from studiolake.sources.warehouse import Holder, Warehouse, follow_loads

log = logging.getLogger(__name__)

VIEWS = {
    view.__name__: view
    for view in (
        engagement.churn_implication,
        retention.retained_after_30d_by_member,
        retention.class_type_retention_association,
        churn.vw_trainer_price_churn_features,
        churn.vw_capacity_churn_rates,
        operations.vw_time_slot_utilization,
        operations.vw_time_attendance_rate,
        operations.vw_average_utilization,
        revenue.vw_membership_per_capita_revenue,
        revenue.vw_tenure_influence,
        revenue.class_type_revenue,
    )
}

# Maps each published name to its view. Dashboards query every view with the "vw_" prefix.
PUBLISHED_NAMES = {
    name: v for v in VIEWS for name in (v, "vw_" + v.removeprefix("vw_"))
}


class KpiCatalog:
    """Session-scoped KPI views, backed by a stored warehouse or directly by the sources.

    Publishing is lazy. A view is materialized on first fetch and checkpointed in the shared folder
    until the views are republished. A warehouse load in this process republishes them immediately;
    a load by another process is detected on the next fetch. Call ``publish`` after the sources
    change. The policy defaults to that of the stored warehouse.
    """

    def __init__(
        self,
        sources: Sources,
        policy: Policy | None = None,
        warehouse: Warehouse | None = None,
    ):
        self._spark = sources.spark
        self._sources = sources
        self._policy = policy
        self._warehouse = warehouse
        self._published_notes: dict[str, dict] | None = None
        self._star: Star | None = None
        self._views: dict[str, DataFrame] = {}
        self._computed: set[str] = set()

    def publish(self) -> None:
        """Create or replace all temp views over the current data, for use in ``spark.sql``."""
        metadata = self._warehouse_notes()
        sources = self._sources.reopened()
        if self._warehouse:
            self._star = lazy_star = load_star_from_warehouse(
                self._warehouse, sources, self._policy
            )
        else:
            self._star, lazy_star = (
                Star(sources, self._policy or DEFAULT_POLICY) for _ in range(2)
            )
        lazy_star.plans_only = True
        self._computed.clear()
        for view_name, build_view in VIEWS.items():
            self._define(view_name, build_view(self._spark, lazy_star))
        self._published_notes = metadata
        follow_loads(
            self._spark, self._warehouse and self._warehouse.holder, self._follow_load
        )

    def fetch(self, name: str) -> DataFrame:
        """Return a materialized view by any of its published names.

        Raises:
            KeyError: If the view name is unknown.
        """
        if name not in PUBLISHED_NAMES:
            raise KeyError(
                f"unknown view {name!r}; choose from {', '.join(PUBLISHED_NAMES)}"
            )
        self._publish_if_stale()
        view_name = PUBLISHED_NAMES[name]
        if view_name not in self._computed:
            self._define(
                view_name, checkpoint(VIEWS[view_name](self._spark, self._star))
            )
            self._computed.add(view_name)
        return self._views[view_name]

    def fetch_all(self) -> dict[str, DataFrame]:
        """Materialize all views concurrently and return them keyed by canonical name."""
        self._publish_if_stale()
        return run_concurrently(self._spark, self.fetch, VIEWS)

    def export(self, target: Holder) -> None:
        """Write every view as a table under each published name, for external consumers."""
        views = self.fetch_all()
        tables = {name: views[view_name] for name, view_name in PUBLISHED_NAMES.items()}
        run_concurrently(
            self._spark, lambda name: target.replace(name, tables[name]), tables
        )

    def _publish_if_stale(self) -> None:
        if self._published_notes != self._warehouse_notes():
            self.publish()

    def _follow_load(self) -> None:
        try:
            self.publish()
        except (PolicyMismatch, SchemaError) as error:
            log.warning("the KPI views are withdrawn: %s", error)
            for name in PUBLISHED_NAMES:
                self._spark.catalog.dropTempView(name)

    def _define(self, view_name: str, df: DataFrame) -> None:
        self._views[view_name] = df
        for name in PUBLISHED_NAMES:
            if PUBLISHED_NAMES[name] == view_name:
                df.createOrReplaceTempView(name)

    def _warehouse_notes(self) -> dict[str, dict]:
        return self._warehouse.notes() if self._warehouse else {}


def kpi_view_catalog(
    spark: SparkSession, source: Source, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Publish and materialize the KPI views; return row and column counts per published name."""
    KpiCatalog(open_sources(spark, source), policy).fetch_all()

    def summarize_view(name: str) -> DataFrame:
        view_df = spark.table(name)
        return view_df.agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            lit(len(view_df.columns)).alias("column_count"),
        )

    return union_all(map(summarize_view, PUBLISHED_NAMES))
