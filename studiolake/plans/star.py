"""Lazy query plans that build the warehouse star schema from the operational tables."""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from studiolake.functions.rules import is_recent
from studiolake.operators import dimensions, facts, features, ledger, utilization
from studiolake.operators.lookups import prune_below_min_booking_id, filter_by_keys
from studiolake.policy import DEFAULT_POLICY, Policy
from studiolake.sources.folders import Folder, checkpoint
from studiolake.sources.operational import Source, Sources, open_sources


class Star:
    """The twelve warehouse tables and the intermediate DataFrames they share with the reports.

    Each attribute's plan is built on first access and reused. Assigning a DataFrame, such as a
    materialized copy, to an attribute makes all plans built afterwards use it. Building a plan may
    trigger small Spark jobs to prune join inputs, unless ``plans_only`` is set.
    """

    def __init__(self, sources: Sources, policy: Policy = DEFAULT_POLICY):
        self.sources = sources
        self.policy = policy
        self.plans_only = False
        self._ledger_is_stored = self._notices_are_stored = False

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested warehouse tables, keyed by name."""
        return {name: getattr(self, name) for name in names}

    def use_ledger(self, ledger_df: DataFrame) -> None:
        """Use a materialized copy for the ledger and the subsets of it that reports need."""
        self.ledger = ledger_df
        self._ledger_is_stored = True

    def use_facts(self, facts_df: DataFrame, unique: bool) -> None:
        """Derive all booking data from a stored fact table, which may have duplicate bookings."""
        self.use_ledger(ledger.build_ledger_from_facts(facts_df, unique))
        self.bookings = self.ledger.select(*ledger.BOOKING_COLUMNS)
        self.notices, self._notices_are_stored = (
            ledger.build_notices_from_facts(facts_df),
            True,
        )

    def keep_repeats(self, scratch_dir: Folder) -> None:
        """Materialize the bookings with multiple records to avoid recomputing them per table."""
        self.repeats = scratch_dir.keep("repeats", self.repeats)
        self.varied_times = times_df = scratch_dir.keep(
            "varied_times", self.varied_times
        )
        cancellations_df = times_df.withColumn(
            "facts_per_cancellation", times_df["at_that_time"]
        )
        combined_df = self.ledger.unionByName(
            cancellations_df, allowMissingColumns=True
        )
        self.notices = self._with_notice(combined_df)
        self.onboarding_notices = self._with_notice(self._onboarding(combined_df))

    def use_member_totals(self, totals_df: DataFrame) -> None:
        """Derive member totals and the booking date range from stored ``member_totals``."""
        self.booking_spans = self.member_totals = totals_df
        self.dim_time = dimensions.calendar(
            ledger.get_span_endpoints(totals_df), self.schedules
        )

    def ledger_of_sessions(self, sessions: DataFrame) -> DataFrame:
        """Return the ledger for the given sessions' bookings. This is cheap for recent sessions."""
        schedule_ids = sessions.select("schedule_id").distinct()
        if self.plans_only:
            return self.ledger.join(
                schedule_ids.hint("rebalance"), "schedule_id", "left_semi"
            )
        schedule_ids = checkpoint(schedule_ids)
        return self._ledger_part(
            lambda bookings: checkpoint(
                filter_by_keys(bookings, schedule_ids, "schedule_id")
            )
        )

    @cached_property
    def members(self) -> DataFrame:
        return self.sources["members"]

    @cached_property
    def classes(self) -> DataFrame:
        return self.sources["classes"]

    @cached_property
    def schedules(self) -> DataFrame:
        return self.sources["schedules"]

    @cached_property
    def bookings(self) -> DataFrame:
        return self.sources["bookings"]

    @cached_property
    def recent_bookings(self) -> DataFrame:
        """Bookings made in the trailing window."""
        return self._recent(self.bookings)

    @cached_property
    def recent_schedules(self) -> DataFrame:
        """Scheduled sessions with at least one booking made in the trailing window."""
        schedule_ids = self.recent_bookings.select("schedule_id").distinct()
        return self.schedules.join(schedule_ids, "schedule_id", "left_semi")

    @cached_property
    def sessions(self) -> DataFrame:
        """Sessions that match a class, enriched with its type, capacity and duration."""
        return ledger.join_sessions_to_classes(self.schedules, self.classes)

    @cached_property
    def ledger(self) -> DataFrame:
        """Every booking with its outcome counts; see ``operators.ledger``."""
        return ledger.build_booking_ledger(self.bookings, *self._outcomes())

    @cached_property
    def repeats(self) -> DataFrame:
        """Ledger rows for bookings that produce multiple fact rows."""
        return self.ledger.filter(ledger.has_multiple_fact_rows())

    @cached_property
    def varied_times(self) -> DataFrame:
        return ledger.varied_times(self.repeats, self.sources["cancellations"])

    @cached_property
    def recent_ledger(self) -> DataFrame:
        """Ledger rows for bookings made in the trailing window."""
        return self._ledger_part(self._recent)

    @cached_property
    def notices(self) -> DataFrame:
        """Ledger counts with class times and lateness; see ``ledger.with_cancellation_notice``."""
        return self._with_notice(self.ledger)

    @cached_property
    def recent_notices(self) -> DataFrame:
        """``notices`` filtered to the trailing window."""
        if self._notices_are_stored:
            return self._recent(self.notices)
        return self._with_notice(self.recent_ledger)

    @cached_property
    def onboarding_notices(self) -> DataFrame:
        """``notices`` filtered to each member's onboarding window."""
        if self._notices_are_stored:
            return self._onboarding(self.notices)
        return self._with_notice(
            self._ledger_part(self._onboarding, skip_older_ids=False)
        )

    @cached_property
    def counted_facts(self) -> DataFrame:
        """Keys and timestamps of ``fact_bookings``, with a count in place of duplicate rows."""
        return facts.build_weighted_booking_facts(self.ledger, self.schedules)

    @cached_property
    def booking_months(self) -> DataFrame:
        return ledger.booking_months(self.bookings)

    @cached_property
    def booking_spans(self) -> DataFrame:
        return ledger.booking_spans(self.bookings)

    @cached_property
    def member_totals(self) -> DataFrame:
        return ledger.member_totals(self.ledger)

    @cached_property
    def member_notice_totals(self) -> DataFrame:
        return ledger.member_totals(self.notices)

    @cached_property
    def session_usage(self) -> DataFrame:
        return utilization.session_usage(self.schedules, self.ledger, self.policy)

    @cached_property
    def recent_usage(self) -> DataFrame:
        """``session_usage`` filtered to sessions booked in the trailing window."""
        ledger_df = self.ledger_of_sessions(self.recent_bookings)
        usage_df = utilization.session_usage(self.schedules, ledger_df, self.policy)
        return utilization.get_recently_booked_sessions(usage_df)

    @cached_property
    def dim_members(self) -> DataFrame:
        return dimensions.build_member_dimension(
            self.members, self.booking_spans, self.policy
        )

    @cached_property
    def dim_classes(self) -> DataFrame:
        return dimensions.build_class_dimension(self.classes)

    @cached_property
    def dim_trainers(self) -> DataFrame:
        return dimensions.build_trainer_dimension(self.sources["trainers"])

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.calendar(self.bookings, self.schedules)

    @cached_property
    def fact_bookings(self) -> DataFrame:
        return facts.build_booking_facts(
            self.ledger, self.repeats, self.varied_times, self.schedules, self.policy
        )

    @cached_property
    def fact_activity_daily(self) -> DataFrame:
        return facts.aggregate_daily_activity(self.ledger)

    @cached_property
    def fact_class_sessions(self) -> DataFrame:
        return facts.build_session_facts(self.session_usage, self.classes, self.policy)

    @cached_property
    def fact_member_activity_windowed(self) -> DataFrame:
        window_sizes = self.policy.activity_windows
        return facts.aggregate_activity_windows(
            self.fact_activity_daily, self.members, window_sizes
        )

    @cached_property
    def member_features_30d(self) -> DataFrame:
        return features.build_onboarding_features(self.members, self.onboarding_notices)

    @cached_property
    def member_lifetime_summary(self) -> DataFrame:
        return features.build_lifetime_summary(
            self.members, self.member_totals, self.policy
        )

    @cached_property
    def member_engagement_features(self) -> DataFrame:
        return features.compute_engagement_scores(
            self.members, self.member_notice_totals, self.policy
        )

    @cached_property
    def member_cohort_assignments(self) -> DataFrame:
        return features.assign_cohorts(self.members)

    def _outcomes(self) -> list[DataFrame]:
        return [self.sources["cancellations"], self.sources["attendance"]]

    def _ledger_part(
        self,
        filter_bookings: Callable[[DataFrame], DataFrame],
        skip_older_ids: bool = True,
    ) -> DataFrame:
        """Return the ledger for a subset of bookings without building the full ledger."""
        if self._ledger_is_stored:
            return filter_bookings(self.ledger)
        bookings, outcomes = filter_bookings(self.bookings), self._outcomes()
        if skip_older_ids:
            outcomes = [prune_below_min_booking_id(df, bookings) for df in outcomes]
        return ledger.build_booking_ledger(bookings, *outcomes)

    def _with_notice(self, df: DataFrame) -> DataFrame:
        return ledger.with_cancellation_notice(
            df, self.schedules, self.sources["cancellations"], self.policy
        )

    def _recent(self, bookings: DataFrame) -> DataFrame:
        return bookings.filter(is_recent("booked_at", self.policy))

    def _onboarding(self, bookings: DataFrame) -> DataFrame:
        signups = self.members.select("member_id", "join_date")
        return ledger.filter_onboarding_bookings(
            bookings, signups, self.policy.onboarding_days
        )


ReportInput = Source | Star


def open_star(spark: SparkSession, source: ReportInput) -> Star:
    """Return ``source`` if it is a ``Star``; otherwise build one from it with the default policy."""
    return source if isinstance(source, Star) else Star(open_sources(spark, source))
