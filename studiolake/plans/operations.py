"""Reports on sessions, time slots, trainers and unused capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from studiolake.operators import no_shows, reallocation, timetable, utilization
from studiolake.operators.ledger import join_sessions_to_classes
from studiolake.operators.timetable import ReschedulingRules
from studiolake.operators.waitlist import (
    summarize_recorded_outcomes,
    infer_waitlist_outcomes,
)
from studiolake.plans.star import ReportInput, open_star


def vw_time_slot_utilization(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return attendance and fill rate by time slot for recent bookings, including off hours."""
    usage = open_star(spark, source).recent_usage
    return utilization.compute_slot_utilization(usage).orderBy(desc("attendance_rate"))


def vw_average_utilization(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the three regular time slots ranked by recent attendance, with their fill rates."""
    usage = open_star(spark, source).recent_usage
    return utilization.compute_regular_slot_utilization(usage).orderBy(
        desc("attendance_rate")
    )


def vw_time_attendance_rate(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the attendance rate by time slot for recent bookings, with evening ending at 19:00."""
    star = open_star(spark, source)
    # This report has no fill rate, so older bookings for the same sessions are not needed.
    usage = utilization.session_usage(star.schedules, star.recent_ledger, star.policy)
    return utilization.compute_slot_attendance(usage).orderBy(desc("attendance_rate"))


def attended_per_class(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Count all-time attended bookings per class."""
    star = open_star(spark, source)
    return utilization.count_attendance_by_class(star.ledger, star.schedules)


def trainer_workload(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return each trainer's scheduled class hours."""
    star = open_star(spark, source)
    return utilization.compute_trainer_hours(star.schedules, star.classes, star.policy)


def trainer_fill_rate(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Identify trainers whose session fill rates are consistently above average."""
    return utilization.compute_trainer_fill_rate(open_star(spark, source).session_usage)


def peak_hour_demand(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Identify the hours of the day in which many sessions exceed an 85% fill rate."""
    star = open_star(spark, source)
    return utilization.compute_hourly_crowding(star.session_usage, star.policy)


def wasted_seats_by_slot(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Count seats lost to no-shows and late cancellations by class type and time slot."""
    star = open_star(spark, source)
    sessions = join_sessions_to_classes(star.schedules, star.classes, "left")
    return no_shows.count_wasted_seats(star.ledger, sessions, star.policy)


def no_show_penalties(
    spark: SparkSession, source: ReportInput, threshold: int = 3, window_days: int = 30
) -> DataFrame:
    """Return no-shows where the member's rolling count meets or exceeds the penalty threshold."""
    star = open_star(spark, source)
    schedules = star.sources["schedules"]
    return no_shows.find_penalized_no_shows(
        star.ledger, schedules, star.policy, threshold, window_days
    )


def reengagement_after_no_show(
    spark: SparkSession, source: ReportInput, within_days: int = 7
) -> DataFrame:
    """Count members who rebook within ``within_days`` days of a no-show, by month."""
    star = open_star(spark, source)
    return no_shows.compute_reengagement(
        star.ledger, star.bookings, star.schedules, star.policy, within_days
    )


def class_reminders(
    spark: SparkSession, source: ReportInput, hours_before: Sequence[int] = (24, 2)
) -> DataFrame:
    """Return the reminders to send before each booked class."""
    tables = open_star(spark, source).sources
    return no_shows.build_reminders(
        tables["bookings"], tables["schedules"], tables["cancellations"], hours_before
    )


def waitlist_conversion(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the monthly waitlist conversion rate, inferred from bookings for full sessions."""
    star = open_star(spark, source)
    tables = star.sources
    return infer_waitlist_outcomes(
        tables["bookings"], tables["schedules"], tables["cancellations"], star.policy
    )


def waitlist_entry_outcomes(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Return the monthly share of recorded waitlist entries that were confirmed."""
    star = open_star(spark, source)
    return summarize_recorded_outcomes(
        star.sources["waitlist"], star.sources["schedules"], star.policy
    )


def waitlist_seat_reallocation(spark: SparkSession, source: ReportInput) -> DataFrame:
    """Match each seat freed by a cancellation or no-show to a waitlisted member, where possible."""
    star = open_star(spark, source)
    freed_seats = reallocation.find_freed_seats(
        star.ledger, star.sources["schedules"], star.policy
    )
    return reallocation.reallocate_seats(freed_seats, star.sources["waitlist"])


def onboarding_class_gaps(
    spark: SparkSession, source: ReportInput, class_type: str = "flexibility"
) -> DataFrame:
    """Find days and time slots that do not offer the class type recommended to new members."""
    tables = open_star(spark, source).sources
    sessions = join_sessions_to_classes(tables["schedules"], tables["classes"], "left")
    return timetable.find_uncovered_slots(sessions, class_type)


def timetable_rebalancing(
    spark: SparkSession,
    source: ReportInput,
    rules: ReschedulingRules = ReschedulingRules(),
) -> DataFrame:
    """Propose moving upcoming sessions from low- to high-demand slots if trainers are available."""
    star = open_star(spark, source)
    sessions = join_sessions_to_classes(star.sources["schedules"], star.classes, "left")
    sessions_in_window = timetable.filter_sessions_in_planning_window(
        sessions, star.policy, rules
    )
    ledger = star.ledger_of_sessions(sessions_in_window)
    return timetable.propose_moves(
        sessions_in_window, star.sources["trainers"], ledger, star.policy, rules
    )
