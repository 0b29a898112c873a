"""Churn prediction from a member's first 30 days of activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, months_between, when

from studiolake.functions.clock import month_start
from studiolake.models.risk import RiskModel
from studiolake.plans.star import ReportInput, Star, open_star
from studiolake.session import create_report_df
from studiolake.sources.folders import checkpoint
from studiolake.sources.store import StoreTarget, TableStore, open_store

MODEL = "early_churn_model"
UNDECIDED_MONTHS = 3
TEST_MONTHS = 3

PREDICTORS = (
    "booking_count_30d",
    "attendance_rate_30d",
    "no_show_rate_30d",
    "late_cancel_rate_30d",
    "avg_booking_lead_time",
)

# Log transforms dampen outliers from shared accounts and anomalous timestamps. Members with no
# early bookings get an indicator feature: they break the trend, as many never book and so never churn.
SCORE_FEATURES = {
    "log_bookings": "log1p(booking_count_30d)",
    "no_bookings": "booking_count_30d = 0",
    "attendance": "attendance_rate_30d",
    "no_shows": "no_show_rate_30d",
    "late_cancels": "late_cancel_rate_30d",
    "log_lead_hours": "sign(avg_booking_lead_time) * log1p(abs(avg_booking_lead_time) / 3600)",
}


def churn_driver_coefficients(
    spark: SparkSession, source: ReportInput, penalty: float = 0.01
) -> DataFrame:
    """Fit a churn model on all members' early behaviour and return its coefficients.

    Features are standardised, so coefficient magnitudes are comparable. The result is empty
    unless the data contains both churned and non-churned members.
    """
    members = _labelled_members(open_star(spark, source))
    feature_exprs = {name: name for name in PREDICTORS}
    model = RiskModel.fit(members, "churned", feature_exprs, penalty, tolerance=1e-10)
    weights = dict.fromkeys(PREDICTORS, 0.0) | {
        term.name: term.weight for term in model.terms
    }
    rows = (
        []
        if model.intercept is None
        else [("intercept", model.intercept), *weights.items()]
    )
    return create_report_df(spark, rows, "term string, coefficient double")


def early_churn_score(
    spark: SparkSession, source: ReportInput, target: StoreTarget = None
) -> DataFrame:
    """Train the early churn model, save it with its test metrics, and score every member.

    Members are split by signup cohort. Cohorts from the last three months have had too little
    time to churn and are only scored. The preceding three months form the test set, and all
    earlier cohorts form the training set.
    """
    star = open_star(spark, source)
    members = _labelled_members(star).withColumn(
        "split", _assign_split(star.policy.as_of)
    )
    model = RiskModel.fit(
        members.filter("split = 'train'"), "churned", SCORE_FEATURES, penalty=0.001
    )
    metrics = model.evaluate(members.filter("split = 'test'"), "churned")
    model.save(open_store(spark, target, "models"), MODEL, metrics)
    probability = model.probability().alias("churn_probability")
    return members.select("member_id", "split", "churned", probability)


def score_members(store: TableStore, member_features_30d: DataFrame) -> DataFrame:
    """Score members with the saved early churn model, without retraining."""
    probability = RiskModel.load(store, MODEL).probability()
    return member_features_30d.select(
        "member_id", probability.alias("churn_probability")
    )


def _labelled_members(star: Star) -> DataFrame:
    features = star.member_features_30d.join(star.dim_members, "member_id")
    return checkpoint(
        features.select("member_id", "cohort_month", "churned", *PREDICTORS)
    )


def _assign_split(as_of: date) -> Column:
    cohort_age_months = months_between(month_start(lit(as_of)), "cohort_month")
    return (
        when(cohort_age_months > UNDECIDED_MONTHS + TEST_MONTHS, "train")
        .when(cohort_age_months > UNDECIDED_MONTHS, "test")
        .otherwise("score")
    )
