"""Tests for the models, covering exact solutions, holdout performance and data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from studiolake.functions.clock import utc_midnight
from studiolake.models import churn, no_shows, segments
from studiolake.operators.ledger import join_sessions_to_classes
from studiolake.plans import Star
from studiolake.session import create_report_df
from studiolake.sources.operational import Sources
from tests import datasets
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import at, day


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_onboarding_features(spark, data_dir) -> pd.DataFrame:
    star = Star(Sources.from_files(spark, data_dir))
    return to_pandas(star.member_features_30d.join(star.dim_members, "member_id"))


@pytest.mark.parametrize("data", ["sample", "awkward", "small_gym"])
def test_churn_coefficients_match_newtons_method(spark, request, data):
    data_dir = request.getfixturevalue(data)
    members = load_onboarding_features(spark, data_dir)
    features = members[list(churn.PREDICTORS)].astype(float)
    features = features.fillna(features.mean())
    design = np.c_[
        np.ones(len(features)),
        ((features - features.mean()) / features.std()).fillna(0),
    ]
    ridge = np.diag([0] + [0.01] * 5)
    weights = np.zeros(6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - members.churned) / len(design) + ridge @ weights
        hessian = (design.T * probs * (1 - probs)) @ design / len(design) + ridge
        weights -= np.linalg.solve(hessian, gradient)

    expected = dict(zip(["intercept", *churn.PREDICTORS], weights, strict=True))
    actual = dict(collect_rows(churn.churn_driver_coefficients(spark, data_dir)))
    assert actual == pytest.approx(expected, rel=1e-3, abs=2e-5)


def test_constant_features_have_zero_coefficients(spark, gym):
    tables = datasets.small_gym()
    for member in tables["members"]:
        member["join_date"] = None
    tables["members"].pop()
    actual = dict(collect_rows(churn.churn_driver_coefficients(spark, gym(**tables))))
    assert actual == pytest.approx(
        {"intercept": np.log(2), **dict.fromkeys(churn.PREDICTORS, 0)}
    )


def test_churn_model_generalizes_to_later_cohorts_and_is_saved(spark, sample, store):
    scored_df = churn.early_churn_score(spark, sample, store)
    members = to_pandas(scored_df.drop("churned")).merge(
        load_onboarding_features(spark, sample)
    )
    train = members[members.split == "train"]
    test = members[members.split == "test"]
    assert train.cohort_month.max() == day("2023-12-01")
    assert set(test.cohort_month) == {
        day("2024-01-01"),
        day("2024-02-01"),
        day("2024-03-01"),
    }
    auc = area_under_roc(test.churn_probability, test.churned)
    assert auc > area_under_roc(-test.booking_count_30d, test.churned) - 0.02
    assert train.churn_probability.mean() == pytest.approx(
        train.churned.mean(), abs=0.01
    )
    assert members.churn_probability.between(0, 1).all()

    assert store.read(churn.MODEL).first().area_under_roc == pytest.approx(
        auc, abs=1e-3
    )
    features_df = Star(Sources.from_files(spark, sample)).member_features_30d
    assert_same_rows(
        churn.score_members(store, features_df),
        scored_df["member_id", "churn_probability"],
    )

    sources = Sources.from_files(spark, sample)
    flipped = expr("if(join_date < '2024-01-01', is_active, NOT is_active)")
    relabelled = sources.replacing(
        members=sources["members"].withColumn("is_active", flipped)
    )
    rescored_df = churn.early_churn_score(spark, relabelled)
    assert_same_rows(rescored_df.drop("churned"), scored_df.drop("churned"))


def test_churn_scores_are_complete_and_calibrated_on_dirty_data(spark, awkward):
    members = to_pandas(churn.early_churn_score(spark, awkward))
    assert len(members) == len(datasets.make_dirty_dataset()["members"])
    assert members.churn_probability.between(0, 1).all()
    train = members[members.split == "train"]
    assert train.churn_probability.mean() == pytest.approx(
        train.churned.mean(), abs=0.01
    )


def test_no_show_model_beats_base_rate_on_holdout_sessions(spark, sample, store):
    predictions = to_pandas(no_shows.no_show_risk(spark, sample, store))
    assert (
        predictions.booking_id.is_unique
        and predictions.no_show_probability.between(0, 1).all()
    )
    labelled = predictions.dropna(subset="is_no_show").astype({"is_no_show": float})
    assert 0 < len(labelled) < len(predictions)
    model_row = store.read(no_shows.MODEL).first()
    brier_score = ((labelled.no_show_probability - labelled.is_no_show) ** 2).mean()
    assert brier_score == pytest.approx(model_row.squared_error)
    assert brier_score < ((model_row.base_rate - labelled.is_no_show) ** 2).mean()


def test_member_history_uses_only_outcomes_known_before_booking_date(spark, awkward):
    star = Star(Sources.from_files(spark, awkward))
    sessions_df = join_sessions_to_classes(star.schedules, star.classes, "left")
    uncancelled_df = no_shows.get_uncancelled_bookings(star.ledger, sessions_df)
    features = no_shows.with_member_history(uncancelled_df, star.members).collect()
    assert len(features) > 400
    for booking in features:
        cutoff = min(booking.booking_date, booking.class_date)
        history = [
            other.is_no_show
            for other in features
            if other.member_id == booking.member_id is not None
            and max(other.booking_date, other.class_date) < cutoff
        ]
        assert (booking.held_before, booking.missed_before) == (
            len(history),
            sum(history),
        )


def test_outcomes_after_cutoff_do_not_leak_into_earlier_predictions(spark, awkward):
    sources = Sources.from_files(spark, awkward)
    cutoff = utc_midnight(day("2024-06-01"))
    joined_df = sources["bookings"].join(sources["schedules"], "schedule_id")
    later_df = joined_df.where(col("scheduled_at") >= cutoff)
    censored = sources.replacing(
        attendance=sources["attendance"].join(later_df, "booking_id", "anti")
    )
    earlier_df = joined_df.where(col("booked_at") < cutoff)
    baseline_df, censored_df = [
        no_shows.no_show_risk(spark, tables)
        .join(earlier_df, "booking_id", "semi")
        .drop("is_no_show")
        for tables in (sources, censored)
    ]
    assert not baseline_df.isEmpty()
    assert_same_rows(censored_df, baseline_df)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_segments_are_compact_ordered_and_independent_of_partitioning(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    scores_df = Star(Sources.from_files(spark, data_dir)).member_engagement_features
    segmented_df = segments.segment_members(scores_df, 4)
    members = to_pandas(segmented_df)
    points = members[list(segments.SCORES)]
    centroids = points.groupby(members.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.attendance_consistency_score.is_monotonic_increasing
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), members.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.7 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert_same_rows(
        segments.segment_members(scores_df.repartition(5), 4), segmented_df
    )


def test_empty_clusters_are_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(
        segments, "_centres", lambda *_: [[0.0] * 4, [500.0] * 4, [600.0] * 4]
    )
    schema = ", ".join(f"{name} double" for name in segments.SCORES)
    scores_df = create_report_df(
        spark, [(0.0, value, 0.0, 0.0) for value in (0.0, 0.1, 0.5, 1.0)], schema
    )
    result_df = segments.segment_members(scores_df, 3)
    assert collect_rows(result_df.select("segment")) == [(1,), (1,), (2,), (3,)]


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct):
    attendance_scores = [0.0] * 500 + [0.01, 0.02, 1.0][: distinct - 1]
    schema = ", ".join(f"{name} double" for name in segments.SCORES)
    scores_df = create_report_df(
        spark, [(None, value, 0.0, 0.0) for value in attendance_scores], schema
    )
    result_df = segments.segment_members(scores_df, 4).select(
        "attendance_consistency_score", "segment"
    )
    expected = [
        (value, rank)
        for rank, value in enumerate(sorted(set(attendance_scores)), start=1)
    ]
    assert_same_rows(result_df.distinct(), expected)


@pytest.mark.parametrize(
    "model",
    [
        churn.churn_driver_coefficients,
        churn.early_churn_score,
        no_shows.no_show_risk,
        segments.engagement_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert collect_rows(model(spark, empty)) == []


def test_no_show_model_handles_extreme_timestamps(spark, gym):
    tables = datasets.small_gym()
    tables["schedules"][0]["scheduled_at"] = at("0001-01-02")
    tables["bookings"][0]["booked_at"] = at("9999-01-01")
    del tables["attendance"][0]
    predictions = to_pandas(no_shows.no_show_risk(spark, gym(**tables)))
    assert len(predictions) == 3 and predictions.no_show_probability.between(0, 1).all()


def test_churn_score_is_constant_without_training_data(spark, small_gym):
    scores_df = churn.early_churn_score(spark, small_gym).select("churn_probability")
    assert collect_rows(scores_df) == [(0.0,)] * 4
