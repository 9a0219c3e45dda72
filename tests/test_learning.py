"""Tests for ML models: correct samples and labels, holdout performance and no data leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from ledgerpulse import Bank
from ledgerpulse.definitions import render_sql
from ledgerpulse.learning import odds, outlook, response, structure
from ledgerpulse.learning.features import build_point_in_time_features
from ledgerpulse.learning.training import DEFAULT_HOLDOUT
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.support import (
    assert_tables_equal,
    at,
    collect_by_key,
    run_sql,
    sample_folder,
    write_bank,
)

ACTIVITY_SQL = render_sql("dated_activity")
AXES = list(structure.FEATURE_COLUMNS)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def assert_classifies(predictions_df, output, min_auc: float, tolerance: float) -> None:
    """Check AUC, calibration and saved metrics. The last two columns are label and probability."""
    labels, scores = (
        column for _, column in predictions_df.toPandas().iloc[:, -2:].items()
    )
    assert scores.between(0, 1).all()
    assert area_under_roc(labels, scores) >= min_auc
    assert scores.mean() == approx(labels.mean(), abs=tolerance)
    report = (
        StoredTable(predictions_df.sparkSession, f"{output}/quality").read().first()
    )
    expected = (
        len(labels),
        labels.mean(),
        scores.mean(),
        area_under_roc(labels, scores),
    )
    assert report[:-1] == approx(expected, abs=1e-9)
    assert report.nb_examples > len(labels)


def test_churn_prediction(spark, tmp_path):
    predictions_df = outlook.churn_prediction(
        spark, sample_folder(), output=str(tmp_path)
    )
    labels_sql = f"""
        SELECT user_id, (count(*) FILTER (day BETWEEN '2019-03-17' AND '2019-05-15') = 0)::BIGINT
            AS went_silent
        FROM (SELECT user_id, created_date::DATE AS day FROM ({ACTIVITY_SQL}))
        JOIN bank_users USING (user_id)
        WHERE created_date < '2019-03-17'
        GROUP BY ALL HAVING bool_or(day BETWEEN '2019-01-16' AND '2019-03-16')
    """
    assert_tables_equal(
        predictions_df.drop("churn_probability"), run_sql(labels_sql, sample_folder())
    )
    assert_classifies(predictions_df, tmp_path, 0.78, 0.1)


def test_plan_upgrades(spark, tmp_path):
    folder = sample_folder("sf0.1")
    predictions_df = outlook.plan_upgrade_model(spark, folder, output=str(tmp_path))
    labels_sql = f"""
        SELECT user_id, (count(*) FILTER (
            regexp_full_match(period.plan, 'PREMIUM(_OFFER|_FREE)?|METAL(_FREE)?')
            AND valid_from::DATE BETWEEN '2019-03-17' AND '2019-05-15') > 0)::BIGINT AS upgraded
        FROM ({render_sql("plan_history")}) period JOIN bank_users USING (user_id)
        WHERE created_date < '2019-03-17'
        GROUP BY ALL
        HAVING bool_or(period.plan = 'STANDARD' AND (valid_from < '2019-03-17') IS NOT FALSE
                       AND (valid_to >= '2019-03-17') IS NOT FALSE)
    """
    assert_tables_equal(
        predictions_df.drop("upgrade_probability"), run_sql(labels_sql, folder)
    )
    assert_classifies(predictions_df, tmp_path, 0.72, 0.03)


def test_future_spend(spark):
    predictions_df = outlook.future_spend_model(spark, sample_folder())
    amounts_sql = f"""
        SELECT user_id, coalesce(sum(amount_usd), 0)::DOUBLE AS actual_amount
        FROM (FROM bank_users WHERE created_date < '2019-03-17')
        LEFT JOIN (FROM ({ACTIVITY_SQL}) WHERE created_date::DATE BETWEEN '2019-03-17' AND '2019-05-15')
            USING (user_id)
        GROUP BY ALL
    """
    assert_tables_equal(
        predictions_df.drop("predicted_amount"), run_sql(amounts_sql, sample_folder())
    )
    predictions_pdf = predictions_df.toPandas()
    actual = predictions_pdf.actual_amount
    predicted = predictions_pdf.predicted_amount
    assert (predicted >= 0).all()
    assert actual.rank().corr(predicted.rank()) >= 0.7
    assert (predicted - actual).abs().sum() < actual.abs().sum()


def test_notification_response(spark, tmp_path):
    predictions_df = response.notification_response_model(
        spark, sample_folder(), output=str(tmp_path)
    )
    labels_sql = f"""
        SELECT DISTINCT user_id, created_date AS notified_at, reason, channel, (EXISTS (
            FROM ({ACTIVITY_SQL}) paid
            WHERE paid.user_id = sent.user_id AND paid.created_date > sent.created_date
              AND paid.created_date <= sent.created_date + INTERVAL 24 HOUR))::BIGINT AS responded
        FROM notifications sent
        WHERE user_id NOTNULL AND created_date::DATE BETWEEN '2019-03-17' AND '2019-05-14'
    """
    assert_tables_equal(
        predictions_df.drop("response_probability"),
        run_sql(labels_sql, sample_folder()),
    )
    assert_classifies(predictions_df, tmp_path, 0.75, 0.08)


@pytest.mark.parametrize(
    "job",
    [outlook.churn_prediction, outlook.future_spend_model, outlook.plan_upgrade_model],
)
def test_holdout_data_does_not_leak_into_predictions(spark, untidy_bank, job):
    bank = Bank.open(spark, untidy_bank)
    pre_holdout_bank = bank.before(DEFAULT_HOLDOUT.start).where(
        F.expr("changed_at < '2019-03-17'"), "user_updates"
    )
    full_df, pre_holdout_df = (
        job(spark, source) for source in (bank, pre_holdout_bank)
    )
    prediction_col = full_df.columns[-1]
    assert collect_by_key(full_df, "user_id", prediction_col) == approx(
        collect_by_key(pre_holdout_df, "user_id", prediction_col)
    )


def test_point_in_time_features_use_only_strictly_earlier_events(spark, untidy_bank):
    bank = Bank.open(spark, untidy_bank)
    cutoff = (
        bank.activity.where("user_id = 1").agg(F.mode("created_date", True)).first()[0]
    )
    observation_df = create_small_dataframe(
        spark, [(1, cutoff)], "user_id long, created_date timestamp_ntz"
    )
    pre_cutoff_bank = bank.where(
        F.expr(f"created_date < '{cutoff}'"), "bank_transactions", "notifications"
    )
    full_df, pre_cutoff_df = (
        build_point_in_time_features(b, observation_df, DEFAULT_HOLDOUT.end).rows
        for b in (bank, pre_cutoff_bank)
    )
    assert_tables_equal(full_df, pre_cutoff_df)


def test_payment_decay_is_independent_of_observation_date(spark, tmp_path):
    end = at("2019-05-01")
    observations = [(age, end - timedelta(days=age)) for age in (10, 997, 4000)]
    folder = write_bank(
        tmp_path,
        bank_users=[
            {"user_id": user_id, "created_date": "2000-01-01"}
            for user_id, _ in observations
        ],
        bank_transactions=[
            {
                "transaction_id": user_id + days,
                "user_id": user_id,
                "transactions_state": "COMPLETED",
            }
            | {"created_date": observed_at - timedelta(days=days)}
            for user_id, observed_at in observations
            for days in (2, 4)
        ],
    )
    observations_df = create_small_dataframe(
        spark, observations, "user_id long, created_date timestamp_ntz"
    )
    features_df = build_point_in_time_features(
        Bank.open(spark, folder), observations_df, end.date()
    ).rows
    expected = approx(np.log1p(np.exp(-1) + np.exp(-2)))
    assert collect_by_key(features_df, "user_id", "log_fading_2d") == {
        user_id: expected for user_id, _ in observations
    }


def test_predictions_are_zero_without_training_data(spark, tmp_path):
    folder = write_bank(
        tmp_path, bank_users=[{"user_id": 1, "created_date": "2019-03-01"}]
    )
    assert outlook.future_spend_model(spark, folder).collect() == [(1, 0, 0)]


def test_targeting_active_users_does_not_create_spurious_uplift(spark, tmp_path):
    rng, start = random.Random(3), at("2018-10-01")

    def generate_events(per_idle_user: int, per_active_user: int) -> list[dict]:
        return [
            {"user_id": n, "created_date": start + timedelta(hours=hour)}
            for n in range(300)
            for hour in rng.sample(
                range(225 * 24), per_active_user if n % 2 else per_idle_user
            )
        ]

    notifications = generate_events(2, 25)
    folder = write_bank(
        tmp_path,
        bank_users=[{"user_id": n, "created_date": start} for n in range(300)],
        notifications=notifications,
        bank_transactions=[
            row | {"transactions_state": "COMPLETED"}
            for row in generate_events(10, 200)
        ],
    )
    samples = response.build_treatment_control_samples(
        Bank.open(spark, folder), DEFAULT_HOLDOUT.end
    ).collect()
    for user_id, observed_at, notified, _ in samples[::20]:
        gaps = (
            abs(row["created_date"] - observed_at)
            for row in notifications
            if row["user_id"] == user_id
        )
        assert sum(gap <= timedelta(hours=24) for gap in gaps) == notified
    assert (
        response.notification_uplift(spark, folder).toPandas().uplift.abs().mean()
        < 0.03
    )


def test_uplift_identifies_users_who_respond_to_notifications(spark, tmp_path):
    """All users pay on about 20% of days; only push-enabled users also pay when notified."""
    rng, start = random.Random(2), at("2018-10-01")
    users = [
        {
            "user_id": n,
            "created_date": start,
            "attributes_notifications_marketing_push": n % 2,
        }
        for n in range(200)
    ]

    def generate_events(events_per_user: int) -> list[tuple]:
        hours = range(225 * 24)
        return [
            (n, start + timedelta(hours=h))
            for n in range(200)
            for h in rng.sample(hours, events_per_user)
        ]

    notifications = generate_events(10)
    payments = generate_events(45) + [
        (n, timestamp + timedelta(hours=2)) for n, timestamp in notifications if n % 2
    ]
    folder = write_bank(
        tmp_path / "raw",
        bank_users=users,
        notifications=[
            {"user_id": n, "created_date": timestamp} for n, timestamp in notifications
        ],
        bank_transactions=[
            {"user_id": n, "created_date": timestamp, "transactions_state": "COMPLETED"}
            for n, timestamp in payments
        ],
    )
    uplift_pdf = response.notification_uplift(
        spark, folder, output=str(tmp_path)
    ).toPandas()
    assert sorted(uplift_pdf.user_id) == list(range(200))
    non_responder_uplift, responder_uplift = uplift_pdf.groupby(
        uplift_pdf.user_id % 2
    ).uplift.mean()
    assert (non_responder_uplift, responder_uplift) == approx((0, 0.78), abs=0.1)

    bands_pdf = (
        StoredTable(spark, f"{tmp_path}/quality")
        .read()
        .where("nb_quiet >= 50")
        .toPandas()
    )
    assert len(bands_pdf) >= 2
    assert list(bands_pdf.observed_uplift) == approx(
        list(bands_pdf.predicted_uplift), abs=0.15
    )


def test_churn_odds_maximise_the_penalised_likelihood(spark, untidy_bank):
    features_sql = f"""
        SELECT
            churned, 1 AS intercept, type_of_card = 2 AS premium, type_of_card = 3 AS metal,
            user_settings_crypto_unlocked = 1 AS crypto,
            attributes_notifications_marketing_push = 1 AS push,
            attributes_notifications_marketing_email = 1 AS email,
            ln(1 + greatest(num_contacts, 0)) AS log_contacts,
            least(greatest(ratio_international, 0), 1) AS foreign_share,
            (DATE '2019-05-01' - subscription_date) / 365 AS years_observed
        FROM ({render_sql("user_dash")})
        JOIN ({render_sql("churn_status")}) USING (user_id)
        JOIN ({render_sql("plan_score")}) USING (user_id)
        WHERE subscription_date NOTNULL AND last_action_date NOTNULL
    """
    features_pdf = run_sql(
        f"SELECT coalesce(COLUMNS(*)::DOUBLE, 0) FROM ({features_sql})", untidy_bank
    ).to_pandas()
    churned = features_pdf.pop("churned")
    drivers_pdf = odds.churn_drivers(spark, untidy_bank).toPandas().set_index("term")
    assert (drivers_pdf.nb_users == len(features_pdf)).all()
    weights = np.log(drivers_pdf.odds_ratio)
    gradient = features_pdf.T @ (churned - 1 / (1 + np.exp(-features_pdf @ weights)))
    assert list(gradient) == approx([0, *weights[features_pdf.columns[1:]]], abs=1e-9)


def load_standardized_features(folder: str) -> pd.DataFrame:
    return run_sql(render_sql("standardize_features"), folder).to_pandas().dropna()


def test_clusters_are_compact_converged_and_ordered_by_score(spark, tmp_path):
    assignments_pdf = structure.engagement_clusters(
        spark, sample_folder(), output=str(tmp_path)
    ).toPandas()
    users_pdf = (
        load_standardized_features(sample_folder())
        .drop(columns="raw_score")
        .merge(assignments_pdf, how="outer")
    )
    assert users_pdf.notna().all(axis=None)
    centroids_pdf = users_pdf.groupby("cluster_id")[[*AXES, "raw_score"]].mean()
    assert list(centroids_pdf.index) == [1, 2, 3, 4, 5]
    assert centroids_pdf.raw_score.is_monotonic_increasing

    points = users_pdf[AXES].to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids_pdf[AXES].to_numpy(), axis=2)
    assert list(users_pdf.centre_distance) == approx(
        list(distances[users_pdf.index, users_pdf.cluster_id - 1])
    )
    assert (distances.argmin(axis=1) + 1 == users_pdf.cluster_id).mean() >= 0.98
    assert (users_pdf.centre_distance**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_df = StoredTable(spark, str(tmp_path)).read()
    assert (
        collect_by_key(saved_df, "cluster_id", "nb_users")
        == users_pdf.cluster_id.value_counts().to_dict()
    )


def points_table(spark, values: list[float]):
    schema = "user_id long, raw_score double, " + ", ".join(
        f"{column} double" for column in AXES
    )
    return create_small_dataframe(
        spark, [(n, x, x, 0.0, 0.0, 0.0) for n, x in enumerate(values)], schema
    )


def test_cluster_count_is_capped_by_distinct_points(spark):
    assignments_df, _ = structure.cluster_users(points_table(spark, [3.0, -1.0, 3.0]))
    actual = collect_by_key(assignments_df, "user_id", "cluster_id", "centre_distance")
    assert actual == {0: (2, 0), 1: (1, 0), 2: (2, 0)}


def test_principal_score_matches_svd_projection(spark, untidy_bank, tmp_path):
    users_pdf = load_standardized_features(untidy_bank)
    _, singular_values, components = np.linalg.svd(
        users_pdf[AXES] - users_pdf[AXES].mean()
    )
    weights = components[0] * np.sign(components[0].sum())
    projection = users_pdf[AXES] @ weights
    expected = 100 * (projection - projection.min()) / np.ptp(projection)

    scores_df = structure.principal_engagement_score(
        spark, untidy_bank, output=str(tmp_path)
    )
    scores = collect_by_key(scores_df, "user_id", "principal_score")
    assert scores == approx(dict(zip(users_pdf.user_id, expected)))
    assert (min(scores.values()), max(scores.values())) == (0, 100)
    assert scores_df.first().variance_share == approx(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )
    saved_weights = collect_by_key(
        StoredTable(spark, str(tmp_path)).read(), "feature", "weight"
    )
    assert saved_weights == approx(dict(zip(AXES, weights)))


def test_principal_component_is_none_for_zero_variance(spark):
    assert structure.first_principal_component(points_table(spark, [0.1] * 7)) is None
