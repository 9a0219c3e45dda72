"""Test the event ordering, churn and scoring operators on minimal inputs."""

from datetime import date

import pytest
from pytest import approx

from ledgerpulse.operators import churn, scoring, timeline
from ledgerpulse.operators.statistics import compute_inlier_range
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.support import at, collect_by_key


def hour(hour_of_day: int | None):
    return None if hour_of_day is None else at(f"2019-01-01 {hour_of_day:02d}:00")


def test_event_after_tied_timestamps_has_no_predecessor(spark):
    events = [
        (1, None, "a"),
        (1, 1, "b"),
        (1, 2, "c"),
        (1, 2, "d"),
        (1, 3, "e"),
        (1, 4, "f"),
    ]
    events += [(None, 1, "x"), (None, 2, "y")]
    df = create_small_dataframe(
        spark,
        [(user_id, hour(hour_of_day), name) for user_id, hour_of_day, name in events],
        "user_id long, created_date timestamp_ntz, name string",
    )
    assert collect_by_key(
        timeline.previous_event(df), "name", "numbered_actions", "name_1"
    ) == {
        "a": (1, None),
        "b": (2, "a"),
        "c": (3, "b"),
        "d": (3, "b"),
        "e": (5, None),
        "f": (6, "e"),
        "x": (None, None),
        "y": (None, None),
    }


def test_all_nine_transitions(spark):
    event_types = {"s": (None, None), "t": ("FEE", None), "n": (None, "")}
    df = create_small_dataframe(
        spark,
        [
            (prev + curr, *event_types[prev], *event_types[curr])
            for prev in event_types
            for curr in event_types
        ],
        "pair string, transactions_type_1 string, reason_1 string, "
        "transactions_type string, reason string",
    )
    labels = collect_by_key(
        timeline.label_transitions(df),
        "pair",
        "description",
        "consecutive_notification",
    )
    assert labels == {
        "ss": ("creation_of_account", 0),
        "ts": ("creation_of_account", 0),
        "ns": ("creation_of_account", 0),
        "st": ("transaction_after_creation", 0),
        "tt": ("transaction_after_transaction", 0),
        "nt": ("1_transaction_after_notif", 0),
        "sn": ("notif_after_creation", 0),
        "tn": (None, 0),
        "nn": ("consecutive_notif", 1),
    }


def test_80th_percentile_gap_is_max_of_fourth_bucket(spark):
    gaps = [
        (size, day * 24 or None, 1)
        for size in (1, 3, 4, 5, 6, 10)
        for day in range(size)
    ]
    cadence_df = churn.compute_activity_cadence(
        create_small_dataframe(spark, gaps, "user_id long, gap_hours long, copies long")
    )
    assert collect_by_key(cadence_df, "user_id", "_80th_percentile") == {
        1: 0,
        3: 0,
        4: 3,
        5: 3,
        6: 4,
        10: 7,
    }


def test_equal_gaps_are_split_across_buckets(spark):
    gaps = [(1, None, 1), (1, 5, 8), (1, 11, 3)]
    buckets_df = churn.summarize_gap_buckets(
        create_small_dataframe(spark, gaps, "user_id long, gap_hours long, copies long")
    )
    assert collect_by_key(buckets_df, "bucket", "nb_events", "avg_gap_hours") == {
        1: (3, 5),
        2: (3, 5),
        3: (2, 5),
        4: (2, 8),
        5: (2, 11),
    }


def test_churn_date_rounds_half_up_and_requires_mean_gap(spark):
    last_action = date(2019, 1, 1)
    df = create_small_dataframe(
        spark,
        [
            ("half", 2.5, 1.0, last_action),
            ("mean", 1.0, 4.4, last_action),
            ("no mean", 0.0, None, last_action),
        ],
        "name string, _80th_percentile double, avg_day_between_transaction double, "
        "last_action_date date",
    )
    assert collect_by_key(churn.add_churn_date(df), "name", "churned_date") == {
        "half": date(2019, 1, 4),
        "mean": date(2019, 1, 5),
        "no mean": None,
    }


def test_churn_status_around_the_cutoff(spark):
    cases = {
        "no date": (date(2019, 4, 30), None, (0, None, 0)),
        "same day": (date(2019, 4, 30), date(2019, 4, 30), (0, 1, 1)),
        "same day, later": (date(2019, 5, 2), date(2019, 5, 2), (None, 1, 1)),
        "on the cutoff": (date(2019, 4, 28), date(2019, 5, 1), (1, 3, 1)),
        "a day later": (date(2019, 4, 28), date(2019, 5, 2), (None, None, 0)),
        "before sign-up": (date(2019, 4, 2), date(2019, 3, 30), (-1, -3, 1)),
        "no sign-up": (None, date(2019, 3, 30), (None, None, 0)),
    }
    df = create_small_dataframe(
        spark,
        [(name, *case[:2]) for name, case in cases.items()],
        "name string, subscription_date date, churned_date date",
    )
    actual = collect_by_key(
        churn.churn_status(df),
        "name",
        "month_when_churned",
        "day_when_churned",
        "churned",
    )
    assert actual == {name: case[2] for name, case in cases.items()}


def test_standardize_handles_degenerate_features(spark):
    values = [(n, 0.1, 5.0 if n == 0 else None, None) for n in range(30)]
    df = create_small_dataframe(
        spark, values, "id long, constant double, lone double, absent double"
    )
    output_columns = {"constant": "a", "lone": "b", "absent": "c"}
    scores = collect_by_key(
        scoring.standardize(df, output_columns, zero_if_null=["lone"]),
        "id",
        "a",
        "b",
        "c",
    )
    assert (scores[0], scores[1]) == ((0, None, None), (0, 0, None))


def test_min_max_scaling_is_applied_per_group(spark):
    values = [
        (1, "a", -0.3),
        (2, "a", 0.1),
        (3, "a", 0.7),
        (4, "b", 2.0),
        (5, "b", 2.0),
    ]
    df = create_small_dataframe(spark, values, "id long, name string, raw double")
    scaled_df = scoring.min_max_scale(df, "raw", "score", by=["name"])
    assert collect_by_key(scaled_df, "id", "score") == {
        1: 0,
        2: approx(40),
        3: 100,
        4: None,
        5: None,
    }


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.1, 0.2] * 10 + [5.0, 900.0, None], (0.1, 0.2, 2)),
        # The last two values are exactly three standard deviations from the mean, so are inliers.
        ([0.0] * 17 + [-0.3, 0.3], (-0.3, 0.3, 0)),
        ([0.07], (0.07, 0.07, 0)),
        ([None], (None, None, 0)),
    ],
)
def test_iterative_outlier_removal(spark, values, expected):
    assert (
        compute_inlier_range(
            create_small_dataframe(spark, [(v,) for v in values], "x double"), "x"
        )
        == expected
    )
