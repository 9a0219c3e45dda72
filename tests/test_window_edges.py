"""Tests for reports at time window boundaries, using small inputs and hand-calculated results."""

import math
from datetime import date

from pytest import approx

from ledgerpulse import Bank
from ledgerpulse.reports.activity import trailing_activity
from ledgerpulse.reports.churn import churn_survival
from ledgerpulse.reports.cohorts import activation_funnel
from ledgerpulse.reports.engagement import kpi_correlations
from ledgerpulse.reports.experiments import campaign_readout
from ledgerpulse.reports.forecast import activity_forecast
from ledgerpulse.reports.notifications import response_by_streak
from ledgerpulse.reports.spend import foreign_trips
from ledgerpulse.upkeep.restatement import apply_feeds
from tests.support import collect_by_key, write_bank

COUNTRIES = [
    {"alpha_3_code": code, "alpha_2_code": code[:2]} for code in ("FRA", "GBR", "USA")
]


def make_completed_payment(
    transaction_id: int,
    user_id: int,
    event_time: str,
    amount: float | None,
    **overrides,
) -> dict:
    row = {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "created_date": event_time,
        "amount_usd": amount,
    }
    return row | {"transactions_state": "COMPLETED"} | overrides


def collect_by_leading_columns(df, num_key_columns: int) -> dict:
    return {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:])
        for row in df.collect()
    }


def test_payment_leaves_trailing_window_after_exactly_720_hours(spark, tmp_path):
    foreign_payment = make_completed_payment(
        1, 1, "2019-01-01", 10, ea_merchant_country="GBR"
    )
    folder = write_bank(
        tmp_path,
        bank_users=[{"user_id": 1, "country": "FR"}],
        country_code=[{"alpha_3_code": "GBR", "alpha_2_code": "GB"}],
        bank_transactions=[
            foreign_payment,
            foreign_payment,
            make_completed_payment(2, 1, "2019-01-30 23:59:59.999999", None),
            make_completed_payment(3, 1, "2019-01-31", 1),
            make_completed_payment(4, 1, "2019-01-31", 2),
            make_completed_payment(
                5, 1, "2019-01-31", 4, transactions_state="DECLINED"
            ),
        ],
    )
    result = trailing_activity(spark, folder)
    assert collect_by_key(result, "transaction_id", *result.columns[3:]) == {
        1: (1, 10, 1),
        2: (2, 10, 1),
        3: (3, 3, 0),
        4: (3, 3, 0),
    }


def test_churn_is_observed_at_cutoff_and_censored_after_cutoff(spark, tmp_path):
    # For a user with one payment, churn time = payment time + (payment time - signup time).
    user_histories = [
        ("STANDARD", "2019-04-21", "2019-04-26"),
        ("STANDARD", "2019-04-21", "2019-04-27"),
        ("STANDARD", "2019-04-01", "2019-04-03"),
        ("STANDARD", "2019-04-01", None),
        ("STANDARD", "2019-05-02", "2019-05-03"),
        (None, "2019-05-01 08:00", "2019-05-01 09:00"),
    ]
    folder = write_bank(
        tmp_path,
        bank_users=[
            {"user_id": i, "plan": plan, "created_date": signup_time}
            for i, (plan, signup_time, _) in enumerate(user_histories)
        ],
        bank_transactions=[
            make_completed_payment(i, i, event_time, 1)
            for i, (*_, event_time) in enumerate(user_histories)
            if event_time
        ],
    )
    assert collect_by_leading_columns(churn_survival(spark, folder), 2) == {
        ("STANDARD", 4): (3, 1, 0, approx(2 / 3)),
        ("STANDARD", 10): (2, 1, 1, approx(1 / 3)),
        (None, 1): (1, 1, 0, 0),
    }


def test_funnel_requires_strictly_later_timestamp_only_for_card_payment(
    spark, tmp_path
):
    signup_time = "2019-01-31 10:59"
    funnel_events = [
        (1, signup_time, "TOPUP", None),
        (1, signup_time, "CARD_PAYMENT", "GBR"),
        (2, "2019-01-31 10:58", "TOPUP", None),
        (2, "2019-01-31 11:01", "TOPUP", None),
        (2, "2019-01-31 11:01:00.000001", "CARD_PAYMENT", "GBR"),
        (3, "2019-01-31 14:00", "TOPUP", None),
        (3, "2019-01-31 14:30", "ATM", "GBR"),
        (3, "2019-01-31 15:00", "CARD_PAYMENT", "FRA"),
        (4, "2019-01-31 20:00", "TOPUP", None),
        (5, "2019-02-02", "CARD_PAYMENT", "GBR"),
    ]
    folder = write_bank(
        tmp_path,
        bank_users=[
            {"user_id": user_id, "country": "FR", "created_date": created_date}
            for user_id, created_date in enumerate(
                [*[signup_time] * 4, "2019-02-01", None], 1
            )
        ],
        country_code=COUNTRIES,
        bank_transactions=[
            make_completed_payment(
                i,
                user_id,
                event_time,
                1,
                transactions_type=transaction_type,
                ea_merchant_country=country,
            )
            for i, (user_id, event_time, transaction_type, country) in enumerate(
                funnel_events
            )
        ],
    )
    result = activation_funnel(spark, folder)
    assert collect_by_key(result, *result.columns) == {
        date(2019, 1, 1): (4, 4, 2, 1, 2.5),
        date(2019, 2, 1): (1, 0, 0, 0, None),
    }


def test_trip_continues_after_three_day_gap_and_splits_after_four(spark, tmp_path):
    payments = [
        ("2019-01-01", "GBR", 10),
        ("2019-01-04 23:59", "GBR", None),
        ("2019-01-08", "GBR", None),
        ("2019-01-04", "USA", 7),
        ("2019-01-01", "FRA", 1),
        ("2019-01-04 23:59:59", "FRA", 1),
        ("2019-01-05", "FRA", 1),
    ]
    rows = [
        make_completed_payment(i, 1, event_time, amount, ea_merchant_country=country)
        for i, (event_time, country, amount) in enumerate(payments)
    ]
    folder = write_bank(
        tmp_path,
        bank_users=[{"user_id": 1, "country": "FR"}],
        country_code=COUNTRIES,
        bank_transactions=[*rows, rows[0]],
    )
    assert collect_by_leading_columns(foreign_trips(spark, folder), 3) == {
        (1, "GBR", date(2019, 1, 1)): (date(2019, 1, 4), 3, 20, 2),
        (1, "GBR", date(2019, 1, 8)): (date(2019, 1, 8), 1, 0, 0),
        (1, "USA", date(2019, 1, 4)): (date(2019, 1, 4), 1, 7, 1),
    }


def test_response_window_includes_72_hours_and_transaction_sorts_first_on_tie(
    spark, tmp_path
):
    notifications = [
        (1, 1, "A"),
        (1, 1, "B"),
        (1, 2, "A"),
        (1, 5, "A"),
        (2, 1, "A"),
        (2, 2, None),
    ]
    folder = write_bank(
        tmp_path,
        notifications=[
            {"user_id": user_id, "created_date": f"2019-01-0{day}", "reason": reason}
            for user_id, day, reason in notifications
        ],
        bank_transactions=[
            make_completed_payment(
                1, 1, "2019-01-05", 1, transactions_state="DECLINED"
            ),
            make_completed_payment(2, 1, "2019-01-08 00:00:00.000001", 1),
            make_completed_payment(3, 2, "2019-01-03", 1),
        ],
    )
    result = response_by_streak(spark, folder)
    assert collect_by_key(result, *result.columns) == {
        1: (3, 2, 1, approx(1 / 3)),
        2: (1, 1, 1, 1),
    }


def test_forecast_estimates_transitions_from_weeks_ending_sunday(spark, tmp_path):
    folder = write_bank(
        tmp_path,
        bank_users=[
            {"user_id": user_id, "plan": "METAL", "created_date": signup_time}
            for user_id, signup_time in enumerate(
                ["2019-04-29", "2019-05-05 23:59", "2019-05-13"], 1
            )
        ],
        bank_transactions=[
            make_completed_payment(1, 1, "2019-05-12 23:59:59.999999", 1),
            make_completed_payment(
                2, 2, "2019-05-07", 1, transactions_state="DECLINED"
            ),
            make_completed_payment(3, 2, "2019-05-13", 1),
        ],
    )
    # Half of the active users become idle each week; that state has no observed outgoing transitions.
    assert collect_by_leading_columns(activity_forecast(spark, folder), 3) == {
        ("METAL", week, idle_weeks): (approx(expected_users),)
        for week in range(1, 53)
        for idle_weeks, expected_users in enumerate(
            [0.5**week, 2 - 0.5**week, *[0] * 7]
        )
    }


def test_correlations_drop_nulls_pairwise_and_use_average_rank_for_ties(
    spark, tmp_path
):
    users = list(
        enumerate([("STANDARD", 1), ("STANDARD", 2), ("METAL", 6), ("LEGACY", 4)])
    )
    folder = write_bank(
        tmp_path,
        bank_users=[
            {"user_id": user_id, "plan": plan, "created_date": "2019-01-01"}
            for user_id, (plan, _) in users
        ],
        bank_transactions=[
            make_completed_payment(
                10 * user_id + hour, user_id, f"2019-01-05 0{hour}:00", 1
            )
            for user_id, (_, payment_count) in users
            for hour in range(payment_count)
        ],
    )
    correlations = collect_by_leading_columns(kpi_correlations(spark, folder), 2)
    assert len(correlations) == 28
    assert correlations["life_time_in_days", "nb_transactions"] == (4, None, None)
    assert correlations["nb_transactions", "type_of_card"] == approx(
        (3, 6 / math.sqrt(14 * 8 / 3), 1.5 / math.sqrt(2 * 1.5))
    )


def test_campaign_response_window_excludes_assignment_time_and_includes_24_hours(
    spark, tmp_path
):
    def make_assignment(
        assignment_id: int, user_id: int, arm: str, campaign: str | None = "A"
    ) -> dict:
        row = {
            "assignment_id": assignment_id,
            "user_id": user_id,
            "arm": arm,
            "campaign": campaign,
        }
        return row | {"assigned_at": "2019-06-01"}

    folder = write_bank(
        tmp_path,
        bank_users=[{"user_id": user_id} for user_id in (1, 2, 3)],
        campaign_assignments=[
            *[make_assignment(1, 1, "SENT")] * 2,
            make_assignment(2, 2, "SENT"),
            make_assignment(3, 3, "HELD_OUT"),
            make_assignment(4, 3, "sent"),
            make_assignment(5, 9, "SENT"),
            *(
                make_assignment(assignment_id, 1, "SENT", None)
                for assignment_id in range(10, 20)
            ),
        ],
        campaign_transactions=[
            *[make_completed_payment(1, 1, "2019-06-02", 8)] * 2,
            make_completed_payment(2, 2, "2019-06-01", 100),
            make_completed_payment(3, 3, "2019-06-02 00:00:00.000001", 100),
        ],
    )
    result = campaign_readout(spark, folder)
    assert collect_by_key(result, *result.columns) == {
        "A": (2, 1, 0.5, 0, 0.5, approx(1.96 * math.sqrt(0.125)), 8, True),
        None: (10, 0, 1, None, None, None, None, False),
    }


def test_correction_applies_to_transaction_loaded_from_export_line(spark, tmp_path):
    line = "7,1,2019-01-01 00:00:00,FEE,PENDING,5,FRA"
    update = {
        "update_id": 1,
        "transaction_id": 7,
        "changed_at": "2019-01-02",
        "amount_usd": 6,
    }
    folder = write_bank(
        tmp_path / "raw",
        transaction_lines=[{"line_id": 1, "raw_line": line}],
        transaction_updates=[update],
    )
    restated = apply_feeds(Bank.open(spark, folder), f"{tmp_path}/out").transactions
    assert collect_by_key(
        restated, "transaction_id", "transactions_state", "amount_usd"
    ) == {7: ("PENDING", 6)}
