"""Test the five models against hand-calculated results for five users."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pytest import approx

from ledgerpulse import Bank, ReportingDates
from ledgerpulse.operators.timeline import build_timeline
from ledgerpulse.plans import models, published
from ledgerpulse.sources.workspace import create_small_dataframe
from tests.support import assert_matches_sql_definition, collect_by_key, write_bank

USERS = [
    (1, 1990, "FR", "STANDARD", "2019-01-01 10:00"),
    (2, 1964, "GB", "METAL", "2019-01-31 10:59"),
    (3, 2011, "FR", "PREMIUM_FREE", "2019-03-10 08:00"),
    (4, 1945, "GB", "PREMIUM", "2019-05-10 09:00"),
    (5, 1997, "FR", "LEGACY", "2019-04-01 00:00"),
]
TRANSACTIONS = [
    (1, "2019-01-02 10:00", "COMPLETED", 100, "FRA"),
    (1, "2019-01-04 10:00", "COMPLETED", 50, "USA"),
    (1, "2019-01-14 10:00", "COMPLETED", 50, "GBR"),
    (1, "2019-02-03 10:00", "COMPLETED", 40, None),
    (2, "2019-01-31 11:01", "COMPLETED", 20, "GBR"),
    (2, "2019-02-02 10:00", "DECLINED", 999, "USA"),
    (4, "2019-05-10 11:00", "COMPLETED", 10, "ZZZ"),
    (5, "2019-04-11 00:00", "COMPLETED", 30, "USA"),
    (5, "2019-04-11 00:00", "COMPLETED", 10, "FRA"),
    (5, "2019-04-30 00:00", "COMPLETED", 60, "USA"),
]
NOTIFICATIONS = [
    (1, "2019-01-03 10:00"),
    (1, "2019-01-12 10:00"),
    (1, "2019-01-13 10:00"),
    (2, "2019-02-01 10:00"),
    (3, "2019-03-11 08:00"),
    (3, "2019-03-12 08:00"),
    (3, "2019-03-13 08:00"),
]


@pytest.fixture(scope="module")
def five_users(tmp_path_factory) -> str:
    def to_records(columns: str, rows: list[tuple], **constants) -> list[dict]:
        return [dict(zip(columns.split(), row), **constants) for row in rows]

    return write_bank(
        tmp_path_factory.mktemp("five"),
        bank_users=to_records("user_id birth_year country plan created_date", USERS),
        bank_transactions=to_records(
            "transaction_id user_id created_date transactions_state amount_usd ea_merchant_country",
            [(transaction_id, *row) for transaction_id, row in enumerate(TRANSACTIONS)],
            transactions_type="CARD_PAYMENT",
        ),
        notifications=to_records(
            "user_id created_date", NOTIFICATIONS, reason="WELCOME"
        ),
        country_code=to_records(
            "alpha_2_code alpha_3_code", [("FR", "FRA"), ("GB", "GBR"), ("US", "USA")]
        ),
    )


def test_ratio_amount(spark, five_users):
    df = published.ratio_amount(spark, five_users)
    assert collect_by_key(df, *df.columns) == {
        1: (100, 100, 200, 0.5, 0.5),
        2: (0, 20, 20, 0, 1),
        5: (90, 10, 100, 0.9, 0.1),
    }


def test_user_dash(spark, five_users):
    columns = (
        "age generation cohort days_sub_first days_sub_last nb_transactions notif_count"
    )
    assert collect_by_key(
        published.user_dash(spark, five_users), "user_id", *columns.split()
    ) == {
        1: (33, "Generation Y", date(2019, 1, 1), 1, 33, 4, 3),
        2: (59, "Baby-boomers", date(2019, 1, 1), 0, 0, 1, 1),
        3: (12, "Generation Alpha", date(2019, 3, 1), None, None, None, 3),
        4: (78, "Silent Generation", date(2019, 5, 1), 0, 0, 1, None),
        5: (26, "Generation Z", date(2019, 4, 1), 10, 29, 3, None),
    }


def test_churners(spark, five_users):
    df = published.churners(spark, five_users)
    metrics_df = df.drop("created_date", "last_action_date", "cohort")
    assert collect_by_key(metrics_df, *metrics_df.columns) == {
        1: (10, 8.25, 102, date(2019, 2, 13), 1, 43, 1),
        2: (0, 1, 105, date(2019, 2, 1), 1, 1, 1),
        3: (0, None, None, None, 0, None, 0),
        4: (0, 2 / 24, 6, date(2019, 5, 10), None, 1, 1),
        5: (10, 10, 16, date(2019, 5, 10), None, None, 0),
    }
    assert_matches_sql_definition(df, "churners", five_users)


def test_engagement_score_kpi(spark, five_users):
    df = published.engagement_score_kpi(spark, five_users)
    assert collect_by_key(df, *df.columns) == {
        1: (1, 5, 33, 1, 4, 0.12, 2),
        2: (5, 1, 0, 3, 1, None, 0),
        3: (0, None, None, 2, None, None, None),
        4: (5, None, 0, 2, 1, None, None),
        5: (5, None, 29, None, 3, 0.1, 1),
    }


def test_engagement_score_by_user(spark, five_users):
    df = published.engagement_score_by_user(spark, five_users)
    assert collect_by_key(df, "user_id", "engagement_score") == {
        1: approx(23.4027, abs=1e-4),
        2: 100,
        3: 0,
        4: approx(79.5051, abs=1e-4),
        5: None,
    }
    assert_matches_sql_definition(df, "engagement_score_by_user", five_users)


def test_later_cutoff_includes_more_churned_users(spark, five_users):
    dates = ReportingDates(as_of=date(2019, 6, 1), cutoff=date(2019, 5, 10))
    df = published.churners(spark, five_users, dates=dates)
    assert collect_by_key(
        df, "user_id", "days_since_last_transaction", "day_when_churned"
    )[5] == (32, 39)


def test_mean_gaps_are_read_from_saved_churn_table(spark, five_users, tmp_path):
    churn_path = str(tmp_path / "churn")
    schema = "user_id long, avg_day_between_transaction double"
    create_small_dataframe(spark, [(1, 1.0)], schema).write.parquet(churn_path)
    df = published.engagement_score_kpi(spark, five_users, saved_churn=churn_path)
    bands = collect_by_key(df, "user_id", "receptive_notif_in_hours")
    assert (bands[1], bands[2]) == (1, None)


def test_models_accept_string_ids_and_double_amounts(spark, five_users):
    bank = Bank.open(spark, five_users)
    users, transactions, notifications = (
        df.withColumn("user_id", F.concat(F.lit("u"), "user_id"))
        for df in (bank.users, bank.transactions, bank.notifications)
    )
    transactions = transactions.withColumn(
        "amount_usd", F.col("amount_usd").cast("double")
    )
    ratios_df = models.ratio_amount(transactions, users, bank.country_code)
    users_with_devices = users.withColumn("devices_type", F.lit("Apple"))
    user_dash_df = models.user_dash(
        users_with_devices, transactions, notifications, ratios_df
    )
    churn_df = models.churners(
        build_timeline(users, transactions, notifications), users, user_dash_df
    )
    assert collect_by_key(user_dash_df, "user_id", "ratio_international")["u5"] == 0.9
    assert collect_by_key(churn_df, "user_id", "day_when_churned")["u1"] == 43
