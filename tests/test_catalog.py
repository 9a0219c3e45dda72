"""Tests for persistent views and tables bucketed by user."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerpulse import Bank, ReportingDates, SchemaError
from ledgerpulse.plans.bucketed import BucketedCustomers, bucketed_models
from ledgerpulse.plans.deploy import ModelViews
from ledgerpulse.plans.run import MODELS, PER_USER_MODELS, RAW_TABLES
from ledgerpulse.sources.layout import BucketedBank, store_table
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql_definition,
    collect_by_key,
    physical_plan,
    count_column_scans,
    settings,
    write_bank,
)


def register_source_tables(spark, schema: str, folder: str) -> None:
    spark.sql(f"CREATE SCHEMA {schema}")
    for name in RAW_TABLES:
        spark.catalog.createTable(f"{schema}.{name}", f"{folder}/{name}.parquet")


def assert_models_match_sql_definitions(spark, schema: str, folder: str) -> None:
    def assert_model_matches(name: str) -> None:
        assert_matches_sql_definition(
            spark.sql(f"SELECT * FROM {schema}.{name}"), name, folder
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_model_matches, MODELS))


@pytest.fixture(scope="module")
def views(spark, untidy_bank) -> ModelViews:
    register_source_tables(spark, "untidy", untidy_bank)
    model_views = ModelViews(spark.newSession(), "untidy", "deployed")
    model_views.deploy()
    return model_views


def test_deployed_models_are_readable_from_another_session(spark, views, untidy_bank):
    session = spark.newSession()
    table_types = {
        table.name: table.tableType for table in session.catalog.listTables("deployed")
    }
    assert table_types == dict.fromkeys(MODELS, "VIEW") | {"saved_churn": "EXTERNAL"}
    with settings(session, LARGE_SCALE_CONF):
        assert_models_match_sql_definitions(session, "deployed", untidy_bank)
    scores_df = session.table("deployed.engagement_score_by_user")
    assert scores_df.selectExpr(
        "min(engagement_score)", "max(engagement_score)"
    ).first() == (0, 100)
    assert "NestedLoop" not in physical_plan(
        scores_df
    ) and "Cartesian" not in physical_plan(scores_df)


def test_only_large_accounts_are_sorted_in_hourly_partitions(spark, views, untidy_bank):
    session = spark.newSession()
    with settings(session, LARGE_SCALE_CONF):
        ModelViews(session, "untidy", "split").deploy()
        plan = physical_plan(session.table("split.churners"))
        assert "Filter isnull(large_rows" in plan and "REPARTITION_BY_COL" in plan
        assert_matches_sql_definition(
            session.table("split.saved_churn"), "churners", untidy_bank
        )
        features_df = session.table("split.engagement_score_kpi")
        assert_matches_sql_definition(features_df, "engagement_score_kpi", untidy_bank)


def test_joined_views_reuse_event_scans(spark, views):
    session = spark.newSession()
    with settings(session, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = session.sql(
            "SELECT engagement_score, churned_date, receptive_notif_in_hours "
            "FROM deployed.engagement_score_by_user "
            "JOIN deployed.churners USING (user_id) "
            "JOIN deployed.engagement_score_kpi USING (user_id)"
        )
        # One scan for regular users and one for large accounts.
        assert count_column_scans(joined_df, "transactions_type") == 2


def test_joined_views_aggregate_completed_transactions_once(spark, views):
    session = spark.newSession()
    with settings(session, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = session.sql(
            "SELECT engagement_score, nb_transactions, churned_date "
            "FROM deployed.engagement_score_by_user "
            "JOIN deployed.user_dash USING (user_id) "
            "JOIN deployed.churners USING (user_id)"
        )
        assert count_column_scans(joined_df, "transactions_state") == 1


def test_user_profile_counts_undated_and_duplicate_transactions(spark, tmp_path):
    # The transactions are synthetic.
    transactions = [
        {"user_id": user_id, "transactions_state": "COMPLETED"}
        for user_id in (1, 1, None)
    ]
    users = [{"user_id": user_id} for user_id in (1, 2, None)]
    folder = write_bank(tmp_path, bank_users=users, bank_transactions=transactions)
    register_source_tables(spark, "undated", folder)
    views = ModelViews(spark, "undated", "undated")
    for name in ("ratio_amount", "user_dash"):
        spark.sql(f"CREATE VIEW undated.{name} AS {views.statements()[name]}")
    result_df = spark.sql(
        "SELECT user_id, nb_transactions, last_action_date FROM undated.user_dash"
    )
    assert set(result_df.collect()) == {
        (1, 2, None),
        (2, None, None),
        (None, None, None),
    }


@pytest.mark.parametrize("reasons", [(), ("WELCOME", "WELCOME"), ("WELCOME", None)])
def test_events_with_null_user_id_produce_at_most_one_row(spark, tmp_path, reasons):
    # The notifications are synthetic. One with a null reason counts as an action.
    notifications = [
        {"reason": reason, "created_date": f"2019-01-0{day}"}
        for day, reason in enumerate(reasons, start=1)
    ]
    folder = write_bank(tmp_path, notifications=notifications)
    schema = f"s{uuid.uuid4().hex}"
    register_source_tables(spark, schema, folder)
    ModelViews(spark, schema, schema).deploy()
    for name, expect_row in {
        "churners": None in reasons,
        "engagement_score_kpi": bool(reasons),
    }.items():
        assert spark.table(f"{schema}.{name}").count() == int(expect_row)
        assert_matches_sql_definition(spark.table(f"{schema}.{name}"), name, folder)


def test_features_use_saved_churn_and_redeploy_replaces_views(spark, views, tmp_path):
    def collect_receptiveness_bands(schema: str) -> dict:
        features_df = spark.newSession().table(f"{schema}.engagement_score_kpi")
        return collect_by_key(features_df, "user_id", "receptive_notif_in_hours")

    store_table(
        spark.table("deployed.saved_churn").limit(0), "staged.churn", str(tmp_path)
    )
    staged_views = ModelViews(spark, "untidy", "staged", saved_churn="staged.churn")
    for year in (2000, 2046):
        staged_views.deploy(ReportingDates(age_year=year))
    assert spark.sql("SELECT max(age) FROM staged.user_dash").first() == (146,)
    assert set(collect_receptiveness_bands("staged").values()) == {None}
    staged_views.save_churn()
    assert collect_receptiveness_bands("staged") == collect_receptiveness_bands(
        "deployed"
    )


def test_schema_mismatch_prevents_deployment(spark, views):
    with pytest.raises(SchemaError, match="avg_day_between_transaction"):
        ModelViews(spark, "untidy", "never", saved_churn="untidy.devices").deploy()
    assert not spark.catalog.databaseExists("never")


def test_bucketed_models_are_built_and_joined_without_a_shuffle(
    spark, untidy_bank, tmp_path, as_if_huge
):
    joined_df = bucketed_models(
        spark, untidy_bank, output=str(tmp_path), schema="laid", buckets=4
    )
    assert "SortMergeJoin" in physical_plan(
        joined_df
    ) and "Exchange" not in physical_plan(joined_df)
    assert_matches_sql_definition(joined_df, "bucketed_models", untidy_bank)
    assert_models_match_sql_definitions(spark.newSession(), "laid", untidy_bank)

    bank = BucketedBank(spark, "laid")
    for model in map(MODELS.get, PER_USER_MODELS):
        upstream_dfs = (spark.table(f"laid.{name}") for name in model.reads)
        model_df = model.build(BucketedCustomers(spark, bank.ordinary), *upstream_dfs)
        assert "Exchange hashpartitioning" not in physical_plan(model_df)

    def count_hot_key_transactions(source: Bank) -> int:
        return source.transactions.where("user_id = 1").count()

    full_bank = Bank.in_catalog(spark, "laid")
    assert (
        count_hot_key_transactions(bank.ordinary)
        == 0
        < count_hot_key_transactions(bank.large)
        == count_hot_key_transactions(full_bank)
    )


def test_store_table_replaces_atomically_and_preserves_other_tables(spark, tmp_path):
    def store_users(num_rows: int, num_buckets: int, name: str = "kept.users"):
        users_df = spark.range(num_rows).toDF("user_id")
        return store_table(users_df, name, f"{tmp_path}/it's here", num_buckets)

    first_df = store_users(50, 2)
    second_df = store_users(60, 2)
    with pytest.raises(Exception, match="made up"):
        failing_df = spark.range(9).selectExpr(
            "bigint(raise_error('made up')) AS user_id"
        )
        store_table(failing_df, "kept.users", str(tmp_path), 2)
    assert [df.count() for df in (first_df, second_df, spark.table("kept.users"))] == [
        50,
        60,
        60,
    ]
    assert len(store_users(70, 3).inputFiles()) == 3
    assert [table.name for table in spark.newSession().catalog.listTables("kept")] == [
        "users"
    ]

    spark.range(1).write.saveAsTable("kept.managed")
    with pytest.raises(ValueError, match="left as it is"):
        store_users(5, 2, "kept.managed")
