"""Test the pipeline that builds all five models, and the CLI."""

from datetime import date, timedelta

import pytest

from ledgerpulse import Bank, Customers, ReportingDates, SchemaError, cli
from ledgerpulse.definitions import render_sql
from ledgerpulse.jobs import discover_jobs
from ledgerpulse.plans import models
from ledgerpulse.plans.catalog import model_catalog
from ledgerpulse.plans.live import LiveModels
from ledgerpulse.plans.run import (
    MODELS,
    DuplicateUserError,
    build_models,
    get_model_status,
    build_overview,
    run_all_models,
)
from ledgerpulse.sources.schemas import PREPARED_SCHEMAS
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import create_small_dataframe
from ledgerpulse.streaming.runner import TriggerConfig
from tests.banks import generate_dirty_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql_definition,
    at,
    collect_by_key,
    run_sql,
    count_column_scans,
    settings,
    write_bank,
)


def versions(tables: dict) -> list[int]:
    return [table.version for table in tables.values()]


def test_resuming_and_rebuilding(spark, untidy_bank, tmp_path, crash_before_commit):
    bank = Bank.open(spark, untidy_bank)
    output = str(tmp_path)
    crash_before_commit("churners")
    with pytest.raises(SimulatedCrash):
        build_models(bank, output)
    status = get_model_status(spark, output)
    assert status["user_dash"] == {"status": "built", "rows": 60}
    assert status["churners"]["status"] == "failed"
    assert StoredTable(spark, f"{output}/churners").version == 0

    assert versions(build_models(bank, output)) == [1, 1, 1, 1, 1]
    assert versions(build_models(bank, output)) == [1, 1, 1, 1, 1]

    crash_before_commit("engagement_score_kpi")
    with pytest.raises(SimulatedCrash):
        build_models(bank, output, rebuild="churners")
    tables = build_models(bank, output)
    assert versions(tables) == [1, 1, 2, 2, 2]
    for name, table in tables.items():
        assert_matches_sql_definition(table.read(), name, untidy_bank)
        assert get_model_status(spark, output)[name] == {
            "status": "built",
            "rows": table.read().count(),
        }

    later_dates = ReportingDates(as_of=date(2019, 6, 1))
    assert versions(build_models(bank, output, later_dates)) == [2, 2, 3, 3, 3]


def test_invalid_source_schema_fails_before_any_write(spark, untidy_bank, tmp_path):
    bank = Bank.open(spark, untidy_bank)
    invalid_bank = bank.with_tables(notifications=bank.notifications.drop("channel"))
    with pytest.raises(SchemaError, match="channel"):
        run_all_models(spark, invalid_bank, output=str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_model_with_duplicate_users_is_not_committed(spark, untidy_bank, tmp_path):
    bank = Bank.open(spark, untidy_bank)
    bank_with_duplicates = bank.with_tables(devices=bank.devices.union(bank.devices))
    with pytest.raises(DuplicateUserError):
        run_all_models(spark, bank_with_duplicates, output=str(tmp_path))
    assert StoredTable(spark, f"{tmp_path}/user_dash").version == 0


def test_catalog_models_are_queryable_by_name_and_reflect_rebuilds(
    spark, untidy_bank, tmp_path
):
    options = {"output": str(tmp_path), "schema": "marts"}
    data_dictionary = model_catalog(spark, untidy_bank, **options).collect()
    assert len(data_dictionary) == 57
    expected_tables = {name: run_sql(render_sql(name), untidy_bank) for name in MODELS}
    for model, column, position, data_type, *counts in data_dictionary:
        values = expected_tables[model][column].to_pylist()
        distinct_count = None if data_type == "double" else len(set(values) - {None})
        assert counts == [len(values), values.count(None), distinct_count]
        assert expected_tables[model].column_names[position - 1] == column

    events = [(1, at(f"2019-01-0{day}"), "FEE", None) for day in (1, 4)]
    create_small_dataframe(
        spark, events, PREPARED_SCHEMAS["total_timeline"].toDDL()
    ).write.saveAsTable("marts.events")
    run_all_models(spark, untidy_bank, total_timeline="marts.events", **options)
    gaps_df = spark.newSession().sql(
        "SELECT user_id, avg_day_between_transaction FROM marts.churners"
    )
    assert gaps_df.collect() == [(1, 3.0)]


def test_prepared_input_is_validated_before_any_write(spark, untidy_bank, tmp_path):
    raw_users_path = f"{untidy_bank}/bank_users.parquet"
    with pytest.raises(SchemaError, match="devices_type"):
        run_all_models(
            spark, untidy_bank, output=str(tmp_path), users_devices=raw_users_path
        )
    assert not list(tmp_path.iterdir())


def test_live_views_reflect_source_changes_after_refresh(spark, tmp_path):
    views = LiveModels(Bank.open(spark, write_bank(tmp_path)))
    assert views.read("user_dash").isEmpty()
    source = write_bank(tmp_path, **generate_dirty_tables())
    views.refresh()
    scores_df = spark.sql("SELECT * FROM live_engagement_score_by_user")
    assert_matches_sql_definition(scores_df, "engagement_score_by_user", source)


def test_live_view_query_computes_features_once(spark, untidy_bank):
    views = LiveModels(Bank.open(spark, untidy_bank))
    features_df = views.read("engagement_score_kpi")
    assert_matches_sql_definition(features_df, "engagement_score_kpi", untidy_bank)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        overview_df = build_overview(
            views.read, {"engagement_score_kpi": ("type_of_card",)}
        )
        assert count_column_scans(overview_df, "transactions_state") == 1


def test_cli_runs_job(spark, untidy_bank, tmp_path):
    output = str(tmp_path / "result")
    cli.main(
        [
            "age_generation",
            "--source",
            untidy_bank,
            "--age-year",
            "2023",
            "--save",
            output,
        ]
    )
    assert_matches_sql_definition(
        spark.read.parquet(output), "age_generation", untidy_bank
    )


def parse_job_arguments(command: str) -> dict:
    options = cli.build_parser().parse_args([*command.split(), "--source", "raw"])
    return cli.build_job_kwargs(options.job, options)


def test_cli_uses_job_defaults_when_options_are_omitted():
    for name, job in discover_jobs().items():
        assert parse_job_arguments(name) == (job.__kwdefaults__ or {})


def test_cli_parses_options_into_typed_arguments():
    assert parse_job_arguments("churners --cutoff 2019-04-01")["dates"].cutoff == date(
        2019, 4, 1
    )
    assert parse_job_arguments("monthly_churn_snapshots --rerun 2019-02-01")[
        "rerun"
    ] == [date(2019, 2, 1)]
    assert parse_job_arguments("incremental_churners --until 2019-06-01")[
        "until"
    ] == date(2019, 6, 1)
    assert parse_job_arguments("incremental_churners --boundaries 2019-02-01")[
        "boundaries"
    ] == [date(2019, 2, 1)]
    assert parse_job_arguments("notification_conversion --within 6") == {
        "within": timedelta(hours=6)
    }
    assert parse_job_arguments("stream_ratio_amount --files-per-batch 3")[
        "pace"
    ] == TriggerConfig(files_per_batch=3)


def test_time_to_churn_uses_signup_date_from_raw_users_not_profile(spark, tmp_path):
    completed_fee = {"transactions_type": "FEE", "transactions_state": "COMPLETED"}
    payments = [
        completed_fee | {"user_id": user_id, "created_date": f"2019-02-{day}"}
        for user_id in (1, 2)
        for day in (10, 20)
    ]
    raw_users = [{"user_id": 1, "created_date": "2019-01-31"}]
    bank = Bank.open(
        spark, write_bank(tmp_path, bank_users=raw_users, bank_transactions=payments)
    )
    restated_users = [
        {"user_id": user_id, "created_date": "2018-06-01"} for user_id in (1, 2)
    ]
    restated_users_df = Customers(
        spark, write_bank(tmp_path / "other", bank_users=restated_users)
    ).bank.users
    profile_df = Customers(
        spark, bank.replacing(bank_users=restated_users_df)
    ).user_dash
    churn_df = models.churners(Customers(spark, bank).timeline, bank.users, profile_df)
    columns = (
        "churned_date",
        "cohort",
        "month_when_churned",
        "day_when_churned",
        "churned",
    )
    assert collect_by_key(churn_df, "user_id", *columns) == {
        1: (date(2019, 3, 2), date(2018, 6, 1), 2, 30, 1),
        2: (date(2019, 3, 2), date(2018, 6, 1), None, None, 0),
    }
