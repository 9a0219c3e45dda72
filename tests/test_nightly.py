"""Test incremental updates of the five models from synthetic batch loads and change feeds."""

from collections import Counter
from datetime import date
from itertools import pairwise

import pytest

from ledgerpulse import Bank, ReportingDates
from ledgerpulse.operators.changes import AffectedUsers
from ledgerpulse.plans.run import MODELS, build_models
from ledgerpulse.settings import TASK_ROWS
from ledgerpulse.sources.tables import StoredTable, TableSet
from ledgerpulse.sources.workspace import create_small_dataframe
from ledgerpulse.upkeep.nightly import (
    BATCH_BOUNDARIES,
    NightlyModels,
    _log_transaction_changes,
    get_batch_between,
)
from tests.support import (
    SimulatedCrash,
    assert_tables_equal,
    collect_by_key,
    physical_plan,
    settings,
    write_bank,
)

# One date within each of the three batches.
FIRST = "2018-12-10"
SECOND = "2019-02-10"
THIRD = "2019-04-10"


def make_user(user_id: int, **overrides) -> dict:
    row = {
        "user_id": user_id,
        "country": "FR",
        "plan": "STANDARD",
        "created_date": "2018-11-01",
    }
    return row | overrides


def make_payment(
    transaction_id: int, user_id: int | None, day: str, amount: float = 10
) -> dict:
    return {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "created_date": day,
        "loaded_at": day,
        "transactions_type": "CARD_PAYMENT",
        "transactions_state": "COMPLETED",
        "amount_usd": amount,
        "ea_merchant_country": "FRA",
    }


def make_export_line(
    line_id: int, day: str, transaction_id: int, user_id: int | str, amount: str
) -> dict:
    raw_line = f"{transaction_id},{user_id},{day} 12:00:00,FEE,COMPLETED,{amount},FRA"
    return {"line_id": line_id, "file_name": f"export_{day}.csv", "raw_line": raw_line}


def update(update_id: int, day: str, **values) -> dict:
    return {"update_id": update_id, "changed_at": day, **values}


SCENARIO_TABLES = {
    "bank_users": [make_user(n) for n in range(1, 7)],
    "country_code": [{"alpha_3_code": "FRA", "alpha_2_code": "FR"}],
    "bank_transactions": [
        *[make_payment(1, 1, FIRST)] * 2,
        make_payment(2, 2, SECOND),
        make_payment(3, 3, FIRST),
        make_payment(4, 4, FIRST),
        make_payment(6, 6, FIRST),
        make_payment(51, 5, THIRD, 100),
    ],
    "notifications": [
        {"user_id": 2, "created_date": FIRST, "reason": "WELCOME", "loaded_at": day}
        for day in (FIRST, SECOND, SECOND)
    ],
    "transaction_updates": [
        update(1, SECOND, transaction_id=1, transactions_state="REVERTED"),
        update(2, FIRST, transaction_id=2, amount_usd=25),
    ],
    "user_updates": [
        update(1, SECOND, change_type="DELETE", user_id=3),
        update(2, THIRD, change_type="UPSERT", **make_user(3, plan="METAL")),
        update(3, SECOND, change_type="UPSERT", **make_user(4, country="GB")),
    ],
    "transaction_lines": [
        make_export_line(9, FIRST, 50, 99, "1"),
        make_export_line(8, SECOND, 50, 5, "2"),
        make_export_line(7, FIRST, 51, "", "4"),
        make_export_line(6, SECOND, 52, 5, "much"),
    ],
    "line_updates": [update(3, THIRD, transaction_id=50, amount_usd=3)],
}


@pytest.fixture(scope="module")
def batches(spark, tmp_path_factory) -> list[Bank]:
    bank = Bank.open(
        spark, write_bank(tmp_path_factory.mktemp("story"), **SCENARIO_TABLES)
    )
    return [
        get_batch_between(bank, *bounds)
        for bounds in pairwise([None, *BATCH_BOUNDARIES, None])
    ]


@pytest.fixture(scope="module")
def folder(spark, batches, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("nightly"))
    for batch_id, batch in enumerate(batches, start=1):
        NightlyModels(spark, path).apply(batch, batch_id)
    return path


def test_each_batch_retracts_rows_superseded_by_change_feeds(spark, folder):
    snapshots = [NightlyModels(spark, folder, batch_id) for batch_id in (1, 2, 3)]
    spend = [
        collect_by_key(snapshot.read("ratio_amount"), "user_id", "global_amount")
        for snapshot in snapshots
    ]
    assert spend == [
        {1: 10, 3: 10, 4: 10, 6: 10, 99: 1, None: 4},
        {2: 25, 3: 10, 4: 10, 5: 2, 6: 10, None: 4},
        {2: 25, 3: 10, 4: 10, 5: 103, 6: 10},
    ]
    columns = ("user_id", "plan", "ratio_international", "notif_count")
    profiles = [
        collect_by_key(snapshot.read("user_dash"), *columns) for snapshot in snapshots
    ]
    assert [by_user.get(3) for by_user in profiles] == [
        ("STANDARD", 0, None),
        None,
        ("METAL", 0, None),
    ]
    assert [(by_user[4][1], by_user[2][2]) for by_user in profiles] == [
        (0, 1),
        (1, 3),
        (1, 3),
    ]
    assert [snapshot.held_corrections().count() for snapshot in snapshots] == [1, 0, 0]
    assert collect_by_key(snapshots[2].quarantine(), "line_id", "status") == {
        9: "repeat",
        6: "bad_amount",
    }


def test_incremental_models_match_full_rebuild_from_restated_tables(
    spark, batches, folder, tmp_path
):
    nightly = NightlyModels(spark, folder)
    notifications_df = spark.read.parquet(f"{folder}/notifications/*")
    restated_bank = batches[0].replacing(
        bank_users=nightly.users(),
        bank_transactions=nightly.transactions(),
        notifications=notifications_df,
    )
    for name, table in build_models(restated_bank, str(tmp_path)).items():
        assert_tables_equal(nightly.read(name), table.read())


def test_unchanged_user_is_written_once_but_rescored_every_batch(spark, folder):
    written_dfs = [
        spark.read.parquet(f"{folder}/{name}/*").where("user_id = 6") for name in MODELS
    ]
    assert [df.count() for df in written_dfs] == [1, 1, 1, 1, 3]


def test_skips_replayed_batch_and_rejects_batch_id_gap(spark, batches, folder):
    nightly = NightlyModels(spark, folder)
    nightly.apply(batches[1], 2)
    assert nightly.batch == 3
    with pytest.raises(ValueError, match="left off"):
        nightly.apply(batches[1], 5)


def test_uncommitted_batch_is_invisible_and_date_change_recomputes_all_users(
    spark, batches, folder, tmp_path, crash_before_commit
):
    path = f"{tmp_path}/models"
    nightly = NightlyModels(spark, path)
    nightly.apply(batches[0], 1, ReportingDates(as_of=date(2020, 1, 1)))
    crash_before_commit("models")
    with pytest.raises(SimulatedCrash):
        nightly.apply(batches[1], 2)
    reader = NightlyModels(spark, path)
    nightly.apply(batches[1], 2)
    assert_tables_equal(reader.headlines(), NightlyModels(spark, folder, 1).headlines())
    for name in MODELS:
        assert_tables_equal(
            nightly.read(name), NightlyModels(spark, folder, 2).read(name)
        )


def test_subsequent_batch_logs_only_changes_in_single_scan(
    spark, tmp_path, monkeypatch
):
    unchanged_row = make_payment(1, 1, FIRST)
    id_only_row = {"transaction_id": 2}
    first_batch_path = write_bank(
        tmp_path / "first",
        bank_transactions=[
            unchanged_row,
            id_only_row,
            make_payment(3, None, FIRST),
            make_payment(None, 4, FIRST),
        ],
    )
    second_batch_path = write_bank(
        tmp_path / "second",
        bank_transactions=[
            unchanged_row,
            id_only_row,
            make_payment(None, 4, FIRST),
            *[make_payment(5, 5, SECOND)] * 2,
        ],
        transaction_updates=[update(1, SECOND, transaction_id=3, amount_usd=25)],
    )
    tables = TableSet(spark, f"{tmp_path}/tables")
    original_append = StoredTable.append
    plans = []

    def capture_plan(table: StoredTable, df):
        plans.append(physical_plan(df))
        return original_append(table, df)

    def log_and_count_changes(batch_path: str) -> Counter:
        changes_df = _log_transaction_changes(tables, Bank.open(spark, batch_path))
        projected_df = changes_df.select(
            "transaction_id", "user_id", "amount_usd", "sign"
        )
        return Counter(map(tuple, projected_df.collect()))

    monkeypatch.setattr(StoredTable, "append", capture_plan)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert log_and_count_changes(first_batch_path).total() == 4
        changes = log_and_count_changes(second_batch_path)
    assert changes == Counter(
        [(3, None, 10, -1), (3, None, 25, 1), (5, 5, 10, 1), (None, 4, 10, 1)]
    )
    assert plans[-1].count("bank_transactions.parquet") == 1
    assert not log_and_count_changes(write_bank(tmp_path / "empty"))


def test_unskewed_histories_are_filtered_and_netted_in_one_shuffle(spark, as_if_huge):
    row_counts = {1: 40, 2: 3, 3: 1, 4: 2, 5: 40, None: 3}
    changes = [
        (user_id, "old", 1)
        for user_id, count in row_counts.items()
        for _ in range(count)
    ]
    changes += [
        change
        for user_id in row_counts
        for change in [(user_id, "old", -1), (user_id, "new", 1)]
    ]
    change_log_df = create_small_dataframe(
        spark, changes, "user_id long, state string, sign int"
    )

    def get_current_rows(*user_ids):
        user_ids_df = create_small_dataframe(
            spark, [(user_id,) for user_id in user_ids], "user_id long"
        )
        return AffectedUsers(user_ids_df).standing_in(change_log_df)

    with settings(spark, {TASK_ROWS: 10, "spark.sql.shuffle.partitions": 200}):
        net_counts = Counter(map(tuple, get_current_rows(1, 2, 3, None).collect()))
        plan = physical_plan(get_current_rows(2, 3))
    expected_old_counts = {(1, "old"): 39, (2, "old"): 2, (None, "old"): 2}
    assert net_counts == expected_old_counts | {
        (user_id, "new"): 1 for user_id in (1, 2, 3, None)
    }
    # Expect one shuffle for the change log and one for the user IDs.
    assert plan.count("Exchange") == 2
