"""Tests for batch loads, merges, refreshes and backfills, including replays and crash recovery."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerpulse import Bank
from ledgerpulse.plans.models import USER_DASH_COLUMNS
from ledgerpulse.sources.bank import EVENT_TABLES
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.upkeep import backfill, checks, erasure, export, lines, merges, refresh
from ledgerpulse.upkeep.loads import Loads
from tests.banks import RAW_LINES, generate_dirty_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql_definition,
    collect_by_key,
    physical_plan,
    collect_records,
    settings,
    write_bank,
)


@pytest.fixture
def bank(spark, untidy_bank):
    return Bank.open(spark, untidy_bank)


def make_out_of_order_batches(updates):
    """Split updates into two overlapping batches, with the older changes in the second."""
    return [
        updates.where("changed_at >= '2018-12-01'"),
        updates.where("changed_at < '2019-02-01'"),
    ]


def test_line_status_reports_first_validation_failure(spark, bank):
    statuses = collect_by_key(
        lines.load_transaction_lines(spark, bank), "line_id", "status"
    )
    expected = [
        "loaded",
        "loaded",
        "repeat",
        "loaded",
        "bad_time",
        "loaded",
        *["bad_time"] * 3,
    ]
    expected += (
        ["bad_amount"] * 4
        + ["bad_id"] * 5
        + ["bad_shape", "header", *["bad_shape"] * 3]
    )
    assert statuses == dict(enumerate(expected))


def test_reloading_files_is_idempotent(
    spark, bank, untidy_bank, tmp_path, crash_before_commit
):
    raw_lines = bank.table("transaction_lines")
    lines.LineLoader(spark, str(tmp_path)).load(raw_lines.where("line_id < 2"))
    crash_before_commit("quarantine")
    with pytest.raises(SimulatedCrash):
        lines.LineLoader(spark, str(tmp_path)).load(raw_lines)
    loader = lines.LineLoader(spark, str(tmp_path))
    for _ in range(2):
        loader.load(raw_lines)
    assert_matches_sql_definition(
        loader.outcomes(), "load_transaction_lines", untidy_bank
    )
    quarantined = collect_by_key(
        loader.quarantine.read(), "line_id", "file_name", "raw_line", "status"
    )
    assert quarantined[4] == ("export_0.csv", RAW_LINES[4], "bad_time")


def test_failing_rows_are_stored_with_failed_checks(spark, bank, tmp_path):
    checks.source_checks(spark, bank, output=str(tmp_path))
    failing_rows = StoredTable(spark, f"{tmp_path}/failing_rows").read()
    devices = collect_records(failing_rows.where("table_name = 'devices'"))
    assert sorted(json.loads(row["row"])["user_id"] for row in devices) == [901, 902]
    assert all(row["failed_checks"] == ["unknown_user"] for row in devices)


def test_change_detection_skips_transactions_from_unchanged_files(
    spark, bank, tmp_path
):
    def initialize_and_count(transactions, fingerprint: str | None) -> int:
        target = merges.CorrectedTransactions(spark, str(tmp_path))
        target.start_from(transactions, fingerprint)
        return target.transactions.read().count()

    unreadable = bank.transactions.where("raise_error('made up') IS NULL")
    initial_count = initialize_and_count(bank.transactions, "first")
    assert (
        initialize_and_count(unreadable, "first")
        == initialize_and_count(bank.transactions, "touched")
        == initial_count
        > 0
    )
    assert initialize_and_count(unreadable, "touched") == initial_count
    assert initialize_and_count(bank.transactions.limit(0), None) == 0
    assert initialize_and_count(bank.transactions, "touched") == initial_count


def test_merge_handles_out_of_order_corrections(
    spark, bank, untidy_bank, tmp_path, crash_before_commit
):
    updates = bank.table("transaction_updates")
    target = merges.CorrectedTransactions(spark, str(tmp_path))
    target.start_from(bank.transactions)
    newer_batch, older_batch = make_out_of_order_batches(updates)
    target.merge(newer_batch)
    crash_before_commit("transactions")
    with pytest.raises(SimulatedCrash):
        target.merge(older_batch)

    target = merges.CorrectedTransactions(spark, str(tmp_path))
    target.merge(older_batch)
    unchanged_columns = [
        "transactions_type",
        "ea_merchant_country",
        "description",
        "loaded_at",
    ]
    merged = target.transactions.read().drop("source_digest", "load_period")
    assert set(unchanged_columns) < set(merged.columns)
    assert_matches_sql_definition(
        merged.drop(*unchanged_columns), "merge_transaction_updates", untidy_bank
    )
    unmatched_updates = updates.where("transaction_id < 0").distinct()
    assert sorted(target.unmatched.read().collect()) == sorted(
        unmatched_updates.collect()
    )

    folders_before = set(target.transactions.live_folders())
    extra_update = (
        updates.where("transaction_id = 1")
        .limit(1)
        .withColumn("update_id", F.lit(10**10))
    )
    target.merge(extra_update)
    assert (
        len(set(target.transactions.live_folders()) - folders_before)
        == 1
        < len(folders_before)
    )
    assert "Exchange" not in physical_plan(target.transactions.read())


def test_stale_update_does_not_overwrite_newer_data_or_undo_delete(
    spark, bank, untidy_bank, tmp_path
):
    target = merges.CurrentUsers(spark, str(tmp_path))
    target.start_from(bank.users)
    newer_batch, older_batch = make_out_of_order_batches(bank.table("user_updates"))
    for batch in (newer_batch, older_batch, older_batch):
        target.merge(batch)
    assert_matches_sql_definition(target.read(), "merge_user_updates", untidy_bank)


def test_late_updates_rebuild_plan_periods(
    spark, bank, untidy_bank, tmp_path, crash_before_commit
):
    newer_batch, older_batch = make_out_of_order_batches(bank.table("user_updates"))
    merges.PlanHistory(spark, str(tmp_path), bank.users).merge(newer_batch)
    crash_before_commit("periods")
    with pytest.raises(SimulatedCrash):
        merges.PlanHistory(spark, str(tmp_path), bank.users).merge(older_batch)
    history = merges.PlanHistory(spark, str(tmp_path), bank.users)
    for batch in (older_batch, newer_batch):
        history.merge(batch)
    assert_matches_sql_definition(history.read(), "plan_history", untidy_bank)


def corrupt_files(files) -> None:
    """Overwrite the files with invalid Parquet so that any attempt to read them fails."""
    for file in files:
        file.write_bytes(b"not parquet")


def test_incremental_refresh_skips_raw_events_and_earlier_loads(
    spark, untidy_bank, tmp_path
):
    raw_bank = Bank.open(spark, write_bank(tmp_path / "raw", **generate_dirty_tables()))
    loads = Loads(raw_bank, f"{tmp_path}/loads")
    loads.take_in([date(2018, 12, 1), date(2019, 3, 1)])
    corrupt_files(tmp_path / f"raw/{name}.parquet" for name in EVENT_TABLES)
    profiles, totals = (
        StoredTable(spark, f"{tmp_path}/{name}") for name in ("profiles", "totals")
    )
    with pytest.raises(ValueError, match="left off"):
        refresh.refresh_profiles(loads, profiles, totals, 2)
    for batch_id in loads.numbers:
        for _ in range(2):
            refresh.refresh_profiles(loads, profiles, totals, batch_id)
        corrupt_files(tmp_path.glob(f"loads/*/batch={batch_id}/*.parquet"))
    assert profiles.version == 3
    assert_matches_sql_definition(
        profiles.read().select(*USER_DASH_COLUMNS), "user_dash", untidy_bank
    )


def test_incremental_loads_ingest_each_row_exactly_once(spark, bank, tmp_path):
    loads = Loads(bank, str(tmp_path))
    for cutoff, expected_load_count in ((date(2019, 4, 10), 2), (None, 3), (None, 3)):
        loads.take_in(refresh.LOAD_BOUNDARIES, cutoff)
        assert len(loads.numbers) == expected_load_count
    events = loads.read(F.lit(True)).where("feed != 'bank_users'")
    assert events.count() == sum(table.count() for table in bank.tables(*EVENT_TABLES))
    assert events.where("(batch = 3) != (loaded_on >= '2019-04-10')").isEmpty()


def read_user_ids(files) -> set[int]:
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    return {row.get(column) for row in rows for column in ("user_id", "referred_by")}


def test_closed_accounts_are_never_stored_and_newly_closed_accounts_are_erased(
    spark, bank, untidy_bank, tmp_path, crash_before_commit
):
    output = tmp_path / "copies"

    def erase_with_crash_and_retry(source: Bank, crash_table: str):
        crash_before_commit(crash_table)
        with pytest.raises(SimulatedCrash):
            erasure.erase_closed_accounts(spark, source, output=str(output))
        return erasure.erase_closed_accounts(spark, source, output=str(output))

    assert_matches_sql_definition(
        erase_with_crash_and_retry(bank, "transaction_lines"),
        "erase_closed_accounts",
        untidy_bank,
    )
    closed_ids = {
        row.user_id
        for row in erasure.get_closed_user_ids(bank.table("user_updates")).collect()
    }
    initial_files = set(output.rglob("*.parquet"))
    stored_ids = read_user_ids(initial_files)
    assert closed_ids and stored_ids and closed_ids.isdisjoint(stored_ids)

    # Close another account and erase it using only the stored copies as the source.
    tables = generate_dirty_tables()
    referrer_ids = {user["referred_by"] for user in tables["bank_users"]}
    payer_ids = {row["user_id"] for row in tables["bank_transactions"]}
    newly_closed_id = min(payer_ids & referrer_ids - closed_ids - {None})
    delete_event = {
        "update_id": 999,
        "changed_at": "2020-01-01",
        "change_type": "DELETE",
    }
    tables["user_updates"].append(delete_event | {"user_id": newly_closed_id})
    updated_source = write_bank(tmp_path / "later", **tables)
    copies = erasure.ErasedCopies(spark, str(output)).bank()
    erase_with_crash_and_retry(
        copies.replacing(user_updates=f"{updated_source}/user_updates.parquet"),
        "bank_transactions",
    )

    all_files = set(output.rglob("*.parquet"))
    superseded_folders = set(
        map(Path, erasure.ErasedCopies(spark, str(output)).superseded())
    )
    live_files = {
        file for file in all_files if superseded_folders.isdisjoint(file.parents)
    }
    assert read_user_ids(live_files).isdisjoint({newly_closed_id, *closed_ids})
    assert (
        sum("bank_transactions" in file.parts for file in live_files - initial_files)
        == 1
    )

    corrupt_files(all_files - live_files)
    counts = erasure.erase_closed_accounts(spark, updated_source, output=str(output))
    assert_matches_sql_definition(counts, "erase_closed_accounts", updated_source)
    assert set(output.rglob("*.parquet")) == all_files
    copies = erasure.ErasedCopies(spark, str(output)).bank()
    stored_counts = {
        name: copies.table(name).count() for name in erasure.PERSONAL_TABLES
    }
    assert stored_counts == collect_by_key(counts, "table_name", "rows_after")


def test_change_detection_skips_partitions_with_unchanged_files(spark, bank, tmp_path):
    events = bank.transactions.withColumn(
        "loaded_on", F.trunc(F.to_date("loaded_at"), "year")
    )
    events.write.partitionBy("loaded_on").parquet(f"{tmp_path}/events")
    Loads(
        bank.replacing(bank_transactions=f"{tmp_path}/events"), f"{tmp_path}/loads"
    ).take_in([])
    initial_metadata = StoredTable(spark, f"{tmp_path}/loads").notes

    late_event = events.where("loaded_on = '2018-01-01'").limit(1)
    late_event.write.partitionBy("loaded_on").parquet(f"{tmp_path}/events", "append")
    loads = Loads(
        bank.replacing(bank_transactions=f"{tmp_path}/events"), f"{tmp_path}/loads"
    )
    loads.take_in([])
    fingerprints = StoredTable(spark, f"{tmp_path}/loads").notes["files"]
    assert [
        day
        for day in fingerprints
        if fingerprints[day] != initial_metadata["files"][day]
    ] == ["2018-01-01"]
    assert [row.sign for row in loads.read(F.col("batch") == 2).collect()] == [1]


def test_replayed_load_is_logged_once(
    spark, bank, untidy_bank, tmp_path, crash_before_commit
):
    crash_before_commit("churners", skip=1)
    with pytest.raises(SimulatedCrash):
        refresh.incremental_churners(spark, bank, output=str(tmp_path))
    log = refresh.incremental_churners(spark, bank, output=str(tmp_path))
    assert_matches_sql_definition(log, "incremental_churners", untidy_bank)
    assert_matches_sql_definition(
        StoredTable(spark, f"{tmp_path}/churners").read(), "churners", untidy_bank
    )


def test_backfill_writes_only_missing_and_rerun_months(
    spark, bank, untidy_bank, tmp_path
):
    def get_live_folders() -> set[str]:
        return set(StoredTable(spark, str(tmp_path)).live_folders())

    december = date(2018, 12, 1)
    backfill.monthly_churn_snapshots(
        spark, bank, output=str(tmp_path), last=date(2019, 2, 1)
    )
    folders_before = get_live_folders()
    snapshots = backfill.monthly_churn_snapshots(
        spark, bank, output=str(tmp_path), rerun=[december]
    )
    written_months = {
        folder.rpartition("=")[2] for folder in get_live_folders() - folders_before
    }
    assert written_months == {"2018-12-01", "2019-03-01", "2019-04-01", "2019-05-01"}
    assert_matches_sql_definition(snapshots, "monthly_churn_snapshots", untidy_bank)


def test_export_is_globally_sorted_across_files(spark, bank, tmp_path):
    filtered_bank = bank.where(F.col("user_id") == 2, "bank_transactions")
    export.sorted_timeline_export(spark, filtered_bank, output=str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        events = export.sorted_timeline_export(spark, bank, output=str(tmp_path))
    files = sorted(tmp_path.glob("*.parquet"))
    event_numbers = [
        n for file in files for n in pq.read_table(file)["event_number"].to_pylist()
    ]
    assert len(files) > 1
    assert event_numbers == list(range(1, events.count() + 1))
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == len(
        event_numbers
    )
    assert pq.read_table(tmp_path).num_rows == len(event_numbers)


def test_export_refuses_to_overwrite_unrelated_data(spark, bank, untidy_bank):
    with pytest.raises(ValueError, match="other than an export"):
        export.sorted_timeline_export(spark, bank, output=untidy_bank)
