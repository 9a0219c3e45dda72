"""Tests for raw table reads, model publishing and table storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerpulse import Bank, SchemaError
from ledgerpulse.plans import published
from ledgerpulse.sources import tables
from ledgerpulse.sources.files import ConcurrentWriteError, Journal
from ledgerpulse.sources.publish import publish
from ledgerpulse.sources.tables import StoredTable, TableSet
from ledgerpulse.sources.workspace import get_checkpoint_folder, create_small_dataframe
from tests.support import SimulatedCrash, assert_matches_sql_definition, collect_by_key


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key long, value string")


def test_missing_and_mistyped_columns_are_reported_together(spark, untidy_bank):
    users = Bank.open(spark, untidy_bank).users
    invalid_users = users.drop("plan").withColumn(
        "birth_year", F.col("birth_year").cast("string")
    )
    expected_error = "bank_users: birth_year is string, not bigint; plan is missing"
    with pytest.raises(SchemaError, match=expected_error):
        Bank(spark, {"bank_users": invalid_users}).table("bank_users")


def test_extra_columns_and_column_order_are_ignored(spark):
    devices = create_small_dataframe(
        spark, [("x", "Apple", 1)], "note string, devices_type string, user_id long"
    )
    assert Bank(spark, {"devices": devices}).devices.collect() == [(1, "Apple")]


def test_raw_tables_can_be_read_from_catalog(spark, untidy_bank):
    spark.sql("CREATE DATABASE raw")
    for name in ("bank_users", "devices"):
        Bank.open(spark, untidy_bank).table(name).write.saveAsTable(f"raw.{name}")
    result = published.users_devices(spark, Bank.in_catalog(spark, "spark_catalog.raw"))
    assert_matches_sql_definition(result, "users_devices", untidy_bank)


def test_republishing_replaces_view_or_table(spark):
    for key, materialization in enumerate(["view", "view", "table", "table"]):
        publish(pairs(spark, (key, materialization)), "published", materialization)
        assert spark.sql("SELECT * FROM published").collect() == [
            (key, materialization)
        ]
        assert spark.catalog.getTable("published").isTemporary == (
            materialization == "view"
        )
    with pytest.raises(ValueError, match="'view' or 'table'"):
        publish(pairs(spark), "published", "file")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_journal_reads_latest_entry_and_detects_concurrent_write(spark, tmp_path):
    for entry_number in range(1, 12):
        journal = Journal(spark, str(tmp_path))
        assert journal.latest.get("number", 0) == entry_number - 1
        journal.add({"number": entry_number})
    Journal(spark, str(tmp_path)).add({})
    with pytest.raises(ConcurrentWriteError):
        journal.add({})


def test_upserts_replace_all_rows_per_key_and_trigger_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UPSERT_LAYERS", 3)
    table = StoredTable(spark, str(tmp_path))
    table.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")), ["key"])
    table.upsert(pairs(spark, (1, "e"), (3, "f")), ["key"])
    table.upsert(pairs(spark, (3, "g"), (None, "h")), ["key"], batch=7)
    assert sorted(row.value for row in table.read().collect()) == ["c", "e", "g", "h"]
    table.upsert(pairs(spark, (2, "i")), ["key"])

    reopened = StoredTable(spark, str(tmp_path))
    assert sorted(row.value for row in reopened.read().collect()) == [
        "e",
        "g",
        "h",
        "i",
    ]
    assert len(reopened.live_folders()) == 1
    assert reopened.has_batch(7) and not reopened.has_batch(8)


def test_crash_before_commit_leaves_table_unchanged(
    spark, tmp_path, crash_before_commit
):
    path = str(tmp_path / "letters")
    StoredTable(spark, path).replace(pairs(spark, (1, "a")), batch=1)
    crash_before_commit("letters")
    with pytest.raises(SimulatedCrash):
        StoredTable(spark, path).replace(pairs(spark, (2, "b")), batch=2)
    table = StoredTable(spark, path)
    assert (table.read().collect(), table.notes) == ([(1, "a")], {"batch": 1})


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    january, february, march = (date(2019, month, 1) for month in (1, 2, 3))
    schema = "day date, value string"
    table = StoredTable(spark, str(tmp_path))
    initial_rows = [(january, "a"), (february, "b"), (march, "c")]
    table.replace_partitions(
        create_small_dataframe(spark, initial_rows, schema),
        "day",
        [january, february, march],
    )
    table.replace_partitions(
        create_small_dataframe(spark, [(february, "new")], schema),
        "day",
        [february, march],
    )
    assert collect_by_key(table.read(), "day", "value") == {
        january: "a",
        february: "new",
    }
    assert table.partitions == {"2019-01-01", "2019-02-01", "2019-03-01"}
    with pytest.raises(ValueError, match="another way"):
        table.append(create_small_dataframe(spark, initial_rows, schema))


def test_reading_missing_table_returns_empty_fallback_or_raises(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.read(or_like=pairs(spark, (1, "a"))).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_deletes_keys_and_allows_reinsertion(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(
        pairs(spark, (1, "a"), (2, "b"), (None, "c")), ["key"], pairs(spark, (1, None))
    )
    deleted_keys = pairs(spark, (1, None), (2, None), (None, None))
    assert table.upsert(pairs(spark, (2, "d")), ["key"], deleted_keys).collect() == [
        (2, "d")
    ]
    assert table.read().collect() == [(2, "d")]
    table.upsert(pairs(spark, (1, "e")), ["key"])
    table.compact()
    assert sorted(table.read().collect()) == [(1, "e"), (2, "d")]


def test_table_set_commits_atomically(spark, tmp_path):
    writer = TableSet(spark, str(tmp_path))
    for batch_id, value in enumerate("ab", start=1):
        writer.table("log").append(pairs(spark, (batch_id, value)))
        writer.table("last").replace(pairs(spark, (batch_id, value)))
        reader = TableSet(spark, str(tmp_path))
        writer.commit(batch=batch_id)
    for snapshot in (reader, TableSet(spark, str(tmp_path), version=1)):
        assert (
            snapshot.read("log").collect()
            == snapshot.read("last").collect()
            == [(1, "a")]
        )
    latest = TableSet(spark, str(tmp_path))
    assert (latest.notes, latest.read("log").count()) == ({"batch": 2}, 2)
    with pytest.raises(ValueError, match="only be read"):
        snapshot.commit()
