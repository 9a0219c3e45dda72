"""Tests for streaming jobs with incremental input, restarts and mid-batch crashes."""

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerpulse.jobs import discover_jobs
from ledgerpulse.sources import tables
from ledgerpulse.sources.bank import EVENT_TABLES, Bank
from ledgerpulse.sources.schemas import SCHEMAS
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.streaming.runner import TriggerConfig
from tests.banks import generate_dirty_tables
from tests.support import (
    arrow_table,
    assert_matches_sql_definition,
    assert_tables_equal,
    at,
    run_sql,
)

JOBS = discover_jobs()


class Feed:
    """A test file source that writes one new Parquet file per table for each input batch."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.source = str(folder / "raw")
        self.output = str(folder / "out")
        self.tables = generate_dirty_tables()
        self._deliveries = 0
        self.deliver(
            **{
                name: rows
                for name, rows in self.tables.items()
                if name not in EVENT_TABLES
            }
        )

    def deliver(self, **tables: list[dict]) -> None:
        self._deliveries += 1
        for name, rows in tables.items():
            folder = Path(self.source, f"{name}.parquet")
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(name, rows), folder / f"{self._deliveries}.parquet"
            )

    def in_load_order(self, num_batches: int) -> list[dict]:
        load_times = sorted(
            row["loaded_at"] for row in self.tables["bank_transactions"]
        )
        boundaries = [
            load_times[len(load_times) * i // num_batches]
            for i in range(1, num_batches)
        ]
        return [
            {
                name: [
                    row for row in self.tables[name] if start <= row["loaded_at"] < end
                ]
                for name in EVENT_TABLES
            }
            for start, end in pairwise(
                [at("2000-01-01"), *boundaries, at("2100-01-01")]
            )
        ]

    def run(self, job_name: str, **options):
        return JOBS[job_name](self.spark, self.source, output=self.output, **options)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def make_payment(
    user_id: int, event_time: str, loaded: str | None = None, number: int = 0
) -> dict:
    return {
        "transaction_id": number,
        "user_id": user_id,
        "created_date": event_time,
        "transactions_state": "COMPLETED",
        "loaded_at": loaded or event_time,
    }


def make_notification(user_id: int, event_time: str, loaded: str | None = None) -> dict:
    return {
        "user_id": user_id,
        "created_date": event_time,
        "reason": "WELCOME",
        "loaded_at": loaded or event_time,
    }


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_ratio_amount", "spend"),
        ("stream_distinct_transactions", "transactions"),
        ("stream_hourly_activity", "hourly"),
        ("stream_notification_fatigue", "open_instants"),
        ("stream_notification_answers", "open_events"),
    ],
)
def test_restarts_and_crash_do_not_affect_results(
    feed, crash_before_commit, name, last_table
):
    first_batch, second_batch, third_batch = feed.in_load_order(3)
    feed.deliver(**first_batch)
    feed.run(name)
    feed.deliver(**second_batch)
    crash_before_commit(last_table)
    with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        feed.run(name)
    feed.deliver(**third_batch)
    assert_matches_sql_definition(feed.run(name), name, feed.source)


@pytest.mark.parametrize(
    "name",
    [
        "stream_activity_summary",
        "stream_distinct_transactions",
        "stream_hourly_activity",
        "stream_inactivity_alerts",
    ],
)
def test_results_are_independent_of_arrival_order(feed, name):
    for rows in feed.tables.values():
        random.Random(1).shuffle(rows)
    for offset in range(3):
        feed.deliver(**{table: feed.tables[table][offset::3] for table in EVENT_TABLES})
    assert_matches_sql_definition(
        feed.run(name, pace=TriggerConfig(files_per_batch=1)), name, feed.source
    )


def test_ignored_rows_are_written_to_side_output(feed):
    feed.deliver(bank_transactions=feed.tables["bank_transactions"], notifications=[])
    feed.run("stream_hourly_activity")
    ignored_rows_sql = """
        FROM bank_transactions
        WHERE (user_id NOTNULL AND loaded_at - created_date <= INTERVAL 48 HOUR) IS NOT TRUE
    """
    assert_tables_equal(
        feed.spark.read.parquet(f"{feed.output}/ignored"),
        run_sql(ignored_rows_sql, feed.source),
    )


def test_late_transaction_retracts_notification_pair_and_old_state_is_evicted(feed):
    def run_and_count_pairs() -> int:
        return feed.run("stream_notification_fatigue").first().notification_pairs

    notifications = [
        make_notification(1, "2019-01-01 10:00"),
        make_notification(1, "2019-01-01 12:00"),
    ]
    feed.deliver(bank_transactions=[], notifications=notifications)
    assert run_and_count_pairs() == 1
    feed.deliver(
        bank_transactions=[
            make_payment(1, "2019-01-01 11:00", loaded="2019-01-03 11:00")
        ]
    )
    assert run_and_count_pairs() == 0
    feed.deliver(
        notifications=[make_notification(1, "2019-02-01 10:00")],
        bank_transactions=[make_payment(1, "2019-02-01 11:00", number=1)],
    )
    assert run_and_count_pairs() == 1
    assert StoredTable(feed.spark, f"{feed.output}/open_instants").read().count() == 2

    feed.deliver(notifications=[make_notification(1, "2019-01-05 10:00")])
    assert run_and_count_pairs() == 1
    (out_of_order_row,) = (
        StoredTable(feed.spark, f"{feed.output}/out_of_order").read().collect()
    )
    assert out_of_order_row.created_date == at("2019-01-05 10:00")


@pytest.mark.parametrize(
    ("name", "state"),
    [
        ("stream_notification_fatigue", "open_instants"),
        ("stream_notification_answers", "open_events"),
    ],
)
def test_open_state_is_not_rewritten_while_one_source_is_idle(feed, name, state):
    for user_id, day in enumerate(["2019-01-01", "2019-02-01"]):
        feed.deliver(
            bank_transactions=[], notifications=[make_notification(user_id, day)]
        )
    assert feed.run(name, pace=TriggerConfig(files_per_batch=1)).count() == 2
    state_files = Path(feed.output, state).glob("v*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in state_files) == 2


def test_deduplication_reads_only_dates_in_current_batch(feed, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDS_PER_SPAN", 1)
    feed.deliver(bank_transactions=[make_payment(1, "2019-01-01", number=1)])
    feed.run("stream_distinct_transactions")
    for file in Path(feed.output, "transactions").glob("v*/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not parquet")
    for transaction_ids in ([2], [2, 3]):
        feed.deliver(
            bank_transactions=[
                make_payment(1, "2019-02-01", number=n) for n in transaction_ids
            ]
        )
    feed.run("stream_distinct_transactions", pace=TriggerConfig(files_per_batch=1))
    _, february_folder = StoredTable(
        feed.spark, f"{feed.output}/transactions"
    ).live_folders()
    assert sorted(pq.read_table(february_folder)["transaction_id"].to_pylist()) == [
        2,
        3,
    ]


def test_outcome_is_finalized_only_after_both_sources_advance(feed):
    def run_and_get_response_and_final_count() -> tuple:
        response_id = (
            feed.run("stream_notification_answers")
            .where("user_id = 1")
            .first()
            .transaction_id
        )
        outcomes = StoredTable(feed.spark, f"{feed.output}/outcomes").read()
        assert outcomes.where("user_id = 1").count() == 1
        return response_id, outcomes.where("is_final").count()

    feed.deliver(
        notifications=[make_notification(1, "2019-01-01 10:00")],
        bank_transactions=[make_payment(1, "2019-01-01 20:00", number=1)],
    )
    assert run_and_get_response_and_final_count() == (1, 0)
    late_payment = make_payment(
        1, "2019-01-01 11:00", loaded="2019-01-03 09:00", number=2
    )
    feed.deliver(
        bank_transactions=[late_payment, make_payment(2, "2019-01-09 00:00", number=3)]
    )
    # A duplicate notification can still arrive until the notification source advances.
    assert run_and_get_response_and_final_count() == (2, 0)
    feed.deliver(
        notifications=[
            make_notification(1, "2019-01-01 10:00"),
            make_notification(2, "2019-01-09 00:00"),
        ]
    )
    assert run_and_get_response_and_final_count() == (2, 1)


def test_alerts_are_raised_as_time_advances_then_closed_or_retracted(feed):
    def ingest_and_get_alerts(*payments: dict) -> dict:
        feed.deliver(bank_transactions=list(payments))
        return {
            row.user_id: row.returned_at
            for row in feed.run("stream_inactivity_alerts").collect()
        }

    assert not ingest_and_get_alerts(
        make_payment(1, "2019-01-01"),
        make_payment(2, "2019-01-01"),
        make_payment(3, "2019-01-31"),
    )
    assert ingest_and_get_alerts(make_payment(3, "2019-01-31 00:00:01")) == {
        1: None,
        2: None,
    }
    boundary_payment = make_payment(2, "2019-01-31", loaded="2019-02-01")
    assert ingest_and_get_alerts(make_payment(1, "2019-02-01"), boundary_payment) == {
        1: at("2019-02-01")
    }


def test_running_stream_ingests_rows_appended_to_catalog_table(spark, tmp_path):
    def insert_payments(*payments: dict) -> None:
        rows = arrow_table("bank_transactions", payments)
        spark.createDataFrame(rows, SCHEMAS["bank_transactions"]).write.saveAsTable(
            "arrivals", mode="append"
        )

    def wait_for_batch(batch_id: int) -> None:
        deadline = monotonic() + 120
        while not StoredTable(spark, f"{tmp_path}/transactions").has_batch(batch_id):
            assert monotonic() < deadline and not future.done()
            sleep(0.1)

    insert_payments(make_payment(1, "2019-01-01", number=1))
    bank = Bank(spark, {"bank_transactions": "arrivals"})
    ingest_job = JOBS["stream_distinct_transactions"]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest_job,
            spark,
            bank,
            output=str(tmp_path),
            pace=TriggerConfig(every="1 second"),
        )
        try:
            wait_for_batch(0)
            insert_payments(make_payment(1, "2019-01-02", number=2))
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row.transaction_id for row in future.result().collect()) == [1, 2]
