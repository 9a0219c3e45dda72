"""Capture each change to the raw tables once, in numbered, independently readable batches."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.operators.changes import (
    AffectedUsers,
    consolidate_changes,
    row_digest,
    to_signed_changes,
    replay_changelog,
    total_digest,
)
from ledgerpulse.operators.joins import union_all
from ledgerpulse.plans.customers import Customers
from ledgerpulse.sources.bank import EVENT_TABLES, Bank
from ledgerpulse.sources.schemas import COLUMNS_UNUSED_BY_MODELS, fill_unused_columns
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import write_scratch


def is_from_feed(feed: str) -> Column:
    """Return whether a changelog row came from the given raw table."""
    return F.col("feed") == feed


def is_event_retraction() -> Column:
    """Return whether a changelog row retracts an earlier batch's transaction or notification."""
    return (F.col("sign") < 0) & ~is_from_feed("bank_users")


class Loads:
    """A signed changelog of events and per-user row digests, partitioned by `batch`.

    Replaying all batches reproduces the source as of the last ingestion. An event or user deleted
    from the source gets a tombstone (the same row with a sign of -1), and an updated one gets a
    tombstone and a new row.

    The table metadata holds a file digest and a content digest per load date. Only dates whose files
    changed are reread, and only those whose content also changed are diffed against the changelog.
    """

    def __init__(self, bank: Bank, path: str):
        self.bank = bank
        self._table = StoredTable(bank.spark, path)

    @property
    def numbers(self) -> range:
        """The numbers of the batches written so far."""
        return range(1, len(self._table.partitions) + 1)

    @property
    def taking_back(self) -> list[int]:
        """The numbers of the batches that contain event retractions."""
        return self._table.notes.get("taking_back", [])

    def read(self, predicate: Column) -> DataFrame:
        """Read the rows matching a predicate on `batch`, pruning the other partitions."""
        return self._table.read().where(predicate)

    def histories(self, users: AffectedUsers, batch_number: int) -> DataFrame:
        """Return the given users' rows as of the end of a batch."""
        rows = users.rows_in(self.read(F.col("batch") <= batch_number)).drop("batch")
        if any(batch <= batch_number for batch in self.taking_back):
            return replay_changelog(rows)
        user_digests = replay_changelog(rows.where(is_from_feed("bank_users")))
        return (
            rows.where(~is_from_feed("bank_users"))
            .drop("sign")
            .unionByName(user_digests)
        )

    def take_in(
        self,
        boundaries: Sequence[date],
        until: date | None = None,
        rules_fingerprint: str = "",
    ) -> None:
        """Ingest changes to users and to events loaded before `until`, batched by `boundaries`.

        Late changes for a date range that already has a batch go into the next new batch.
        `rules_fingerprint` covers any other inputs the results depend on; changing it marks all
        users as changed.
        """
        events = self._events(until)
        changed_days, metadata = self._changed_days(events, until)
        is_changed_day = F.col("loaded_on").isin(changed_days)
        users = Customers(self.bank.spark, self.bank).users_devices
        digest = row_digest([*users.columns, F.lit(rules_fingerprint)]).alias("digest")
        user_digests = users.select(
            F.lit("bank_users").alias("feed"), "user_id", digest
        )
        changes = to_signed_changes(
            union_all([events.where(is_changed_day).drop("file_stamp"), user_digests])
        )

        next_batch = len(self.numbers) + 1
        cutoffs = [day for day in boundaries if until is None or day < until]
        batch_for_date = sum(
            ((F.col("loaded_on") >= day).cast("long") for day in cutoffs), F.lit(1)
        )
        batch = F.greatest(batch_for_date, F.lit(next_batch).cast("long"))
        batch_numbers = range(next_batch, max(next_batch, len(cutoffs) + 1) + 1)
        if self.numbers:
            existing = self.read(is_changed_day | is_from_feed("bank_users")).drop(
                "batch"
            )
            negated = existing.withColumn("sign", -F.col("sign"))
            changes = write_scratch(consolidate_changes(changes.unionByName(negated)))
            retraction_batches = (
                changes.where(is_event_retraction()).select(batch).distinct().collect()
            )
            metadata["taking_back"] = self.taking_back + [
                number for (number,) in retraction_batches
            ]
            batch_numbers = () if changes.isEmpty() else batch_numbers
        if batch_numbers or metadata != self._table.notes:
            rows = changes.withColumn("batch", batch)
            self._table.replace_partitions(rows, "batch", batch_numbers, **metadata)

    def as_bank(self, rows: DataFrame) -> Bank:
        """Return the bank with its event tables replaced by the given changelog rows."""
        tables = {
            name: fill_unused_columns(rows.where(is_from_feed(name)), name)
            for name in EVENT_TABLES
        }
        return self.bank.with_tables(**tables)

    def _events(self, until: date | None) -> DataFrame:
        events = union_all(
            self.bank.with_load_day(name).withColumn("feed", F.lit(name))
            for name in EVENT_TABLES
        ).drop(*COLUMNS_UNUSED_BY_MODELS)
        return events.where(F.col("loaded_on") < until) if until else events

    def _changed_days(
        self, events: DataFrame, until: date | None
    ) -> tuple[list[date], dict]:
        """Return the load dates whose rows changed, and table metadata with all dates' digests."""

        def collect_daily_digests(df: DataFrame, digest: Column) -> dict[str, str]:
            day = F.col("loaded_on").cast("string")
            return dict(df.groupBy(day).agg(total_digest(digest)).collect())

        def diff_digests(
            days: set[str], current: Mapping, stored: Mapping
        ) -> dict[str, str | None]:
            return {
                day: current.get(day)
                for day in days
                if current.get(day) != stored.get(day)
            }

        stored_files, stored_content = (
            self._table.notes.get(name, {}) for name in ("files", "content")
        )
        file_digests = collect_daily_digests(events, F.col("file_stamp"))
        days_to_check = {
            day
            for day in {*stored_files, *file_digests}
            if until is None or day < str(until)
        }
        file_diff = diff_digests(days_to_check, file_digests, stored_files)
        candidates = events.where(
            F.col("loaded_on").isin(*map(date.fromisoformat, file_diff))
        )
        content_digest = row_digest(events.drop("file_stamp").columns)
        content_diff = diff_digests(
            set(file_diff),
            collect_daily_digests(candidates, content_digest),
            stored_content,
        )
        metadata = {
            "files": stored_files | file_diff,
            "content": stored_content | content_diff,
            "taking_back": [],
        }
        return list(map(date.fromisoformat, content_diff)), metadata
