"""Late data detection and watermark tracking."""

from __future__ import annotations

from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import timestamp_ntz_literal
from ledgerpulse.operators.joins import union_all
from ledgerpulse.sources.bank import EVENT_TABLES, Bank
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.streaming.runner import TriggerConfig

MAX_DELAY = timedelta(hours=48)


def is_late() -> Column:
    """Check if a row was loaded over `MAX_DELAY` after its event time; false if either is null."""
    return F.coalesce(
        F.col("loaded_at") > F.col("created_date") + MAX_DELAY, F.lit(False)
    )


def is_on_time() -> Column:
    """Check if a row has a user ID and an event time and is not late; never null."""
    return F.isnotnull("user_id") & F.isnotnull("created_date") & ~is_late()


def read_on_time_events(bank: Bank, pace: TriggerConfig) -> DataFrame:
    """Stream on-time transactions and notifications together, with the source table in `feed`."""
    feeds = (
        pace.read(bank, name).withColumn("feed", F.lit(name)) for name in EVENT_TABLES
    )
    return union_all(feeds).where(is_on_time())


class FeedWatermarks(NamedTuple):
    """The latest `loaded_at` seen in each feed, stored as strings with the job's state.

    The watermark tracks load time rather than event time: a single future-dated row would advance
    a watermark on `created_date` past rows that have not arrived yet.
    """

    loaded_until: dict[str, str]

    @classmethod
    def of(cls, state_table: StoredTable) -> FeedWatermarks:
        """Load the watermarks from the table's latest commit."""
        return cls(state_table.notes.get("loaded_until", {}))

    @property
    def horizon(self) -> datetime:
        """The slowest feed's event-time watermark. No earlier on-time events are expected.

        It advances in whole days, so a job finalizes its pending state at most once a day, and only
        appends to that state while a feed is idle.
        """
        if len(self.loaded_until) < len(EVENT_TABLES):
            return datetime.min
        min_event_time = (
            datetime.fromisoformat(min(self.loaded_until.values())) - MAX_DELAY
        )
        return datetime.combine(min_event_time, time.min)

    def admit(
        self, events: DataFrame, batch_id: int, out_of_order: StoredTable
    ) -> tuple[DataFrame, FeedWatermarks]:
        """Return the accepted events of a `read_on_time_events` batch and the updated watermarks.

        A file that arrives out of load order can contain events behind the watermark. These are
        appended to the `out_of_order` table instead of failing the stream.
        """
        is_behind_watermark = F.col("created_date") < timestamp_ntz_literal(
            self.horizon
        )
        feed_stats = (
            events.groupBy("feed")
            .agg(F.max("loaded_at"), F.bool_or(is_behind_watermark))
            .collect()
        )
        if any(
            has_out_of_order for _, _, has_out_of_order in feed_stats
        ) and not out_of_order.has_batch(batch_id):
            out_of_order.append(events.where(is_behind_watermark), batch=batch_id)
        max_loaded_at = {
            feed: max(str(loaded_at), self.loaded_until.get(feed, ""))
            for feed, loaded_at, _ in feed_stats
        }
        accepted_events = events.where(~is_behind_watermark).drop("feed", "loaded_at")
        return accepted_events, FeedWatermarks(self.loaded_until | max_loaded_at)
