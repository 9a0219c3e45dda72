"""Streaming notification fatigue scores that handle out-of-order events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import timestamp_ntz_literal
from ledgerpulse.functions.numbers import sum_or_zero
from ledgerpulse.operators.engagement import (
    add_notification_fatigue,
    notification_pairs,
)
from ledgerpulse.operators.instants import INSTANT_COUNTS, add_event_counts, look_back
from ledgerpulse.operators.sequences import INSTANT_KEY, merge_instants
from ledgerpulse.operators.skew import HotKeys, join_lookup
from ledgerpulse.operators.totals import BY_USER
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import materialize, resolve_output_folder
from ledgerpulse.streaming.lateness import FeedWatermarks, read_on_time_events
from ledgerpulse.streaming.runner import AVAILABLE_NOW, TriggerConfig


def _count_pairs(events: DataFrame, hot_keys: HotKeys, is_final: Column) -> DataFrame:
    lagged = merge_instants(events, INSTANT_COUNTS, hot_keys).both(look_back).union()
    return lagged.groupBy("user_id").agg(
        F.sum(notification_pairs()).alias("notification_pairs"),
        sum_or_zero(F.when(is_final, notification_pairs())).alias("settled_pairs"),
        F.max(F.when(is_final, F.struct("created_date", *INSTANT_COUNTS))).alias(
            "last_settled"
        ),
        F.max("created_date").alias("last_event_at"),
    )


class FatigueScores:
    """Maintains the `scores` table, buffering events not yet finalized in `open_instants`.

    Out-of-order events can only change pairs from the watermark onward, so only those are
    recounted. For earlier events, `scores` stores each user's pair count and last instant.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.scores = StoredTable(spark, f"{folder}/scores")
        self.open_instants = StoredTable(spark, f"{folder}/open_instants")
        self.out_of_order = StoredTable(spark, f"{folder}/out_of_order")

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of on-time events."""
        if self.open_instants.has_batch(batch_id):
            return
        prev_watermarks = FeedWatermarks.of(self.open_instants)
        events, watermarks = prev_watermarks.admit(events, batch_id, self.out_of_order)
        watermark_advanced = watermarks.horizon > prev_watermarks.horizon
        is_final = F.col("created_date") < timestamp_ntz_literal(watermarks.horizon)

        new_events = events.select(*INSTANT_KEY, *INSTANT_COUNTS)
        buffered = self.open_instants.read(or_like=new_events)
        if not watermark_advanced:
            affected_users = new_events.select("user_id").distinct()
            buffered = materialize(
                join_lookup(buffered, affected_users, how="left_semi")
            )
        pending = new_events.unionByName(buffered)
        hot_keys = HotKeys.of(pending)
        if not self.scores.has_batch(batch_id):
            scores = add_notification_fatigue(
                self._recount(pending, hot_keys, is_final)
            )
            self.scores.upsert(scores, BY_USER, batch=batch_id)
        state_df = pending.where(~is_final) if watermark_advanced else new_events
        write_state = (
            self.open_instants.replace
            if watermark_advanced
            else self.open_instants.append
        )
        write_state(
            merge_instants(state_df, INSTANT_COUNTS, hot_keys).union(),
            batch=batch_id,
            **watermarks._asdict(),
        )

    def _recount(
        self, events: DataFrame, hot_keys: HotKeys, is_final: Column
    ) -> DataFrame:
        if not self.scores.version:
            return _count_pairs(events, hot_keys, is_final)
        prev_scores = self.scores.read().join(
            events.select("user_id").distinct(), "user_id"
        )
        last_finalized = prev_scores.where(F.isnotnull("last_settled")).select(
            "user_id", "last_settled.*"
        )
        prev_counts = prev_scores.select(
            "user_id", F.col("settled_pairs").alias("earlier")
        )
        count_cols = ("notification_pairs", "settled_pairs")
        return (
            _count_pairs(events.unionByName(last_finalized), hot_keys, is_final)
            .join(prev_counts, "user_id", "left")
            .withColumns(
                {name: F.col(name) + F.zeroifnull("earlier") for name in count_cols}
            )
            .drop("earlier")
        )

    def read(self) -> DataFrame:
        """Return each user's notification pair count, fatigue score and latest event time."""
        return self.scores.read().select(
            "user_id", "notification_pairs", "consecutive_notification", "last_event_at"
        )


def stream_notification_fatigue(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each user's fatigue score from on-time transactions and notifications.

    Each table's files should arrive in load order. Rows that arrive behind the watermark are
    written to the `out_of_order` table.
    """
    bank = Bank.open(spark, source)
    folder = resolve_output_folder(spark, output, "live-fatigue")
    events = add_event_counts(read_on_time_events(bank, pace)).select(
        "user_id", "created_date", *INSTANT_COUNTS, "feed", "loaded_at"
    )
    scores = FatigueScores(spark, folder)
    pace.run(folder, scores=events.writeStream.foreachBatch(scores.apply))
    return scores.read()
