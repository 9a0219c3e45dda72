"""Match streaming notifications to the transactions made in response.

A stream-stream join would pair each notification with all of the user's transactions within a day,
and would delay emitting the latest unmatched ones. Each batch uses a forward as-of join instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import is_completed
from ledgerpulse.functions.dates import TICK, timestamp_ntz_literal
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.sequences import join_totals_as_of
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import materialize, resolve_output_folder
from ledgerpulse.streaming.lateness import FeedWatermarks, read_on_time_events
from ledgerpulse.streaming.runner import AVAILABLE_NOW, TriggerConfig

RESPONSE_WINDOW = timedelta(hours=24)


def match_answers(events: DataFrame) -> DataFrame:
    """Return distinct notifications with the ID and time of the responding transaction, if any.

    Events with a `reason` are notifications and the others are completed transactions.
    """
    event_time = F.col("created_date")
    notifications = (
        events.where(F.isnotnull("reason"))
        .select("user_id", event_time, "reason")
        .distinct()
    )
    transactions = events.where(F.isnull("reason")).select(
        "user_id",
        (event_time - TICK).alias("created_date"),
        F.struct(event_time.alias("answered_at"), "transaction_id").alias("next"),
    )
    joined = join_totals_as_of(
        notifications, transactions, {"next": F.min}, HotKeys.of(events), backwards=True
    )
    response = F.when(
        F.col("next.answered_at") <= event_time + RESPONSE_WINDOW, F.col("next")
    )
    return joined.select(
        *notifications.columns,
        *(response[name].alias(name) for name in ("transaction_id", "answered_at")),
    )


class NotificationAnswers:
    """Maintains the `outcomes` table, appending each notification once its outcome is final.

    Pending notifications are buffered in `open_events`, along with transactions that could match
    them or a notification that has not arrived yet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.outcomes = StoredTable(spark, f"{folder}/outcomes")
        self.open_events = StoredTable(spark, f"{folder}/open_events")
        self.out_of_order = StoredTable(spark, f"{folder}/out_of_order")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of on-time notifications and completed transactions."""
        if self.open_events.has_batch(batch_id):
            return
        prev_watermarks = FeedWatermarks.of(self.open_events)
        new_events, watermarks = prev_watermarks.admit(
            batch_df, batch_id, self.out_of_order
        )
        notes = {"batch": batch_id, **watermarks._asdict()}
        if watermarks.horizon == prev_watermarks.horizon:
            self.open_events.append(new_events, **notes)
            return

        events = new_events.unionByName(self.open_events.read(or_like=new_events))
        matched = materialize(match_answers(events))
        event_time = F.col("created_date")
        watermark = timestamp_ntz_literal(watermarks.horizon)
        is_final = F.coalesce("answered_at", event_time + RESPONSE_WINDOW) < watermark
        if not self.outcomes.has_batch(batch_id):
            self.outcomes.append(
                _to_outcomes(matched.where(is_final), True), batch=batch_id
            )
        recent_transactions = events.where(
            F.isnull("reason") & (event_time >= watermark)
        )
        pending_notifications = matched.where(~is_final).drop(
            "transaction_id", "answered_at"
        )
        self.open_events.replace(
            union_all([recent_transactions, pending_notifications]), **notes
        )

    def complete(self) -> DataFrame:
        """Add provisional outcomes for pending notifications and return the full table.

        Final outcomes supersede the provisional rows when the stream resumes.
        """
        self.outcomes.set_tail(
            _to_outcomes(match_answers(self.open_events.read()), False)
        )
        return self.outcomes.read()


def _to_outcomes(matched: DataFrame, is_final: bool) -> DataFrame:
    renamed = matched.withColumnRenamed("created_date", "notified_at")
    return renamed.withColumn("is_final", F.lit(is_final))


def stream_notification_answers(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match each on-time notification to the first completed transaction within 24 hours, if any.

    Each table's files should arrive in load order. Rows that arrive behind the watermark are
    written to the `out_of_order` table.
    """
    bank = Bank.open(spark, source)
    folder = resolve_output_folder(spark, output, "notification-answers")
    events = (
        read_on_time_events(bank, pace)
        .where(F.isnotnull("reason") | is_completed())
        .select(
            "user_id", "created_date", "reason", "transaction_id", "feed", "loaded_at"
        )
    )
    answers = NotificationAnswers(spark, folder)
    pace.run(folder, outcomes=events.writeStream.foreachBatch(answers.apply))
    return answers.complete().drop("is_final")
