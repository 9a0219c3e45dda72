"""Streaming alerts for inactive users."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import is_completed
from ledgerpulse.functions.dates import day_index, timestamp_ntz_literal
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.totals import BY_USER, merge_totals
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import resolve_output_folder
from ledgerpulse.streaming.lateness import is_on_time
from ledgerpulse.streaming.runner import AVAILABLE_NOW, TriggerConfig

INACTIVITY_THRESHOLD = timedelta(days=30)
SPELL_TOTALS = {"first_active_at": F.min, "last_active_at": F.max}


def _build_partial_spells(activity: DataFrame) -> DataFrame:
    """Get each user's first and last activity per time bucket too short for an inactivity gap."""
    intervals = activity.withColumns(dict.fromkeys(SPELL_TOTALS, F.col("created_date")))
    bucketed = intervals.withColumn(
        "block", F.floor(day_index("created_date") / INACTIVITY_THRESHOLD.days)
    )
    return merge_totals(bucketed, SPELL_TOTALS, ["user_id", "block"]).drop("block")


def merge_spells(spells: DataFrame, as_of: datetime) -> DataFrame:
    """Sessionize each user's spells by inactivity gap, and set `alert_at` where a gap follows."""
    user_window = Window.partitionBy("user_id").orderBy("first_active_at")
    prev_active_at = F.max("last_active_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = spells.withColumn(
        "resumed", F.col("first_active_at") > prev_active_at + INACTIVITY_THRESHOLD
    ).withColumn("spell", F.count_if("resumed").over(user_window))

    due_at = F.col("last_active_at") + INACTIVITY_THRESHOLD
    return (
        merge_totals(sessionized, SPELL_TOTALS, ["user_id", "spell"])
        .withColumn("returned_at", F.lead("first_active_at").over(user_window))
        .withColumn(
            "alert_at",
            F.when(
                F.coalesce("returned_at", timestamp_ntz_literal(as_of)) > due_at, due_at
            ),
        )
        .drop("spell")
    )


class InactivityAlerts:
    """Maintains the `spells` table: each user's periods of activity and any resulting alerts.

    Merging is order-independent, so an out-of-order row closes the alert it falls in, or retracts
    it if the gap no longer exceeds the threshold.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spells = StoredTable(spark, f"{folder}/spells")

    def apply(self, activity: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Its latest event time advances the as-of time for all users."""
        if self.spells.has_batch(batch_id):
            return
        (max_event_time,) = activity.agg(F.max("created_date")).first()
        prev_as_of = datetime.fromisoformat(
            self.spells.notes.get("now", str(datetime.min))
        )
        as_of = max(prev_as_of, max_event_time or prev_as_of)
        spells = _build_partial_spells(activity)
        if self.spells.version:
            stored = self.spells.read()
            is_overdue = F.isnull("alert_at") & (
                F.col("last_active_at") + INACTIVITY_THRESHOLD
                < timestamp_ntz_literal(as_of)
            )
            affected_users = spells.select("user_id").union(
                stored.where(is_overdue).select("user_id")
            )
            spells = union_all(
                [spells, stored.join(affected_users, "user_id", "left_semi")]
            )
        self.spells.upsert(
            merge_spells(spells, as_of), BY_USER, batch=batch_id, now=str(as_of)
        )

    def read(self) -> DataFrame:
        """Return all alerts. Open alerts have a null `returned_at`."""
        alerts = self.spells.read().dropna(subset="alert_at")
        return alerts.select("user_id", "last_active_at", "alert_at", "returned_at")


def stream_inactivity_alerts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert after 30 days without a completed transaction, and close it on the next."""
    folder = resolve_output_folder(spark, output, "inactivity-alerts")
    transactions = pace.read(Bank.open(spark, source), "bank_transactions")
    activity = transactions.where(is_on_time() & is_completed()).select(
        "user_id", "created_date"
    )
    alerts = InactivityAlerts(spark, folder)
    pace.run(folder, spells=activity.writeStream.foreachBatch(alerts.apply))
    return alerts.read()
