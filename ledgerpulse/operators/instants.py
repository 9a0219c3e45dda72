"""Event counts per user and timestamp (an instant), with details of the preceding event.

Events in the same instant share a predecessor, so this grain is enough for both churn and
engagement, and they can share a single shuffle and sort of the events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import flag
from ledgerpulse.operators.sequences import merge_instants, compute_running_totals
from ledgerpulse.operators.skew import HotKeys, SkewSplit

# An action is any non-notification event: a sign-up or a transaction.
INSTANT_COUNTS = ("actions", "transactions", "notifications")


def add_event_counts(timeline: DataFrame) -> DataFrame:
    """Add a 0/1 indicator column for each of the `INSTANT_COUNTS`."""
    return timeline.withColumns(
        {
            "actions": flag(F.isnull("reason")),
            "transactions": flag(F.isnotnull("transactions_type")),
            "notifications": flag(F.isnotnull("reason")),
        }
    )


def look_back(instants: DataFrame) -> DataFrame:
    """Add previous-event columns. There is no predecessor if several events tie for that position.

    `after_notification` indicates whether the user's previous event was a notification, and
    `notified_at` is its time. `acted_at` is the previous action's time, ignoring notifications.
    """
    # Null timestamps sort first. Replace them with a sentinel, as a running max would skip them.
    null_sentinel = F.lit("-9999-01-01").cast("timestamp_ntz")
    event_time = F.coalesce("created_date", null_sentinel)
    actions = F.col("actions")
    notifications = F.col("notifications")
    # Referencing every count lets a hot user's slices and carry-over totals reuse one shuffle.
    only_notifications = sum(map(F.col, INSTANT_COUNTS)) == notifications
    time_cols = {
        "_event": event_time,
        "_lone_notification": F.when(
            (notifications == 1) & only_notifications, event_time
        ),
        "_action": F.when(actions > 0, event_time),
        "_lone_action": F.when(actions == 1, event_time),
    }
    with_previous = compute_running_totals(
        instants.withColumns(time_cols), dict.fromkeys(time_cols, F.max), exclusive=True
    )

    def time_if_latest(candidate: str, latest: str) -> Column:
        return F.when(
            F.isnotnull("user_id") & (F.col(candidate) == F.col(latest)),
            F.col(candidate),
        )

    notification_time = time_if_latest("_lone_notification", "_event")
    previous_cols = {
        "after_notification": notification_time.isNotNull(),
        "notified_at": F.nullif(notification_time, null_sentinel),
        "acted_at": F.nullif(time_if_latest("_lone_action", "_action"), null_sentinel),
    }
    return with_previous.withColumns(previous_cols).drop(*time_cols)


def event_instants(timeline: DataFrame, hot: HotKeys | None = None) -> SkewSplit:
    """Return one row per user and timestamp with the `INSTANT_COUNTS` and `look_back` columns."""
    with_counts = add_event_counts(timeline)
    return merge_instants(
        with_counts, INSTANT_COUNTS, hot or HotKeys.of(timeline)
    ).both(look_back)
