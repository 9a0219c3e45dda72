"""A timeline of sign-ups, transactions and notifications, with each event's predecessor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import hours_between
from ledgerpulse.functions.numbers import flag
from ledgerpulse.operators.sequences import (
    build_user_window,
    compute_running_totals,
    slice_by_time,
)
from ledgerpulse.operators.skew import HotKeys, SkewSplit, explode_range
from ledgerpulse.operators.totals import merge_totals

EVENT_COLUMNS = ("user_id", "created_date", "transactions_type", "reason")

# Transition labels that dashboards depend on.
SIGNUP = "creation_of_account"
TRANSACTION_AFTER_SIGNUP = "transaction_after_creation"
TRANSACTION_AFTER_TRANSACTION = "transaction_after_transaction"
TRANSACTION_AFTER_NOTIFICATION = "1_transaction_after_notif"
NOTIFICATION_AFTER_SIGNUP = "notif_after_creation"
NOTIFICATION_AFTER_NOTIFICATION = "consecutive_notif"


def build_timeline(
    users: DataFrame,
    transactions: DataFrame,
    notifications: DataFrame,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Union the inputs into one event per row, optionally filtering transactions by `states`.

    Transactions are identified by `transactions_type` and notifications by `reason`. An event
    with neither is treated as a sign-up, regardless of its source table.
    """
    if states is not None:
        transactions = transactions.where(F.col("transactions_state").isin(*states))
    common_cols = ["user_id", "created_date"]
    return (
        users.select(*common_cols)
        .unionByName(
            transactions.select(*common_cols, "transactions_type"),
            allowMissingColumns=True,
        )
        .unionByName(
            notifications.select(*common_cols, "reason"), allowMissingColumns=True
        )
    )


def pair_events(events: DataFrame, hot: HotKeys | None = None) -> SkewSplit:
    """Add predecessors as in `previous_event`, with each row representing `copies` equal events.

    This is a cheaper input for aggregations because hot users' duplicate events stay collapsed.
    """
    detail_cols = [
        name for name in events.columns if name not in ("user_id", "created_date")
    ]
    predecessor_cols = ["created_date", *detail_cols]

    def collapse_duplicates(df: DataFrame) -> DataFrame:
        return slice_by_time(merge_totals(df, {"copies": F.sum}, events.columns))

    def add_predecessor(df: DataFrame) -> DataFrame:
        time_window = build_user_window(df, ["created_date"])
        tie_window = time_window.rangeBetween(Window.currentRow, Window.currentRow)
        # The struct distinguishes a null timestamp from a missing next row.
        time_struct = F.struct("created_date")
        with_ties_df = df.withColumns(
            {
                "_tied": F.sum("copies").over(tie_window),
                "_closing": ~F.lead(time_struct)
                .over(time_window)
                .eqNullSafe(time_struct),
            }
        )
        # Only the last row per timestamp contributes, so tied events never precede one another.
        partials_df = with_ties_df.withColumns(
            {
                "_earlier": F.when(F.col("_closing"), F.col("_tied")),
                "_before": F.when(
                    F.col("_closing"), F.struct(*predecessor_cols, "_tied")
                ),
            }
        )
        running_df = compute_running_totals(
            partials_df, {"_earlier": F.sum, "_before": F.max}, exclusive=True
        )
        has_user = F.col("user_id").isNotNull()
        predecessor = F.when(has_user & (F.col("_before._tied") == 1), F.col("_before"))
        return running_df.select(
            *events.columns,
            "copies",
            F.when(has_user, F.zeroifnull("_earlier") + 1).alias("numbered_actions"),
            *(predecessor[name].alias(f"{name}_1") for name in predecessor_cols),
        )

    weighted_df = events.withColumn("copies", F.lit(1).cast("long"))
    return (
        (hot or HotKeys.of(events))
        .split(weighted_df)
        .hot_only(collapse_duplicates)
        .both(add_predecessor)
    )


def previous_event(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add each event's rank, `numbered_actions`, and its predecessor's columns, suffixed `_1`.

    The predecessor is the user's event at the latest earlier timestamp. Unlike with `lag`, there
    is none if several events share that timestamp, because their order is ambiguous. Null
    timestamps sort first and tie; events with a null user id get neither rank nor predecessor.
    """

    def restore_duplicates(df: DataFrame) -> DataFrame:
        return explode_range(df, F.col("copies"), "_copy").drop("_copy")

    return pair_events(events, hot).hot_only(restore_duplicates).union().drop("copies")


def add_event_gaps(paired_df: DataFrame, mode: str = "boundary") -> DataFrame:
    """Add `hours_since_last_activity`, the hours since the predecessor; null if there is none."""
    gap_hours = hours_between("created_date_1", "created_date", mode)
    return paired_df.withColumn("hours_since_last_activity", gap_hours)


def label_transitions(paired_df: DataFrame) -> DataFrame:
    """Add the transition label, `description`, and flag consecutive notifications.

    An event without a predecessor is labelled as if it followed the sign-up. A notification after
    a transaction gets a null label.
    """
    after_notification = F.col("reason_1").isNotNull()
    after_transaction = F.col("transactions_type_1").isNotNull()
    transaction_label = (
        F.when(after_notification, TRANSACTION_AFTER_NOTIFICATION)
        .when(after_transaction, TRANSACTION_AFTER_TRANSACTION)
        .otherwise(TRANSACTION_AFTER_SIGNUP)
    )
    notification_label = F.when(
        after_notification, NOTIFICATION_AFTER_NOTIFICATION
    ).when(~after_transaction, NOTIFICATION_AFTER_SIGNUP)
    description = (
        F.when(F.col("transactions_type").isNotNull(), transaction_label)
        .when(F.col("reason").isNotNull(), notification_label)
        .otherwise(SIGNUP)
    )
    return paired_df.withColumns(
        {
            "description": description,
            "consecutive_notification": flag(
                F.col("reason").isNotNull() & after_notification
            ),
        }
    )
