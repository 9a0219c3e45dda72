"""Notification effectiveness reports.

These reports avoid a many-to-many join between a user's notifications and transactions. Both are
ordered on a single timeline, and each notification's metrics come from running aggregates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import (
    EPOCH,
    TICK,
    elapsed_seconds,
    hour_boundaries,
    timestamp_ntz_literal,
)
from ledgerpulse.functions.numbers import sum_money, ratio, sum_or_zero
from ledgerpulse.operators.sequences import (
    combine_splits_by_user,
    add_next_event_time,
    join_totals_as_of,
)
from ledgerpulse.operators.skew import explode_range
from ledgerpulse.operators.timeline import pair_events
from ledgerpulse.operators.totals import merge_totals
from ledgerpulse.plans.customers import Customers
from ledgerpulse.sources.bank import Bank, Source


def _event_kind(transaction_type_col: str, reason_col: str) -> Column:
    return F.coalesce(
        F.concat(F.lit("transaction:"), transaction_type_col),
        F.concat(F.lit("notification:"), reason_col),
        F.lit("signup"),
    )


def transition_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, probability and average gap in hours of event transitions per plan."""
    customers = Customers(spark, source)
    aggregations = {"nb_events": F.sum, "hours": F.sum}

    def extract_transitions(paired_df: DataFrame) -> DataFrame:
        return paired_df.where(F.isnotnull("created_date_1")).select(
            "user_id",
            _event_kind("transactions_type_1", "reason_1").alias("from_kind"),
            _event_kind("transactions_type", "reason").alias("to_kind"),
            F.col("copies").alias("nb_events"),
            (hour_boundaries("created_date_1", "created_date") * F.col("copies")).alias(
                "hours"
            ),
        )

    splits = pair_events(customers.timeline, customers.bank.hot_users).both(
        extract_transitions
    )
    with_plans_df = combine_splits_by_user(splits, aggregations).join(
        customers.bank.users, "user_id"
    )
    group_cols = ["plan", "from_kind", "to_kind"]
    outgoing_count = F.sum("nb_events").over(Window.partitionBy("plan", "from_kind"))
    return merge_totals(with_plans_df, aggregations, group_cols).select(
        *group_cols,
        "nb_events",
        ratio("nb_events", outgoing_count).alias("probability"),
        ratio("hours", "nb_events").alias("avg_gap_hours"),
    )


def notification_conversion(
    spark: SparkSession, source: Source, *, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute conversion rate and average time to a completed transaction by reason and channel."""
    bank = Bank.open(spark, source)
    sends_df = add_next_event_time(
        bank.sends("reason", "channel"), bank.activity, bank.hot_users
    )
    is_converted = F.col("next_at") <= F.col("created_date") + within
    delay_seconds = F.when(is_converted, elapsed_seconds("created_date", "next_at"))
    return sends_df.groupBy("reason", "channel").agg(
        F.count("*").alias("nb_sent"),
        F.count_distinct("user_id").alias("nb_users"),
        F.count(delay_seconds).alias("nb_converted"),
        ratio(F.count(delay_seconds), F.count("*")).alias("conversion_rate"),
        (ratio(F.sum(delay_seconds), F.count(delay_seconds)) / 3600).alias(
            "avg_hours_to_convert"
        ),
    )


def notification_before_after(
    spark: SparkSession, source: Source, *, span: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Compare completed transactions within `span` before and after notifications, by reason.

    A transaction counts once for each of the user's notifications within `span`, excluding
    notifications with exactly the same timestamp.
    """
    bank = Bank.open(spark, source)
    payments_df = bank.activity.withColumn("payments", F.lit(1))
    # A period's total is the running total at its end minus the running total at its start.
    boundaries = (("before", -1, -span - TICK), ("before", 1, -TICK))
    boundaries += (("after", -1, timedelta()), ("after", 1, span))
    boundary_array = F.array(
        *(
            F.struct(
                F.lit(side).alias("side"),
                F.lit(sign).alias("sign"),
                (F.col("created_date") + offset).alias("created_date"),
            )
            for side, sign, offset in boundaries
        )
    )
    boundaries_df = bank.sends("reason").select(
        "user_id", "reason", F.inline(boundary_array)
    )
    aggregations = {"payments": F.sum, "amount_usd": F.sum}
    totals_df = join_totals_as_of(
        boundaries_df,
        payments_df,
        aggregations,
        bank.hot_users,
        once_by="transaction_id",
    )

    def apply_sign(side: str, running_total: Column) -> Column:
        return F.when(F.col("side") == side, running_total * F.col("sign"))

    # Use a decimal: a hot user's running counts can overflow 64 bits before they cancel out.
    count = F.col("payments").cast("decimal(20,0)")
    amount = F.col("amount_usd")
    sides = ("before", "after")
    return (
        totals_df.groupBy("reason")
        .agg(
            F.count_if((F.col("side") == "after") & (F.col("sign") > 0)).alias(
                "nb_sent"
            ),
            *(
                sum_or_zero(apply_sign(s, count))
                .cast("long")
                .alias(f"transactions_{s}")
                for s in sides
            ),
            *(sum_money(apply_sign(s, amount)).alias(f"amount_{s}") for s in sides),
        )
        .withColumn("lift", ratio("transactions_after", "transactions_before"))
    )


def last_touch_attribution(
    spark: SparkSession, source: Source, *, within: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Attribute each completed transaction to the user's latest prior notification.

    `within` is the lookback window. Timestamp ties are broken by reason, then channel, ascending.
    """
    bank = Bank.open(spark, source)
    event_time = F.col("created_date")
    payments_df = bank.completed.select(
        "transaction_id", "user_id", event_time, "amount_usd"
    )
    # The notification with the smallest sort key gets the attribution.
    sort_key = F.struct(
        (timestamp_ntz_literal(EPOCH) - event_time).alias("earliness"),
        "reason",
        F.isnull("channel").alias("lacks_channel"),
        "channel",
        event_time.alias("notified_at"),
    )
    touches_df = bank.notifications.where(F.isnotnull("reason")).select(
        "user_id", (event_time + TICK).alias("created_date"), sort_key.alias("touch")
    )
    recent_touch = F.when(
        event_time <= F.col("touch.notified_at") + within, F.col("touch")
    )
    return (
        join_totals_as_of(
            payments_df,
            touches_df,
            {"touch": F.min},
            bank.hot_users,
            once_by="transaction_id",
        )
        .withColumn("touch", recent_touch)
        .select(
            *payments_df.columns, "touch.notified_at", "touch.reason", "touch.channel"
        )
    )


def response_by_streak(
    spark: SparkSession, source: Source, *, within: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Compute the transaction response rate by position in a user's consecutive notifications."""
    bank = Bank.open(spark, source)
    sends_df = bank.where(F.isnotnull("reason"), "notifications").sends()
    # Sends with the same next transaction form a streak. Only the last send can get a response.
    streaks_df = (
        add_next_event_time(sends_df, bank.transactions, bank.hot_users)
        .groupBy("user_id", "next_at")
        .agg(F.count("*").alias("length"), F.max("created_date").alias("last_sent"))
    )
    has_response = F.col("next_at") <= F.col("last_sent") + within
    # Window partitions stay small: a user with n sends has fewer than sqrt(2n) distinct lengths.
    is_longest = F.col("length") == F.max("length").over(Window.partitionBy("user_id"))
    user_lengths_df = (
        streaks_df.groupBy("user_id", "length")
        .agg(F.count("*").alias("streaks"), F.count_if(has_response).alias("answered"))
        .withColumn("users", is_longest.cast("long"))
    )
    aggregations = dict.fromkeys(["streaks", "answered", "users"], F.sum)
    length_totals_df = merge_totals(user_lengths_df, aggregations, ["length"])
    is_last_send = F.col("streak_position") == F.col("length")
    return (
        explode_range(length_totals_df, F.col("length"), "streak_position")
        .groupBy("streak_position")
        .agg(
            F.sum("streaks").alias("nb_sent"),
            F.sum("users").alias("nb_users"),
            sum_or_zero(F.when(is_last_send, F.col("answered"))).alias("nb_answered"),
        )
        .withColumn("response_rate", ratio("nb_answered", "nb_sent"))
    )
