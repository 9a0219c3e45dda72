"""Markov chain multi-touch attribution for notification reasons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import flag, ratio
from ledgerpulse.operators.chains import compute_removal_probabilities
from ledgerpulse.operators.sequences import (
    add_next_event_time,
    compute_running_totals,
    slice_by_time,
)
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.workspace import materialize

START = "start"
CONVERTED = "converted"
LOST = "lost"


def _reason_to_state(reason_col: str) -> Column:
    """Map a reason to a state, prefixed to avoid collisions with `START`, `CONVERTED` or `LOST`."""
    return F.concat(F.lit("reason:"), reason_col)


def compute_transition_probabilities(
    touchpoints: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute the probability (`chance`) of each `origin` to `target` transition over all journeys.

    A journey is a user's touchpoints with the same `next_at`. It ends in `LOST` if that is null.
    """

    def build_transitions(df: DataFrame) -> DataFrame:
        order_cols = ["created_date", "reason"]
        with_struct = df.withColumn("before", F.struct(*order_cols, "next_at"))
        is_same_journey = F.isnotnull("before") & F.col("before.next_at").eqNullSafe(
            F.col("next_at")
        )
        return compute_running_totals(
            with_struct, {"before": F.max}, order_cols, exclusive=True
        ).select(
            F.when(is_same_journey, _reason_to_state("before.reason"))
            .otherwise(START)
            .alias("origin"),
            _reason_to_state("reason").alias("target"),
            F.when(F.isnull("next_at"), LOST).otherwise(CONVERTED).alias("end"),
        )

    def build_delta(origin_col: str, target_col: str, count: Column) -> Column:
        endpoints = F.col(origin_col).alias("origin"), F.col(target_col).alias("target")
        return F.struct(*endpoints, count.alias("count"))

    # Count a terminal transition for every touchpoint; the next one in the journey cancels it.
    count = F.col("count")
    transition_deltas = F.array(
        build_delta("origin", "target", count),
        build_delta("target", "end", count),
        build_delta("origin", "end", -count * flag(F.col("origin") != START)),
    )
    transitions = (
        hot_keys.split(touchpoints)
        .hot_only(slice_by_time)
        .both(build_transitions)
        .union()
    )
    probability = ratio(count, F.sum(count).over(Window.partitionBy("origin")))
    return (
        transitions.groupBy("origin", "target", "end")
        .count()
        .select(F.inline(transition_deltas))
        .groupBy("origin", "target")
        .agg(F.sum(count).alias("count"))
        .where(count > 0)
        .select("origin", "target", probability.alias("chance"))
    )


def notification_removal_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each reason's removal effect: the share of conversions lost if journeys ended there.

    A user's notifications up to their next completed transaction form a converted journey.
    Notifications after their last completed transaction form a lost journey.
    """
    bank = Bank.open(spark, source)
    notifications = bank.sends("reason").dropna(subset="reason")
    touchpoints = materialize(
        add_next_event_time(notifications, bank.activity, bank.hot_users)
    )
    probabilities = compute_removal_probabilities(
        compute_transition_probabilities(touchpoints, bank.hot_users), START, CONVERTED
    )
    return (
        touchpoints.groupBy("reason")
        .agg(F.count_distinct(F.struct("user_id", "next_at")).alias("nb_journeys"))
        .join(probabilities, _reason_to_state("reason") == F.col("state"))
        .select(
            "reason",
            "nb_journeys",
            F.col("with_it").alias("base_probability"),
            F.col("without_it").alias("removed_probability"),
            (1 - ratio("without_it", "with_it")).alias("removal_effect"),
        )
    )
