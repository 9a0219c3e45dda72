"""Incremental lift of randomised campaigns over their holdout groups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import is_completed
from ledgerpulse.functions.numbers import ratio
from ledgerpulse.operators.sequences import join_totals_as_of
from ledgerpulse.operators.skew import join_lookup
from ledgerpulse.sources.bank import Bank, Source

SENT, HELD_OUT = "SENT", "HELD_OUT"
# Z-scores for the 95% confidence interval and the sample ratio mismatch check.
CONFIDENCE_Z_SCORE = 1.96
BALANCE_Z_THRESHOLD = 3


def build_campaign_trials(bank: Bank, attribution_window: timedelta) -> DataFrame:
    """Return distinct valid assignments with `payments` and `amount` in the attribution window."""
    hot_keys = bank.hot_among("campaign_assignments", "campaign_transactions")
    assignments = bank.table("campaign_assignments").withColumnRenamed(
        "assigned_at", "created_date"
    )
    valid_assignments = assignments.where(F.col("arm").isin(SENT, HELD_OUT)).dropna(
        subset="created_date"
    )
    trials = join_lookup(
        valid_assignments.distinct(),
        bank.users.select("user_id"),
        hot_keys,
        "left_semi",
    )

    def build_delta(event_time: Column, sign: int) -> Column:
        amount = (sign * F.col("amount_usd")).alias("amount")
        return F.struct(
            event_time.alias("created_date"), F.lit(sign).alias("payments"), amount
        )

    # A payment at time t is attributed to assignments in [t - attribution_window, t).
    event_time = F.col("created_date")
    payments = bank.table("campaign_transactions").where(is_completed()).distinct()
    deltas = payments.select(
        "user_id",
        F.inline(
            F.array(
                build_delta(event_time - attribution_window, 1),
                build_delta(event_time, -1),
            )
        ),
    )
    return join_totals_as_of(
        trials, deltas, {"payments": F.sum, "amount": F.sum}, hot_keys
    )


def campaign_readout(
    spark: SparkSession,
    source: Source,
    *,
    attribution_window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute each campaign's response rate by arm, lift, margin of error and incremental spend.

    `is_balanced` is false on a sample ratio mismatch, where the arm sizes differ by more than
    expected from a random 50/50 split.
    """

    def aggregate_arm(arm: str) -> Column:
        in_arm = F.col("arm") == arm
        trial_count = F.count_if(in_arm)
        return F.struct(
            trial_count.alias("trials"),
            ratio(F.count_if(in_arm & (F.col("payments") > 0)), trial_count).alias(
                "rate"
            ),
            ratio(F.sum(F.when(in_arm, F.zeroifnull("amount"))), trial_count).alias(
                "spend"
            ),
        )

    treatment, control = F.col("sent"), F.col("held")
    variance = sum(
        ratio(arm.rate * (1 - arm.rate), arm.trials) for arm in (treatment, control)
    )
    size_diff = (treatment.trials - control.trials).cast("decimal(19, 0)")
    return (
        build_campaign_trials(Bank.open(spark, source), attribution_window)
        .groupBy("campaign")
        .agg(aggregate_arm(SENT).alias("sent"), aggregate_arm(HELD_OUT).alias("held"))
        .select(
            "campaign",
            treatment.trials.alias("nb_sent"),
            control.trials.alias("nb_held_out"),
            treatment.rate.alias("sent_rate"),
            control.rate.alias("held_out_rate"),
            (treatment.rate - control.rate).alias("rate_difference"),
            (CONFIDENCE_Z_SCORE * F.sqrt(variance)).alias("margin_95"),
            (treatment.trials * (treatment.spend - control.spend)).alias(
                "extra_amount"
            ),
            (
                size_diff * size_diff
                <= BALANCE_Z_THRESHOLD**2 * (treatment.trials + control.trials)
            ).alias("is_balanced"),
        )
    )
