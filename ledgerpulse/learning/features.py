"""Point-in-time user features, computed only from events strictly before the observation time.

Counts are log-transformed so that a corporate account does not dominate a fit. No feature is null.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import plan_tier
from ledgerpulse.functions.dates import TICK, timestamp_ntz_literal
from ledgerpulse.functions.numbers import flag
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.sequences import join_totals_as_of
from ledgerpulse.operators.skew import join_lookup
from ledgerpulse.operators.spend import is_abroad, tag_international_transactions
from ledgerpulse.sources.bank import Bank

RECENT_DAYS = (7, 30, 60)
# Decay time constants, short to long term: a weight falls by a factor of e in this many days.
DECAY_DAYS = (2, 10, 45)
# Weights are computed relative to the end of an era of this many days, to avoid underflow.
ERA_DAYS = 1000


class FeatureSet(NamedTuple):
    """A DataFrame and the names of its feature columns."""

    rows: DataFrame
    features: list[str]


def _build_feature_set(
    df: DataFrame, features: dict[str, Column], keep: Sequence[str]
) -> FeatureSet:
    return FeatureSet(df.withColumns(features).select(*keep, *features), list(features))


def log_count(value: Column | str) -> Column:
    """Return `log1p(value)`, treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def account_features() -> dict[str, Column]:
    """Return settings, marketing consent and contact features for the users table."""
    return {
        "crypto": flag(F.col("user_settings_crypto_unlocked") == 1),
        "push": flag(F.col("attributes_notifications_marketing_push") == 1),
        "email": flag(F.col("attributes_notifications_marketing_email") == 1),
        "log_contacts": log_count("num_contacts"),
    }


def _inactivity_features(
    payments: Column, tenure_days: Column, idle_days: Column
) -> dict[str, Column]:
    """Return features measuring inactivity in days and in payments missed at the usual rate."""
    idle_days = F.greatest(F.coalesce(idle_days, tenure_days), F.lit(0))
    rate = (F.zeroifnull(payments) + 0.5) / (
        F.greatest(tenure_days - idle_days, F.lit(0)) + 7
    )
    return {
        "log_tenure": log_count(tenure_days),
        "log_idle": log_count(idle_days),
        "log_payments": log_count(payments),
        "log_rate": F.log(rate),
        "log_missed": log_count(rate * idle_days),
        "never_paid": flag(payments.isNull()),
    }


def build_daily_features(bank: Bank, snapshot_dates: Sequence[date]) -> FeatureSet:
    """Build one feature row per snapshot `day` and user who signed up before it.

    Also includes `idle_days`, the number of days since the last completed transaction.
    """
    history = bank.before(max(snapshot_dates))
    keys, age = ["user_id", "day"], F.col("age")

    def explode_by_snapshot(events: DataFrame) -> DataFrame:
        exploded = events.withColumn("day", F.explode(F.lit(list(snapshot_dates))))
        return exploded.withColumn("age", F.datediff("day", "created_date")).where(
            age > 0
        )

    tagged = tag_international_transactions(
        history.activity, bank.users, bank.country_code, bank.hot_spenders
    )
    amount = F.col("amount_usd").cast("double")
    payments = explode_by_snapshot(tagged)
    messages = explode_by_snapshot(history.notifications)
    payment_stats = payments.groupBy(*keys).agg(
        F.min(age).alias("idle_days"),
        F.count("*").alias("payments"),
        F.count_if(is_abroad()).alias("abroad"),
        *(F.count_if(age <= days).alias(f"payments_{days}d") for days in RECENT_DAYS),
        F.sum(amount).alias("spend"),
        F.sum(F.when(age <= max(RECENT_DAYS), amount)).alias("recent_spend"),
        F.avg(F.log1p(F.abs(amount))).alias("typical_amount"),
    )
    message_stats = messages.groupBy(*keys).agg(
        F.count("*").alias("messages"), F.count_if(age <= 30).alias("recent_messages")
    )
    log_columns = [f"payments_{days}d" for days in RECENT_DAYS]
    log_columns += ["spend", "recent_spend", "messages", "recent_messages"]
    features = {
        **_inactivity_features(F.col("payments"), age, F.col("idle_days")),
        **{f"log_{name}": log_count(name) for name in log_columns},
        "log_typical_amount": F.zeroifnull("typical_amount"),
        "share_abroad": F.zeroifnull(F.col("abroad") / (F.col("payments") + 3)),
        "log_referrals": log_count("num_referrals"),
        **account_features(),
    }
    joined = (
        explode_by_snapshot(history.users)
        .join(payment_stats, keys, "left")
        .join(message_stats, keys, "left")
    )
    return _build_feature_set(joined, features, keep=[*keys, "idle_days"])


def build_point_in_time_features(
    bank: Bank, observations: DataFrame, until: date
) -> FeatureSet:
    """Add features to `observations`, each a `user_id` and a `created_date` up to `until`.

    Recent activity is measured by exponentially decayed counts. These are running sums of fixed
    per-event weights, so a single pass over a user's history covers all their observations. Each
    era with payments has its own sum, so features are consistent for observations of any age.
    """
    history = bank.before(until)
    event_time = F.col("created_date")

    def days_since(start: Column) -> Column:
        return (event_time - start).cast("long") / timedelta(days=1).total_seconds()

    def build_updates(events: DataFrame, **columns: Column) -> DataFrame:
        aliased = (column.alias(name) for name, column in columns.items())
        return events.select(
            "user_id", (event_time + TICK).alias("created_date"), *aliased
        )

    offset_days = days_since(timestamp_ntz_literal(until))
    event_era = F.floor(-offset_days / ERA_DAYS)
    eras = sorted(
        era for (era,) in history.activity.select(event_era).distinct().collect()
    )

    def decay_exponent(days: int, era: int) -> Column:
        return (offset_days + era * ERA_DAYS) / days

    def decayed_count(days: int) -> Column:
        era_counts = (
            F.exp(F.log(f"fading_{days}d_{era}") - decay_exponent(days, era))
            for era in eras
        )
        return sum(map(F.zeroifnull, era_counts), F.lit(0.0))

    weights = {
        f"fading_{days}d_{era}": F.when(
            event_era == era, F.exp(decay_exponent(days, era))
        )
        for days in DECAY_DAYS
        for era in eras
    }
    updates = union_all(
        [
            build_updates(
                history.activity, payments=F.lit(1), paid_at=event_time, **weights
            ),
            build_updates(
                history.notifications, messages=F.lit(1), notified_at=event_time
            ),
        ]
    )
    aggregations = dict.fromkeys(["payments", "messages", *weights], F.sum)
    aggregations |= {"paid_at": F.max, "notified_at": F.max}

    account_columns = account_features() | {
        "paid_plan": flag(plan_tier(F.col("plan")) > 1)
    }
    accounts = bank.users.withColumns(account_columns).select(
        "user_id", event_time.alias("joined_at"), *account_columns
    )
    with_accounts = join_lookup(observations, accounts, bank.hot_users)
    joined = join_totals_as_of(with_accounts, updates, aggregations, bank.hot_users)
    tenure_days = days_since(F.col("joined_at"))
    idle_days = days_since(F.col("paid_at"))
    features = {
        **_inactivity_features(F.col("payments"), tenure_days, idle_days),
        **{
            f"log_fading_{days}d": log_count(decayed_count(days)) for days in DECAY_DAYS
        },
        "log_messages": log_count("messages"),
        "just_notified": flag(days_since(F.col("notified_at")) <= 1),
        "notified_since_paying": flag(
            F.col("notified_at") > F.coalesce("paid_at", "joined_at")
        ),
        **{name: F.zeroifnull(name) for name in account_columns},
    }
    return _build_feature_set(joined, features, keep=observations.columns)
