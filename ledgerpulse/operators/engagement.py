"""Per-user engagement features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.functions import bands
from ledgerpulse.functions.dates import hour_boundaries, month_start
from ledgerpulse.functions.numbers import flag, ratio, rounded_quotient
from ledgerpulse.operators.churn import compute_activity_cadence
from ledgerpulse.operators.instants import event_instants
from ledgerpulse.operators.sequences import combine_splits_by_user
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.operators.totals import BY_USER

# A pair is two consecutive notifications; a response is a transaction right after a notification.
REACTION_COUNTS = (
    "nb_notifications",
    "notification_pairs",
    "nb_responses",
    "response_hours",
)


def notification_pairs() -> Column:
    """Count the notification pairs ending at each instant in the output of `look_back`."""
    return flag(F.col("after_notification")) * F.col("notifications")


def build_behaviour_partials(
    timeline: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Build rows like those of `activity_gaps`, with partial sums of the `REACTION_COUNTS`."""

    def compute_partials(instants: DataFrame) -> DataFrame:
        delay = hour_boundaries("notified_at", "created_date")
        transactions = F.col("transactions")
        return instants.select(
            "user_id",
            month_start("created_date").alias("month"),
            hour_boundaries("acted_at", "created_date").alias("gap_hours"),
            F.col("actions").alias("copies"),
            F.col("notifications").alias("nb_notifications"),
            notification_pairs().alias("notification_pairs"),
            F.when(F.isnotnull("notified_at"), transactions).alias("nb_responses"),
            (delay * transactions).alias("response_hours"),
        )

    aggregations = dict.fromkeys(["copies", *REACTION_COUNTS], F.sum)
    hot = hot or HotKeys.of(timeline)
    return combine_splits_by_user(
        event_instants(timeline, hot).both(compute_partials), aggregations, hot
    )


def aggregate_user_behaviour(
    partials: DataFrame, by: Sequence[str] = BY_USER
) -> DataFrame:
    """Aggregate `build_behaviour_partials` rows into each user's cadence and `REACTION_COUNTS`."""
    return compute_activity_cadence(partials, by, also_sum=REACTION_COUNTS)


def add_notification_fatigue(behaviour: DataFrame) -> DataFrame:
    """Add `consecutive_notification`, a fatigue score based on the user's `notification_pairs`."""
    score = bands.fatigue_score(F.col("notification_pairs"))
    return behaviour.withColumn("consecutive_notification", score)


def notification_response(behaviour: DataFrame) -> DataFrame:
    """Add the mean hours to respond, `time_between_transaction_notif`; null without a response."""
    mean_response_hours = ratio("response_hours", "nb_responses")
    return behaviour.withColumn("time_between_transaction_notif", mean_response_hours)


def notification_receptiveness(
    responses: DataFrame, near: float = bands.NEAR_HOURS, far: float = bands.FAR_HOURS
) -> DataFrame:
    """Add the user's mean gap in hours, and a band for that gap minus their mean response time."""
    mean_gap_hours = F.col("avg_day_between_transaction") * 24
    hours_earlier = mean_gap_hours - F.col("time_between_transaction_notif")
    return responses.withColumns(
        {
            "avg_time_between_transaction": mean_gap_hours,
            "receptive_notif_in_hours": bands.receptiveness_band(
                hours_earlier, near, far
            ),
        }
    )


def plan_score(
    profile: DataFrame, tiers: Mapping[str, int] = bands.PLAN_TIERS
) -> DataFrame:
    """Add `type_of_card`, the tier of the user's plan."""
    return profile.withColumn("type_of_card", bands.plan_tier(F.col("plan"), tiers))


def add_transaction_frequency(profile: DataFrame) -> DataFrame:
    """Add the lifetime in days (sign-up to last transaction) and the mean transactions per day."""
    lifetime_days = F.col("days_sub_last")
    return profile.withColumns(
        {
            "life_time_in_days": lifetime_days,
            "nb_trans_life_time": rounded_quotient(
                F.col("nb_transactions"), lifetime_days
            ),
        }
    )


def build_engagement_features(
    behaviour: DataFrame, profile: DataFrame, by: Sequence[str] = BY_USER
) -> DataFrame:
    """Join the output of `aggregate_user_behaviour` to the profile and add engagement features."""
    scored = notification_receptiveness(
        notification_response(add_notification_fatigue(behaviour))
    )
    return add_transaction_frequency(plan_score(scored.join(profile, list(by), "left")))
