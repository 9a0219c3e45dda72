"""User profiles: demographics, tenure and banking activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import COMPLETED, generation
from ledgerpulse.functions.dates import days_between, month_start
from ledgerpulse.functions.numbers import flag, ratio
from ledgerpulse.operators.skew import HotKeys, join_lookup
from ledgerpulse.operators.totals import BY_USER, merge_totals
from ledgerpulse.settings import DEFAULT_DATES

ACTIVITY_TOTALS = {
    "first_action_at": F.min,
    "last_action_at": F.max,
    "nb_transactions": F.sum,
    "completed_amount": F.sum,
    "nb_amounts": F.sum,
}


def attach_devices(
    df: DataFrame, devices: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the user's `devices_type` to users or transactions; null without a device."""
    joined = join_lookup(df, devices.select("user_id", "devices_type"), hot)
    return joined.select(*df.columns, "devices_type")


def activity_contributions() -> dict[str, Column]:
    """Return expressions for one transaction's contribution to the `ACTIVITY_TOTALS`."""
    return {
        "first_action_at": F.col("created_date"),
        "last_action_at": F.col("created_date"),
        "nb_transactions": F.lit(1),
        "completed_amount": F.col("amount_usd"),
        "nb_amounts": flag(F.col("amount_usd").isNotNull()),
    }


def build_activity_partials(
    transactions: DataFrame, state: str = COMPLETED
) -> DataFrame:
    """Filter to transactions in `state` and add their `activity_contributions`."""
    return transactions.where(F.col("transactions_state") == state).withColumns(
        activity_contributions()
    )


def activity_measures() -> dict[str, Column]:
    """Derive the first and last dates, count and mean amount from merged `ACTIVITY_TOTALS`."""
    return {
        "first_action_date": F.to_date("first_action_at"),
        "last_action_date": F.to_date("last_action_at"),
        "nb_transactions": F.col("nb_transactions"),
        "avg_amount_usd_completed": ratio("completed_amount", "nb_amounts"),
    }


def summarize_activity(
    transactions: DataFrame, state: str = COMPLETED, by: Sequence[str] = BY_USER
) -> DataFrame:
    """Compute the `activity_measures` for every user with a transaction in `state`."""
    totals = merge_totals(
        build_activity_partials(transactions, state), ACTIVITY_TOTALS, by
    )
    return totals.select(
        *by, *(expr.alias(name) for name, expr in activity_measures().items())
    )


def count_notifications(notifications: DataFrame) -> DataFrame:
    """Count the notifications sent to each notified user."""
    return notifications.groupBy("user_id").agg(F.count("*").alias("notif_count"))


def add_signup_cohort(users: DataFrame) -> DataFrame:
    """Add the sign-up day, `subscription_date`, and the first day of its month, `cohort`."""
    return users.withColumns(
        {
            "subscription_date": F.to_date("created_date"),
            "cohort": month_start("created_date"),
        }
    )


def age_generation(
    users: DataFrame, age_year: int = DEFAULT_DATES.age_year
) -> DataFrame:
    """Add the `age` reached in `age_year` and the name of the user's `generation`."""
    birth_year = F.col("birth_year")
    return users.withColumns(
        {"age": age_year - birth_year, "generation": generation(birth_year)}
    )


def tenure_measures() -> dict[str, Column]:
    """Return the signed days from sign-up to the first and last completed transactions."""
    return {
        "days_sub_first": days_between("subscription_date", "first_action_date"),
        "days_sub_last": days_between("subscription_date", "last_action_date"),
    }


def tenure(
    users: DataFrame, activity: DataFrame, by: Sequence[str] = BY_USER
) -> DataFrame:
    """Add cohort, activity and tenure to every user. Metrics are null, not 0, if never active."""
    return (
        add_signup_cohort(users)
        .join(activity, list(by), "left")
        .withColumns(tenure_measures())
    )


def build_user_profile(
    users: DataFrame, payments: DataFrame, notifications: DataFrame, age_year: int
) -> DataFrame:
    """Combine each user's demographics, `payments` summary, `tenure` and notification count."""
    profile = tenure(age_generation(users, age_year), payments)
    return profile.join(count_notifications(notifications), "user_id", "left")
