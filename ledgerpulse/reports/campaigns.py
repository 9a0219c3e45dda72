"""Contact lists and control groups for retention campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import days_between
from ledgerpulse.functions.numbers import integer_divide
from ledgerpulse.operators.ranking import add_cumulative_counts, number_rows
from ledgerpulse.plans.customers import Customers
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Source
from ledgerpulse.sources.tables import store
from ledgerpulse.sources.workspace import materialize, resolve_output_folder

STRATUM_COLUMNS = ("country", "plan")
# Each stratum is ranked in 4096 bins, keyed by the leading bits of the 64-bit user hash.
HASH_BIN_BITS = 12


def at_risk_users(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    dates: ReportingDates = DEFAULT_DATES,
    days_ahead: int = 14,
) -> DataFrame:
    """Write non-churned users whose churn date has passed or is within `days_ahead` days.

    Users are ranked by spend, highest first. `channel` is the marketing channel the user has opted
    in to, if any, with push preferred over email.
    """
    customers = Customers(spark, source, dates)
    days_left = days_between(F.lit(dates.as_of), "churned_date")
    channel = F.when(
        F.col("attributes_notifications_marketing_push") == 1, "PUSH"
    ).when(F.col("attributes_notifications_marketing_email") == 1, "EMAIL")
    last_notified = customers.bank.notifications.groupBy("user_id").agg(
        F.max("created_date").alias("last_notified_at")
    )
    contacts = (
        customers.with_churn(customers.profile)
        .where((F.col("churned") == 0) & (days_left <= days_ahead))
        .join(last_notified, "user_id", "left")
        .select(
            "user_id",
            "churned_date",
            days_left.alias("days_left"),
            "global_amount",
            channel.alias("channel"),
            "last_notified_at",
        )
    )
    ranked = number_rows(
        contacts, [F.desc_nulls_last("global_amount"), "user_id"], "priority"
    )
    return store(ranked, resolve_output_folder(spark, output, "at-risk-users"))


def assign_control_group(
    users: DataFrame, one_in_n: int = 10, seed: int = 42
) -> DataFrame:
    """Flag exactly 1/`one_in_n` of the users in each stratum, rounded up, as `in_control`.

    Users with the lowest hash of the seed and user ID are selected, so the sample is deterministic
    regardless of row order or task retries.
    """
    user_hash = F.xxhash64(F.lit(seed), "user_id")
    hashed_users = users.select(
        "user_id", *STRATUM_COLUMNS, user_hash.alias("lot"), F.lit(1).alias("count")
    )
    ranked = add_cumulative_counts(
        hashed_users,
        STRATUM_COLUMNS,
        ["lot", "user_id"],
        F.shiftright("lot", 64 - HASH_BIN_BITS),
    )
    control_size = integer_divide(F.col("total") + (one_in_n - 1), one_in_n)
    return ranked.select(
        "user_id",
        *STRATUM_COLUMNS,
        F.col("total").alias("stratum_size"),
        control_size.alias("control_size"),
        (F.col("below") < control_size).alias("in_control"),
    )


def control_group_sample(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    dates: ReportingDates = DEFAULT_DATES,
    seed: int = 42,
) -> DataFrame:
    """Write non-churned users with a reproducible 10% control group per country and plan."""
    customers = Customers(spark, source, dates)
    non_churned = customers.with_churn(customers.tenure).where(F.col("churned") == 0)
    candidates = materialize(non_churned.select("user_id", *STRATUM_COLUMNS))
    output_folder = resolve_output_folder(spark, output, "control-group")
    return store(assign_control_group(candidates, seed=seed), output_folder)
