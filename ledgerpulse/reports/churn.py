"""Churn reports: rates by segment, survival curves, reactivations and rule backtesting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import COMPLETED
from ledgerpulse.functions.dates import HOUR_MODES, days_between, timestamp_ntz_literal
from ledgerpulse.functions.numbers import ratio
from ledgerpulse.operators import churn
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.profile import age_generation
from ledgerpulse.operators.ranking import add_cumulative_counts, median
from ledgerpulse.operators.timeline import build_timeline
from ledgerpulse.plans.customers import Customers
from ledgerpulse.reports.segments import SEGMENT_COLUMNS, explode_segments
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source

STATE_FILTERS = {"all": None, "completed": (COMPLETED,)}
CHURN_DIMENSIONS = (
    "country",
    "generation",
    "plan",
    "devices_type",
    "user_settings_crypto_unlocked",
    "attributes_notifications_marketing_push",
    "attributes_notifications_marketing_email",
)


def churn_under_options(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each user's churn for every combination of transaction state filter and hour mode."""
    customers = Customers(spark, source, dates)
    bank = customers.bank

    def compute_cadence(state_filter: str) -> DataFrame:
        states = STATE_FILTERS[state_filter]
        timeline = build_timeline(
            bank.users, bank.transactions, bank.notifications, states
        )
        gaps = churn.activity_gaps(timeline, list(HOUR_MODES), bank.hot_users)
        cadence = churn.compute_activity_cadence(gaps, ["user_id", "hour_mode"])
        return cadence.withColumn("state_filter", F.lit(state_filter))

    variants = union_all(map(compute_cadence, STATE_FILTERS)).join(
        customers.tenure, "user_id"
    )
    return churn.assess_churn(variants, dates.as_of, dates.cutoff).select(
        "user_id",
        "state_filter",
        "hour_mode",
        "_80th_percentile",
        "avg_day_between_transaction",
        "churned_date",
        "churned",
    )


def churn_by_segment(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Compute churn rate and median days to churn by each of `CHURN_DIMENSIONS` and overall."""
    customers = Customers(spark, source, dates)
    users = customers.with_churn(
        customers.with_devices(age_generation(customers.tenure))
    )
    dimensions = {name: F.col(name) for name in CHURN_DIMENSIONS} | {"all": F.lit(None)}
    aggregations = {
        "nb_users": F.count("*"),
        "churned_users": F.sum("churned"),
        "never_active_users": F.count_if(F.isnull("last_action_date")),
    }
    counts_by_day = (
        users.select(
            explode_segments(dimensions),
            "day_when_churned",
            "churned",
            "last_action_date",
        )
        .groupBy(*SEGMENT_COLUMNS, "day_when_churned")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return (
        add_cumulative_counts(
            counts_by_day, SEGMENT_COLUMNS, ["day_when_churned"], weight="churned_users"
        )
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            ratio(F.sum("churned_users"), F.sum("nb_users")).alias("churn_rate"),
            median("day_when_churned", "churned_users").alias("median_days_to_churn"),
        )
    )


def churn_survival(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Compute Kaplan-Meier survival curves by plan, censoring non-churned users at the cutoff."""
    customers = Customers(spark, source, dates)
    observed_days = days_between("subscription_date", F.lit(dates.cutoff))
    duration_counts = (
        customers.with_churn(customers.tenure)
        .where(F.isnotnull("churned_date") & (observed_days >= 0))
        .withColumn("duration_days", F.coalesce("day_when_churned", observed_days))
        .where(F.col("duration_days") >= 0)
        .groupBy("plan", "duration_days")
        .agg(F.count("*").alias("count"), F.sum("churned").alias("churned_users"))
    )
    at_risk = F.col("total") - F.col("below")
    churned = F.col("churned_users")
    cumulative_window = Window.partitionBy("plan").orderBy("duration_days")
    return add_cumulative_counts(duration_counts, ["plan"], ["duration_days"]).select(
        "plan",
        "duration_days",
        at_risk.alias("at_risk"),
        churned,
        (F.col("count") - churned).alias("censored_users"),
        F.product(1 - churned / at_risk).over(cumulative_window).alias("survival"),
    )


def churn_comebacks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reactivation after an inactivity gap longer than the user's churn threshold.

    Notifications are counted from the day after the last active day through the return date.
    """
    customers = Customers(spark, source)
    bank = customers.bank
    day = F.to_date("created_date").alias("day")
    user_days = (
        bank.activity.select("user_id", day, F.lit(True).alias("active"))
        .union(bank.notifications.select("user_id", day, F.lit(False)).dropna())
        .groupBy("user_id", "day")
        .agg(
            F.max("active").alias("active"), F.count_if(~F.col("active")).alias("sent")
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    inactivity_gaps = (
        user_days.withColumn("sent", F.sum("sent").over(user_window))
        .where("active")
        .select(
            "user_id",
            F.lag("day").over(user_window).alias("left_date"),
            F.col("day").alias("return_date"),
            (F.col("sent") - F.lag("sent").over(user_window)).alias("nb_notifications"),
        )
        .withColumn("days_away", days_between("left_date", "return_date"))
    )
    thresholds = customers.with_churn(customers.tenure).select(
        "user_id",
        days_between("last_action_date", "churned_date").alias("threshold_days"),
    )
    days_away = F.col("days_away")
    return (
        inactivity_gaps.join(thresholds, "user_id")
        .where((days_away > 1) & (days_away > F.col("threshold_days")))
        .select(
            "user_id",
            "left_date",
            "return_date",
            days_away,
            "threshold_days",
            "nb_notifications",
        )
    )


def churn_rule_backtest(
    spark: SparkSession,
    source: Source,
    *,
    decision_date: date = date(2019, 2, 15),
    inactivity_thresholds: Sequence[int] = (30, 60, 90),
) -> DataFrame:
    """Backtest the per-user churn rule and fixed thresholds of inactive days.

    The rules use only data from before `decision_date`. The ground truth is that a user has churned
    if they complete no transaction on or after that date.
    """
    bank = Bank.open(spark, source)
    snapshot = Customers(
        spark, bank.before(decision_date), ReportingDates(decision_date, decision_date)
    )
    returning_users = (
        bank.activity.where(
            F.col("created_date") >= timestamp_ntz_literal(decision_date)
        )
        .select("user_id", F.lit(True).alias("returned"))
        .distinct()
    )
    users = snapshot.with_churn(snapshot.tenure.dropna(subset="last_action_date"))
    rules = {"personal": F.col("churned") == 1}
    rules |= {
        f"days_{days}": F.col("days_since_last_transaction") >= days
        for days in inactivity_thresholds
    }
    actual_churn = F.isnull("returned")
    confusion_matrices = (
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(predicted_churn & actual_churn).alias("true_positives"),
            F.count_if(predicted_churn & ~actual_churn).alias("false_positives"),
            F.count_if(~predicted_churn & actual_churn).alias("false_negatives"),
            F.count_if(~predicted_churn & ~actual_churn).alias("true_negatives"),
        )
        for name, predicted_churn in rules.items()
    )
    true_positives = F.col("true_positives")
    return (
        users.join(returning_users, "user_id", "left")
        .agg(F.array(*confusion_matrices).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn(
            "precision_rate",
            ratio(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "recall_rate",
            ratio(true_positives, true_positives + F.col("false_negatives")),
        )
    )
