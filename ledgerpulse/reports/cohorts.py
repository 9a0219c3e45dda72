"""Retention, churn and activation reports by monthly sign-up cohort."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import hour_boundaries, month_boundaries, month_start
from ledgerpulse.functions.numbers import ratio
from ledgerpulse.operators.profile import add_signup_cohort
from ledgerpulse.operators.ranking import add_cumulative_counts, median
from ledgerpulse.operators.skew import join_lookup
from ledgerpulse.operators.spend import is_abroad
from ledgerpulse.plans.customers import Customers
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source

COHORT_MONTH_KEY = ["cohort", "month_number"]
FUNNEL_STEPS = ("signed_up", "topped_up", "paid_by_card", "paid_abroad")


def _explode_cohort_months(cohorts: DataFrame, as_of: date) -> DataFrame:
    """Repeat each cohort's row for every `month_number` from 0 through the as-of month."""
    age_months = month_boundaries("cohort", F.lit(as_of))
    return cohorts.where(age_months >= 0).withColumn(
        "month_number", F.explode(F.sequence(F.lit(0), age_months))
    )


def cohort_retention(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Build the retention triangle: the share of each cohort transacting by month since sign-up."""
    bank = Bank.open(spark, source)
    cohort_users = add_signup_cohort(bank.users).where(F.isnotnull("cohort"))
    cohort_sizes = cohort_users.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active_counts = (
        bank.activity.select("user_id", month_start("created_date").alias("month"))
        .distinct()
        .join(cohort_users, "user_id")
        .groupBy("cohort", month_boundaries("cohort", "month").alias("month_number"))
        .agg(F.count("*").alias("active_users"))
    )
    return (
        _explode_cohort_months(cohort_sizes, dates.as_of)
        .join(active_counts, COHORT_MONTH_KEY, "left")
        .fillna({"active_users": 0})
        .withColumn("retention", ratio("active_users", "cohort_size"))
    )


def cohort_churn_curve(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Compute each cohort's churned users and remaining share by month since sign-up."""
    customers = Customers(spark, source, dates)
    # Churn dated before the sign-up month is attributed to month 0.
    clamped_churn_month = F.when(
        F.col("churned") == 1, F.greatest("month_when_churned", F.lit(0))
    )
    churn_counts = (
        customers.with_churn(customers.tenure)
        .groupBy("cohort", clamped_churn_month.alias("churn_month"))
        .count()
    )

    def count_users(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    churn_month = F.col("churn_month")
    month_number = F.col("month_number")
    cohort_size = F.col("cohort_size")
    return (
        _explode_cohort_months(churn_counts, dates.as_of)
        .groupBy(*COHORT_MONTH_KEY)
        .agg(
            F.sum("count").alias("cohort_size"),
            count_users(churn_month == month_number).alias("churned_users"),
            count_users(churn_month <= month_number).alias("cumulative_churned"),
        )
        .withColumn(
            "remaining_share",
            ratio(cohort_size - F.col("cumulative_churned"), cohort_size),
        )
    )


def activation_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Build each cohort's funnel: sign-up, first top-up, first card payment and first use abroad.

    Steps must occur in order, and a user who misses one is excluded from later steps. The first
    card payment can also count as the first use abroad.
    """
    customers = Customers(spark, source)
    bank = customers.bank
    event_time = F.col("created_date")
    transaction_type = F.col("transactions_type")

    def get_first_event(
        events: DataFrame, previous_step: DataFrame, condition: Column, step: str
    ) -> DataFrame:
        joined = join_lookup(
            events.select("user_id", event_time),
            previous_step,
            bank.hot_spenders,
            "inner",
        )
        return (
            joined.where(condition)
            .groupBy("user_id")
            .agg(F.min(event_time).alias(step))
        )

    signups = bank.users.where(event_time.isNotNull()).select(
        "user_id", event_time.alias("signed_up")
    )
    topups, payments = (
        bank.activity.where(transaction_type == name)
        for name in ("TOPUP", "CARD_PAYMENT")
    )
    first_topups = get_first_event(
        topups, signups, event_time >= F.col("signed_up"), "topped_up"
    )
    first_card_payments = get_first_event(
        payments, first_topups, event_time > F.col("topped_up"), "paid_by_card"
    )
    foreign_payments = customers.tagged.where(is_abroad())
    first_foreign_payments = get_first_event(
        foreign_payments,
        first_card_payments,
        event_time >= F.col("paid_by_card"),
        "paid_abroad",
    )

    user_funnel = signups
    for step in (first_topups, first_card_payments, first_foreign_payments):
        user_funnel = user_funnel.join(step, "user_id", "left")
    counts_by_wait = user_funnel.groupBy(
        month_start("signed_up").alias("cohort"),
        hour_boundaries("signed_up", "topped_up").alias("wait"),
    ).agg(*(F.count(step).alias(step) for step in FUNNEL_STEPS))
    return (
        add_cumulative_counts(counts_by_wait, ["cohort"], ["wait"], weight="topped_up")
        .groupBy("cohort")
        .agg(
            *(F.sum(step).alias(step) for step in FUNNEL_STEPS),
            median("wait", "topped_up").alias("median_hours_to_topup"),
        )
    )
