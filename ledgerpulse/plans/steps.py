"""One query per intermediate model result, for tracing how a published metric was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import elapsed_hours
from ledgerpulse.operators import churn, engagement, profile, scoring, spend, timeline
from ledgerpulse.operators.scoring import SCORE_COMPONENTS
from ledgerpulse.plans.customers import Customers
from ledgerpulse.plans.models import KPI_FEATURES
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source


def tag_cross_border(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed transactions with a known country, flagged as domestic or international."""
    return Customers(spark, source).tagged.select(
        "transaction_id",
        "user_id",
        "created_date",
        "ea_merchant_country",
        "country",
        "is_international",
        "amount_usd",
        "international_amount",
        "national_amount",
    )


def foreign_country_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct foreign countries in which each user has made a payment."""
    return spend.count_foreign_countries(Customers(spark, source).payments_by_country())


def activity_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first date, last date, count and mean amount of completed transactions by user."""
    return profile.summarize_activity(Bank.open(spark, source).transactions)


def notification_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the notifications sent to each user."""
    return profile.count_notifications(Bank.open(spark, source).notifications)


def signup_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's sign-up date and monthly cohort."""
    users = profile.add_signup_cohort(Bank.open(spark, source).users)
    return users.select("user_id", "subscription_date", "cohort")


def age_generation(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Return each user's age and generation."""
    users = profile.age_generation(Bank.open(spark, source).users, dates.age_year)
    return users.select("user_id", "age", "generation")


def tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days from each user's sign-up to their first and last completed transactions."""
    users = Customers(spark, source).tenure
    return users.select(
        "user_id", "subscription_date", "days_sub_first", "days_sub_last"
    )


def _load_paired_events(spark: SparkSession, source: Source) -> DataFrame:
    customers = Customers(spark, source)
    return timeline.previous_event(customers.timeline, customers.bank.hot_users)


def previous_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event with its rank, previous event, and gap in boundary and elapsed hours."""
    gaps = timeline.add_event_gaps(_load_paired_events(spark, source))
    return gaps.withColumn(
        "elapsed_hours", elapsed_hours("created_date_1", "created_date")
    )


def event_gaps(
    spark: SparkSession, source: Source, *, mode: str = "boundary"
) -> DataFrame:
    """Return each event with the hours since the previous event."""
    gaps = timeline.add_event_gaps(_load_paired_events(spark, source), mode)
    return gaps.select(*timeline.EVENT_COLUMNS, "hours_since_last_activity")


def label_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Label each event's transition from the previous event and flag consecutive notifications."""
    labelled = timeline.label_transitions(
        timeline.add_event_gaps(_load_paired_events(spark, source))
    )
    return labelled.select(
        *timeline.EVENT_COLUMNS,
        "hours_since_last_activity",
        "description",
        "consecutive_notification",
    )


def activity_cadence(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's inactivity threshold and mean gap between user actions, in days."""
    return Customers(spark, source).cadence


def gap_quintiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each user's activity gaps by quintile; the churn threshold uses only the fourth."""
    return churn.summarize_gap_buckets(Customers(spark, source).gaps)


def recency(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Return the days since each user's last completed transaction."""
    users = churn.add_recency(Customers(spark, source).tenure, dates.as_of)
    return users.select("user_id", "last_action_date", "days_since_last_transaction")


def churn_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date on which each user exceeds their inactivity threshold."""
    customers = Customers(spark, source)
    users = customers.with_churn(customers.tenure)
    return users.select("user_id", "last_action_date", "churned_date")


def churn_status(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Return each user's churn flag as of the cutoff date and time from sign-up to churn."""
    customers = Customers(spark, source, dates)
    users = customers.with_churn(customers.tenure)
    return users.select("user_id", "month_when_churned", "day_when_churned", "churned")


def notification_fatigue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's total and consecutive notification counts and fatigue score."""
    scored = engagement.add_notification_fatigue(Customers(spark, source).behaviour)
    return scored.select(
        "user_id", "nb_notifications", "notification_pairs", "consecutive_notification"
    )


def notification_response(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's mean hours from a notification to a directly following transaction."""
    responses = engagement.notification_response(Customers(spark, source).behaviour)
    return responses.select("user_id", "time_between_transaction_notif")


def notification_receptiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's response time, mean activity gap, and the band for their difference."""
    responses = engagement.notification_response(Customers(spark, source).behaviour)
    return engagement.notification_receptiveness(responses).select(
        "user_id",
        "time_between_transaction_notif",
        "avg_time_between_transaction",
        "receptive_notif_in_hours",
    )


def plan_score(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's plan tier."""
    users = engagement.plan_score(Bank.open(spark, source).users)
    return users.select("user_id", "plan", "type_of_card")


def transaction_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's completed transactions per day, from sign-up to their latest one."""
    users = engagement.add_transaction_frequency(Customers(spark, source).tenure)
    return users.select(
        "user_id", "nb_transactions", "life_time_in_days", "nb_trans_life_time"
    )


def feature_moments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute population statistics for the seven engagement features."""
    return scoring.feature_moments(Customers(spark, source).kpis(), KPI_FEATURES)


def standardize_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's four standardized score components and their sum."""
    components = scoring.add_raw_engagement_score(
        Customers(spark, source).score_inputs()
    )
    non_null_users = components.where(F.col("user_id").isNotNull())
    return non_null_users.select("user_id", *SCORE_COMPONENTS.values(), "raw_score")


def min_max_scale(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's raw score and its value min-max scaled to 0-100."""
    return (
        Customers(spark, source)
        .scores()
        .select("user_id", "raw_score", "engagement_score")
    )
