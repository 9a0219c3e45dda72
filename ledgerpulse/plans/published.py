"""Jobs that publish a single model or shared model input to the session catalog.

Each job reads the raw tables in `source`, publishes the result under the job's name as a view
(or a table with `materialized="table"`), and returns the published DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators.profile import attach_devices
from ledgerpulse.plans import models
from ledgerpulse.plans.customers import Customers
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import SPEND_TABLES, Bank, Location, Source, read_location
from ledgerpulse.sources.publish import publish
from ledgerpulse.sources.schemas import SAVED_CHURN_SCHEMA, conform_to_schema


def total_timeline(
    spark: SparkSession, source: Source, *, materialized: str = "view"
) -> DataFrame:
    """Publish all sign-up, transaction and notification events, without filtering or cleaning."""
    return publish(Customers(spark, source).timeline, "total_timeline", materialized)


def users_devices(
    spark: SparkSession, source: Source, *, materialized: str = "view"
) -> DataFrame:
    """Publish all users joined with their device type."""
    return publish(
        Customers(spark, source).users_devices, "users_devices", materialized
    )


def transactions_devices(
    spark: SparkSession, source: Source, *, materialized: str = "view"
) -> DataFrame:
    """Publish all transactions joined with the user's device type."""
    bank = Bank.open(spark, source)
    df = attach_devices(bank.transactions, bank.devices, bank.hot_spenders)
    return publish(df, "transactions_devices", materialized)


def ratio_amount(
    spark: SparkSession, source: Source, *, materialized: str = "view"
) -> DataFrame:
    """Publish each user's international, domestic and total completed spend, with both ratios."""
    df = models.ratio_amount(*Bank.open(spark, source).tables(*SPEND_TABLES))
    return publish(df, "ratio_amount", materialized)


def user_dash(
    spark: SparkSession,
    source: Source,
    *,
    dates: ReportingDates = DEFAULT_DATES,
    materialized: str = "view",
) -> DataFrame:
    """Publish user demographics, cohort, activity, international ratio and notification count."""
    return publish(Customers(spark, source, dates).user_dash, "user_dash", materialized)


def churners(
    spark: SparkSession,
    source: Source,
    *,
    dates: ReportingDates = DEFAULT_DATES,
    materialized: str = "view",
) -> DataFrame:
    """Publish each user's inactivity threshold, churn date and flag, and sign-up-to-churn time."""
    return publish(Customers(spark, source, dates).churners, "churners", materialized)


def engagement_score_kpi(
    spark: SparkSession,
    source: Source,
    *,
    saved_churn: Location | None = None,
    materialized: str = "view",
) -> DataFrame:
    """Publish the seven engagement features for each user.

    `saved_churn` is an optional `churners` snapshot, given as a path, table name or DataFrame.
    If provided, mean activity gaps are read from it instead of being recomputed.
    """
    if saved_churn is not None:
        saved_churn = conform_to_schema(
            read_location(spark, saved_churn), SAVED_CHURN_SCHEMA, "saved churn table"
        )
    df = Customers(spark, source).kpis(saved_churn)
    return publish(df, "engagement_score_kpi", materialized)


def engagement_score_by_user(
    spark: SparkSession, source: Source, *, materialized: str = "view"
) -> DataFrame:
    """Publish each user's 0-100 engagement score with seven segment columns."""
    customers = Customers(spark, source)
    scores = customers.scores(*models.SCORE_SEGMENTS, users=customers.user_dash)
    df = scores.select("user_id", "engagement_score", *models.SCORE_SEGMENTS)
    return publish(df, "engagement_score_by_user", materialized)
