"""Backfill point-in-time snapshots of the models for the start of past months.

An event's gap and label depend only on earlier events, so they are the same in every snapshot that
includes the event. Histories are therefore read and sorted once, regardless of the number of months.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import month_starts, month_start
from ledgerpulse.operators import churn, engagement, profile, scoring, spend
from ledgerpulse.operators.totals import merge_totals
from ledgerpulse.plans.customers import Customers
from ledgerpulse.plans.models import KPI_FEATURES
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import materialize, resolve_output_folder

SNAPSHOT_COLUMN = "snapshot_date"
BY_SNAPSHOT = ("user_id", SNAPSHOT_COLUMN)

_LOCATION_COLUMNS = ("ea_merchant_country", "is_international")


class Snapshots:
    """Per-user model inputs as of each date in `days`, which must be month start dates."""

    def __init__(self, bank: Bank, days: Sequence[date]):
        self.days = list(days)
        self.customers = Customers(bank.spark, bank.before(max(days)))
        self.bank = self.customers.bank

    def _spread(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per snapshot date after its `month`."""
        exploded = df.withColumn(SNAPSHOT_COLUMN, F.explode(F.lit(self.days)))
        return exploded.where(F.col("month") < F.col(SNAPSHOT_COLUMN)).drop("month")

    def cadence(self) -> DataFrame:
        """Return the 80th percentile and mean activity gap per user and snapshot date."""
        return churn.compute_activity_cadence(
            self._spread(self.customers.gaps), BY_SNAPSHOT
        )

    def behaviour(self) -> DataFrame:
        """Return the cadence, notification pairs and responses per user and snapshot date."""
        partials = engagement.build_behaviour_partials(
            self.customers.timeline, self.bank.hot_users
        )
        return engagement.aggregate_user_behaviour(self._spread(partials), BY_SNAPSHOT)

    def tenure(self) -> DataFrame:
        """Return the users who signed up before each snapshot date, with their activity to date."""
        month = month_start("created_date")
        totals = profile.ACTIVITY_TOTALS
        partials = profile.build_activity_partials(self.bank.transactions).withColumn(
            "month", month
        )
        monthly = merge_totals(partials, totals, ["user_id", "month"])
        activity = merge_totals(self._spread(monthly), totals, BY_SNAPSHOT)
        users = self._spread(self.bank.users.withColumn("month", month))
        return profile.tenure(
            users, activity.withColumns(profile.activity_measures()), BY_SNAPSHOT
        )

    def kpis(self) -> DataFrame:
        """The `engagement_score_kpi` model on each day."""
        monthly = self.customers.payments_by_country(
            month_start("created_date").alias("month")
        )
        first_payments = merge_totals(
            monthly, {"month": F.min}, ["user_id", *_LOCATION_COLUMNS]
        )
        country_counts = (
            self._spread(first_payments)
            .groupBy(*BY_SNAPSHOT)
            .agg(
                F.count("*").alias("paid_in"),
                F.count_if(spend.is_abroad()).alias("foreign"),
            )
        )
        # A user has no home country before signup, so every country counts as foreign.
        foreign_count = F.nvl2("subscription_date", "foreign", "paid_in")
        return (
            engagement.build_engagement_features(
                self.behaviour(), self.tenure(), BY_SNAPSHOT
            )
            .join(country_counts, list(BY_SNAPSHOT), "left")
            .withColumn("nb_international_country", foreign_count)
            .select(*BY_SNAPSHOT, *KPI_FEATURES)
        )


def churn_snapshots(snapshots: Snapshots) -> DataFrame:
    """Compute each user's churn status, using each snapshot date as both as-of date and cutoff."""
    cadence = snapshots.cadence().dropna(subset="user_id")
    users = cadence.join(snapshots.tenure(), list(BY_SNAPSHOT), "left")
    return churn.assess_churn(
        users, F.col(SNAPSHOT_COLUMN), F.col(SNAPSHOT_COLUMN)
    ).select(
        SNAPSHOT_COLUMN,
        "user_id",
        "_80th_percentile",
        "avg_day_between_transaction",
        "days_since_last_transaction",
        "churned_date",
        "churned",
    )


def score_snapshots(snapshots: Snapshots) -> DataFrame:
    """Compute engagement scores relative to the user population on each snapshot date."""
    features = engagement.build_engagement_features(
        snapshots.behaviour(), snapshots.tenure(), BY_SNAPSHOT
    )
    features = materialize(features.select(*BY_SNAPSHOT, *scoring.SCORE_COMPONENTS))
    scores = scoring.score_engagement(features, [SNAPSHOT_COLUMN]).dropna(
        subset="engagement_score"
    )
    return scores.select(SNAPSHOT_COLUMN, "user_id", "engagement_score")


def backfill(
    bank: Bank,
    table: StoredTable,
    compute: Callable[[Snapshots], DataFrame],
    days: Sequence[date],
    rerun: Collection[date] = (),
    months_per_pass: int = 24,
) -> DataFrame:
    """Write the partitions for `days` that are missing or listed in `rerun`, and read all `days`.

    Each pass commits independently, so an interrupted backfill loses at most one pass.
    """
    pending_days = [
        day for day in days if day in rerun or str(day) not in table.partitions
    ]
    for offset in range(0, len(pending_days), months_per_pass):
        pass_days = pending_days[offset : offset + months_per_pass]
        table.replace_partitions(
            compute(Snapshots(bank, pass_days)), SNAPSHOT_COLUMN, pass_days
        )
    return table.read().where(F.col(SNAPSHOT_COLUMN).isin(*days))


def monthly_churn_snapshots(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    first: date = date(2018, 2, 1),
    last: date = date(2019, 5, 1),
    rerun: Collection[date] = (),
) -> DataFrame:
    """Backfill every user's churn status as of the start of each month."""
    table = StoredTable(spark, resolve_output_folder(spark, output, "churn-snapshots"))
    days = month_starts(first, last)
    return backfill(Bank.open(spark, source), table, churn_snapshots, days, rerun)


def monthly_engagement_scores(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    first: date = date(2019, 1, 1),
    last: date = date(2019, 6, 1),
    rerun: Collection[date] = (),
) -> DataFrame:
    """Backfill the monthly engagement scores and return each with the previous month's score.

    The previous score is derived at read time, so rerunning a month leaves no stale copy of it.
    """
    table = StoredTable(spark, resolve_output_folder(spark, output, "score-snapshots"))
    days = month_starts(first, last)
    scores = backfill(Bank.open(spark, source), table, score_snapshots, days, rerun)
    user_window = Window.partitionBy("user_id").orderBy(SNAPSHOT_COLUMN)
    is_consecutive = F.lag(SNAPSHOT_COLUMN).over(user_window) == F.add_months(
        SNAPSHOT_COLUMN, -1
    )
    previous_score = F.when(is_consecutive, F.lag("engagement_score").over(user_window))
    return scores.withColumn("previous_score", previous_score)
