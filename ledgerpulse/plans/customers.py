"""Customer models and intermediate DataFrames derived from a bank's raw tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators import churn, engagement, profile, scoring, spend
from ledgerpulse.operators.changes import row_digest, total_digest
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.operators.timeline import build_timeline
from ledgerpulse.operators.totals import merge_totals
from ledgerpulse.plans import models
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import SPEND_TABLES, TIMELINE_TABLES, Bank, Source
from ledgerpulse.sources.workspace import materialize


class Customers:
    """Shared DataFrames for reports. Each loads only the raw tables it depends on."""

    def __init__(
        self, spark: SparkSession, source: Source, dates: ReportingDates = DEFAULT_DATES
    ):
        self.bank = Bank.open(spark, source)
        self.dates = dates

    @cached_property
    def timeline(self) -> DataFrame:
        """Sign-ups, transactions and notifications as one event table."""
        if "total_timeline" in self.bank.prepared:
            return self.bank.table("total_timeline")
        return build_timeline(*self.bank.tables(*TIMELINE_TABLES))

    @cached_property
    def tagged(self) -> DataFrame:
        """Completed transactions with a known country, flagged as domestic or international."""
        return spend.tag_cross_border(
            *self.bank.tables(*SPEND_TABLES), hot=self.bank.hot_spenders
        )

    @cached_property
    def users_devices(self) -> DataFrame:
        """Users joined with their device type."""
        if "users_devices" in self.bank.prepared:
            return self.bank.table("users_devices")
        return self.with_devices(self.bank.users)

    @cached_property
    def stored_payments(self) -> DataFrame:
        """`payments_by_country`, materialized for reuse across models."""
        return materialize(self.payments_by_country())

    @cached_property
    def tenure(self) -> DataFrame:
        """Users with their sign-up cohort and a summary of their completed transactions."""
        return profile.tenure(
            self.bank.users, profile.summarize_activity(self.bank.transactions)
        )

    @cached_property
    def profile(self) -> DataFrame:
        """User profiles with the `ratio_amount` and `user_dash` columns, excluding device type."""
        transactions, users, codes, notifications = self.bank.tables(
            *SPEND_TABLES, "notifications"
        )
        totals = spend.compute_payment_totals(transactions, users, codes)
        payments = totals.withColumns(
            profile.activity_measures() | spend.spend_measures()
        )
        return profile.build_user_profile(
            users, payments, notifications, self.dates.age_year
        )

    @cached_property
    def gaps(self) -> DataFrame:
        """Hours between consecutive user-initiated events, per user."""
        return churn.activity_gaps(self.timeline, hot=self.bank.hot_users)

    @cached_property
    def cadence(self) -> DataFrame:
        """Each user's inactivity threshold and mean activity gap."""
        return churn.compute_activity_cadence(self.gaps)

    @cached_property
    def behaviour(self) -> DataFrame:
        """Cadence, consecutive-notification and response metrics for each user in the timeline."""
        partials = engagement.build_behaviour_partials(
            self.timeline, self.bank.hot_users
        )
        return engagement.aggregate_user_behaviour(partials)

    @cached_property
    def user_dash(self) -> DataFrame:
        """The `user_dash` model."""
        return self.with_devices(self.profile).select(*models.USER_DASH_COLUMNS)

    @cached_property
    def churners(self) -> DataFrame:
        """The `churners` model."""
        bank = self.bank
        return models.churners(
            self.timeline, bank.users, self.tenure, self.dates, bank.hot_users
        )

    def rules(self) -> str:
        """Return a fingerprint of the inputs shared by all users: dates and country codes."""
        codes = self.bank.country_code
        return f"{self.dates!r} {codes.agg(total_digest(row_digest(codes.columns))).first()[0]}"

    def payments_by_country(self, period: Column | None = None) -> DataFrame:
        """Aggregate the `tagged` transactions by user, merchant country and optional `period`."""
        return spend.payments_by_country(
            *self.bank.tables(*SPEND_TABLES), period=period
        )

    def kpis(self, saved_churn: DataFrame | None = None) -> DataFrame:
        """The `engagement_score_kpi` model, with mean gaps from `saved_churn` if that is given."""
        bank = self.bank
        # Compute activity for known users and foreign country counts for all users in one pass.
        by_country = spend.payments_by_country(
            *bank.tables(*SPEND_TABLES), keep_unlocated=True
        )
        totals = merge_totals(
            by_country, profile.ACTIVITY_TOTALS | {"is_international": F.sum}
        )
        metrics = (
            profile.add_signup_cohort(bank.users.withColumn("is_known", F.lit(True)))
            .join(totals.withColumns(profile.activity_measures()), "user_id", "full")
            .withColumns(profile.tenure_measures())
            .withColumn(
                "nb_transactions", F.when(F.col("is_known"), F.col("nb_transactions"))
            )
            .withColumnRenamed("is_international", "nb_international_country")
        )
        return models.engagement_score_kpi(
            self.timeline, metrics, None, saved_churn, bank.hot_users
        )

    def with_devices(self, users: DataFrame) -> DataFrame:
        """Add `devices_type` to a DataFrame keyed by user."""
        return profile.attach_devices(users, self.bank.devices, HotKeys.listed([]))

    def with_churn(self, users: DataFrame) -> DataFrame:
        """Add the `churners` model columns to a `tenure` or `profile` DataFrame."""
        joined = users.join(self.cadence, "user_id", "left")
        return churn.assess_churn(joined, self.dates.as_of, self.dates.cutoff)

    def features(self, users: DataFrame | None = None) -> DataFrame:
        """Return scoring features, churn status and `users` columns for each user in the timeline.

        `users` defaults to `tenure`; pass a wider DataFrame such as `user_dash` for more columns.
        Spark's column pruning skips computing any that are unused.
        """
        users = self.tenure if users is None else users
        features_df = engagement.build_engagement_features(self.behaviour, users)
        return churn.assess_churn(features_df, self.dates.as_of, self.dates.cutoff)

    def score_inputs(self, *columns: str, users: DataFrame | None = None) -> DataFrame:
        """Materialize the four scoring features and `columns` for reuse across passes."""
        selected_columns = ["user_id", *scoring.SCORE_COMPONENTS, *columns]
        return materialize(self.features(users).select(*selected_columns))

    def scores(self, *columns: str, users: DataFrame | None = None) -> DataFrame:
        """Return `score_inputs` with the engagement score and its components."""
        return scoring.score_engagement(self.score_inputs(*columns, users=users))
