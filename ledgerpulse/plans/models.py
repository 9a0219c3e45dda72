"""The five customer models as DataFrame transformations.

    ratio_amount -> user_dash -> churners -> engagement_score_kpi -> engagement_score_by_user

Inputs keyed by user must have one row per `user_id`.
"""

from pyspark.sql import DataFrame

from ledgerpulse.operators import churn, engagement, profile, scoring, spend
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates

USER_DASH_COLUMNS = (
    "user_id",
    "age",
    "generation",
    "country",
    "city",
    "subscription_date",
    "cohort",
    "first_action_date",
    "last_action_date",
    "days_sub_first",
    "days_sub_last",
    "user_settings_crypto_unlocked",
    "plan",
    "attributes_notifications_marketing_push",
    "attributes_notifications_marketing_email",
    "num_contacts",
    "num_referrals",
    "num_successful_referrals",
    "devices_type",
    "nb_transactions",
    "avg_amount_usd_completed",
    "ratio_international",
    "notif_count",
)
CHURN_COLUMNS = (
    "user_id",
    "_80th_percentile",
    "avg_day_between_transaction",
    "days_since_last_transaction",
    "churned_date",
    "created_date",
    "last_action_date",
    "month_when_churned",
    "day_when_churned",
    "cohort",
    "churned",
)
KPI_FEATURES = (
    "consecutive_notification",
    "receptive_notif_in_hours",
    "life_time_in_days",
    "type_of_card",
    "nb_transactions",
    "nb_trans_life_time",
    "nb_international_country",
)
SCORE_SEGMENTS = (
    "country",
    "generation",
    "cohort",
    "user_settings_crypto_unlocked",
    "num_contacts",
    "devices_type",
    "ratio_international",
)


def ratio_amount(
    transactions: DataFrame, users: DataFrame, country_code: DataFrame
) -> DataFrame:
    """Compute each user's international, domestic and total completed spend, with both ratios."""
    return spend.compute_spend_split(
        spend.payments_by_country(transactions, users, country_code)
    )


def user_dash(
    users_devices: DataFrame,
    transactions: DataFrame,
    notifications: DataFrame,
    ratios: DataFrame,
    dates: ReportingDates = DEFAULT_DATES,
) -> DataFrame:
    """Build one dashboard row per user. Metrics with no underlying activity are null, not 0."""
    payments = profile.summarize_activity(transactions).join(ratios, "user_id", "left")
    profiles = profile.build_user_profile(
        users_devices, payments, notifications, dates.age_year
    )
    return profiles.select(*USER_DASH_COLUMNS)


def churners(
    timeline: DataFrame,
    users: DataFrame,
    user_dash: DataFrame,
    dates: ReportingDates = DEFAULT_DATES,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute the inactivity threshold, churn date and churn flag for users who initiated an event.

    Time to churn is measured from the sign-up date in `users`, not the one in `user_dash`.
    """
    cadence = churn.compute_activity_cadence(
        churn.activity_gaps(timeline, hot=hot_keys)
    )
    tenure = user_dash.select("user_id", "last_action_date", "cohort")
    signups = profile.add_signup_cohort(users).select(
        "user_id", "created_date", "subscription_date"
    )
    joined = cadence.join(tenure, "user_id", "left").join(signups, "user_id", "left")
    return churn.assess_churn(joined, dates.as_of, dates.cutoff).select(*CHURN_COLUMNS)


def engagement_score_kpi(
    timeline: DataFrame,
    user_dash: DataFrame,
    tagged_payments: DataFrame | None,
    churners: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute the seven engagement features for each user in the timeline.

    Mean activity gaps come from `churners` if provided, and otherwise from the timeline.
    If `tagged_payments` is None, `user_dash` must include `nb_international_country`.
    """
    behaviour = engagement.aggregate_user_behaviour(
        engagement.build_behaviour_partials(timeline, hot_keys)
    )
    if churners is not None:
        mean_gap_col = "avg_day_between_transaction"
        mean_gaps = churners.select("user_id", mean_gap_col)
        behaviour = behaviour.drop(mean_gap_col).join(mean_gaps, "user_id", "left")
    features = engagement.build_engagement_features(behaviour, user_dash)
    if tagged_payments is not None:
        features = features.join(
            spend.count_foreign_countries(tagged_payments), "user_id", "left"
        )
    return features.select("user_id", *KPI_FEATURES)


def engagement_score_by_user(
    kpis: DataFrame, user_dash: DataFrame, lazily: bool = False
) -> DataFrame:
    """Compute each user's 0-100 engagement score and join their segment columns.

    By default `kpis` is scanned three times, so materialize it first. With `lazily=True`, it is
    scanned twice each time the result is evaluated.
    """
    score_fn = scoring.score_when_read if lazily else scoring.score_engagement
    scores = score_fn(kpis).select("user_id", "engagement_score")
    return scores.join(user_dash.select("user_id", *SCORE_SEGMENTS), "user_id", "left")
