"""User activity reports: growth accounting, rolling active users and trailing metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import day_index, month_boundaries, month_start
from ledgerpulse.functions.numbers import ratio
from ledgerpulse.operators.sequences import join_totals_as_of
from ledgerpulse.operators.spend import is_abroad
from ledgerpulse.plans.customers import Customers
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.workspace import materialize

ROLLING_DAYS = (1, 7, 30)
TRAILING_DAYS = 30


def _fill_calendar(
    counts: DataFrame, period_col: str, unit: str, active_col: str
) -> DataFrame:
    """Return one row per day or month from the first active period to the last, zero-filled."""
    counts = materialize(counts)
    date_range = F.sequence(
        F.min(period_col), F.max(period_col), F.expr(f"INTERVAL 1 {unit}")
    ).alias(period_col)
    calendar = (
        counts.where(F.col(active_col) > 0)
        .agg(date_range)
        .select(F.explode(period_col).alias(period_col))
    )
    return calendar.join(counts, period_col, "left").fillna(0)


def growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly active users, split into new, retained and returned, plus lapsed users."""
    activity = Bank.open(spark, source).activity
    user_months = activity.select(
        "user_id", month_start("created_date").alias("month_start")
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    months_away = F.col("months_away")
    counts = (
        user_months.withColumn(
            "months_away",
            month_boundaries(F.lag("month_start").over(user_window), "month_start"),
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(months_away.isNull()).alias("new_users"),
            F.count_if(months_away == 1).alias("retained_users"),
            F.count_if(months_away > 1).alias("returned_users"),
        )
    )
    monthly_counts = _fill_calendar(counts, "month_start", "MONTH", "active_users")
    previous_month = monthly_counts.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("active_users").alias("before"),
    )
    lapsed_users = F.zeroifnull("before") - F.col("retained_users")
    return monthly_counts.join(previous_month, "month_start", "left").select(
        *monthly_counts.columns, lapsed_users.alias("lapsed_users")
    )


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact rolling 1, 7 and 30-day active users and stickiness (DAU/MAU) for each day.

    Each active day counts its user only until their next active day, so the counts can be summed
    without double counting or building sets of user IDs.
    """
    activity = Bank.open(spark, source).activity
    user_days = activity.select(
        "user_id", F.to_date("created_date").alias("day")
    ).distinct()
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_covered = F.least(F.datediff(next_active_day, "day"), F.lit(max(ROLLING_DAYS)))
    rolling_aggs = (
        F.sum(F.when(F.col("days_later") < window_days, F.col("count"))).alias(
            f"users_{window_days}d"
        )
        for window_days in ROLLING_DAYS
    )
    counts = (
        user_days.withColumn("reach", days_covered)
        .groupBy("day", "reach")
        .count()
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .groupBy(F.date_add("day", "days_later").alias("activity_date"))
        .agg(*rolling_aggs)
    )
    daily_counts = _fill_calendar(counts, "activity_date", "DAY", "users_1d")
    return daily_counts.withColumn("stickiness", ratio("users_1d", "users_30d"))


def _compute_country_deltas(customers: Customers, window_days: int) -> DataFrame:
    """Emit a +1 row when a country enters a user's trailing window and a -1 row when it leaves.

    Payments within one `window_days` bucket keep a country in the window continuously, so only the
    first and last in each bucket matter. To avoid overlaps, a bucket's interval starts no earlier
    than the end of the previous one.
    """
    time_bucket = F.floor(day_index("created_date") / window_days).alias("block")
    visits = customers.payments_by_country(time_bucket).where(
        is_abroad() & F.isnotnull("block")
    )
    interval_end = F.col("last_action_at") + timedelta(days=window_days)
    country_window = Window.partitionBy("user_id", "ea_merchant_country").orderBy(
        "block"
    )
    interval_start = F.greatest(
        "first_action_at", F.lag(interval_end).over(country_window)
    )
    return visits.withColumn(
        "changes", F.create_map(F.lit(1), interval_start, F.lit(-1), interval_end)
    ).select("user_id", F.explode("changes").alias("countries", "created_date"))


def trailing_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the user's trailing 30-day metrics as of each completed transaction.

    The metrics are transaction count, spend and distinct foreign countries. Each transaction is
    added to running totals when it occurs and subtracted 720 hours later, so the cost does not
    grow with the number of transactions in a window.
    """
    customers = Customers(spark, source)
    bank = customers.bank
    event_time = F.col("created_date")
    sign = F.col("payments")
    is_entry = F.col("payments") == 1
    transaction_deltas = bank.activity.select(
        "transaction_id",
        "user_id",
        event_time,
        "amount_usd",
        F.explode(F.lit([1, -1])).alias("payments"),
    ).withColumns(
        {
            "created_date": F.when(is_entry, event_time).otherwise(
                event_time + timedelta(days=TRAILING_DAYS)
            ),
            "amount_usd": sign * F.col("amount_usd"),
            "enters": is_entry,
        }
    )
    country_deltas = _compute_country_deltas(customers, TRAILING_DAYS).withColumns(
        dict.fromkeys(["payments", "amount_usd"], F.lit(0))
    )
    aggregations = dict.fromkeys(["payments", "amount_usd", "countries"], F.sum)
    running_totals = join_totals_as_of(
        transaction_deltas,
        country_deltas,
        aggregations,
        bank.hot_spenders,
        once_by="transaction_id",
    )
    return running_totals.where("enters").select(
        "transaction_id",
        "user_id",
        event_time,
        F.col("payments").alias("nb_transactions_30d"),
        F.zeroifnull("amount_usd").cast("double").alias("amount_30d"),
        F.zeroifnull("countries").alias("foreign_countries_30d"),
    )
