"""Distinct counts and quantiles computed from bounded-size sketches and histograms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import month_start
from ledgerpulse.operators.profile import add_signup_cohort
from ledgerpulse.operators.ranking import (
    add_cumulative_counts,
    number_rows,
    value_at_rank,
)
from ledgerpulse.operators.skew import join_lookup
from ledgerpulse.plans.customers import Customers
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.schemas import MONEY
from ledgerpulse.sources.tables import store
from ledgerpulse.sources.workspace import resolve_output_folder

# HLL and theta sketches have 2^14 slots, for a standard error of about 0.8%.
SKETCH_BITS = 14
# A KLL sketch of this size has a normalised rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8192

GAP_QUANTILES = {"p50_hours": 0.5, "p80_hours": 0.8, "p95_hours": 0.95}
AMOUNT_QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def build_daily_user_sketches(bank: Bank) -> DataFrame:
    """Count completed transactions and build a HyperLogLog user sketch per day and home country."""
    user_countries = bank.users.select("user_id", "country")
    return (
        join_lookup(bank.activity, user_countries, bank.hot_spenders)
        .groupBy(F.to_date("created_date").alias("day"), "country")
        .agg(
            F.count("*").alias("nb_transactions"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def estimate_active_users_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate active users at the "day", "month" and "all" grains.

    The input comes from `build_daily_user_sketches` and may span multiple loads.
    """
    periods = {"day": F.col("day"), "month": month_start("day"), "all": F.lit(None)}
    period_map = F.create_map(
        *(F.lit(item) for entry in periods.items() for item in entry)
    )
    return (
        daily_sketches.select("*", F.explode(period_map).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "country")
        .agg(
            F.sum("nb_transactions").alias("nb_transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_active_users(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate active users per country and period."""
    daily_sketches = build_daily_user_sketches(Bank.open(spark, source))
    return estimate_active_users_from_sketches(
        store(daily_sketches, resolve_output_folder(spark, output, "user-sketches"))
    )


def approx_gap_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gap percentiles per plan and cohort as fallback thresholds for users with few events.

    The results are exact: they come from a histogram of whole hours, whose size is bounded by the
    date range.
    """
    customers = Customers(spark, source)
    group_cols = ["plan", "cohort"]
    counts = (
        customers.gaps.dropna(subset="gap_hours")
        .join(add_signup_cohort(customers.bank.users), "user_id")
        .groupBy(*group_cols, "gap_hours")
        .agg(F.sum("copies").alias("count"))
    )
    quantiles = (
        value_at_rank("gap_hours", F.ceil(F.col("total") * probability)).alias(name)
        for name, probability in GAP_QUANTILES.items()
    )
    cumulative_counts = add_cumulative_counts(counts, group_cols, ["gap_hours"])
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("nb_gaps"), *quantiles
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate domestic and international amount quantiles for each home country."""
    amounts = Customers(spark, source).tagged.dropna(subset="amount_usd")
    # Sketch integer cents, since doubles would lose precision on the largest amounts.
    cents = (F.col("amount_usd") * 100).cast("long")
    summaries = amounts.groupBy("country", "is_international").agg(
        F.count("*").alias("nb_amounts"),
        F.min("amount_usd").alias("min_amount"),
        F.max("amount_usd").alias("max_amount"),
        F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )

    def estimate_quantile(probability: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(probability))
        return (quantile_cents.cast("decimal(18,0)") / 100).cast(MONEY)

    quantiles = {
        name: estimate_quantile(probability)
        for name, probability in AMOUNT_QUANTILES.items()
    }
    return summaries.withColumns(quantiles).drop("sketch")


def approx_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of notification reasons.

    Users are scanned once to build a theta sketch per reason; only the sketches are compared.
    """
    notifications = Bank.open(spark, source).notifications.dropna(
        subset=["user_id", "reason"]
    )
    audiences = notifications.groupBy("reason").agg(
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )
    indexed_audiences = number_rows(audiences, ["reason"], "number")
    preceding_index = F.explode(F.sequence(F.lit(1), F.col("number") - 1))
    right_audiences = indexed_audiences.where(F.col("number") > 1).withColumn(
        "number", preceding_index
    )
    pairs = indexed_audiences.toDF("reason_a", "a", "number").join(
        right_audiences.toDF("reason_b", "b", "number"), "number"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "reason_a",
        "reason_b",
        union_size.alias("approx_either"),
        intersection_size.alias("approx_both"),
    )
