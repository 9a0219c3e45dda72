"""Engagement score reports: segments, deciles, rankings, correlations and outlier clipping."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import assign_band
from ledgerpulse.functions.numbers import clamp, ratio, integer_divide
from ledgerpulse.operators.joins import join_null_safe
from ledgerpulse.operators.ranking import add_cumulative_counts, median
from ledgerpulse.operators.scoring import score_engagement
from ledgerpulse.operators.spend import count_foreign_countries
from ledgerpulse.operators.statistics import compute_correlations, compute_inlier_range
from ledgerpulse.plans.customers import Customers
from ledgerpulse.plans.models import KPI_FEATURES, SCORE_SEGMENTS
from ledgerpulse.reports.segments import SEGMENT_COLUMNS, explode_segments
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Source

SCORE_COLUMN = "engagement_score"


def _score_bin() -> Column:
    """Bin scores in steps of 0.01. Scores range from 0 to 100, so there are at most 10,001 bins."""
    return F.floor(F.col(SCORE_COLUMN) * 100)


def engagement_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and median score for each segment in the score table."""
    dimensions = {name: F.col(name) for name in SCORE_SEGMENTS} | {
        "num_contacts": assign_band(
            F.col("num_contacts"), [(0, "none"), (10, "few")], "many"
        ),
        "ratio_international": assign_band(
            F.col("ratio_international"), [(0, "home"), (0.5, "mixed")], "abroad"
        ),
    }
    customers = Customers(spark, source)
    scores = customers.scores(*SCORE_SEGMENTS, users=customers.user_dash).dropna(
        subset=SCORE_COLUMN
    )
    counts = (
        scores.select(explode_segments(dimensions), SCORE_COLUMN)
        .groupBy(*SEGMENT_COLUMNS, SCORE_COLUMN)
        .count()
    )
    return (
        add_cumulative_counts(counts, SEGMENT_COLUMNS, [SCORE_COLUMN], _score_bin())
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.sum("count").alias("nb_users"),
            ratio(F.sum(F.col(SCORE_COLUMN) * F.col("count")), F.sum("count")).alias(
                "avg_score"
            ),
            median(SCORE_COLUMN).alias("median_score"),
        )
    )


def engagement_deciles(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Compute the churn rate by score decile. Tied scores share a decile."""
    counts = (
        Customers(spark, source, dates)
        .scores("churned")
        .dropna(subset=SCORE_COLUMN)
        .groupBy(SCORE_COLUMN)
        .agg(F.count("*").alias("count"), F.sum("churned").alias("churned"))
    )
    decile = integer_divide(F.col("below") * 10, F.col("total")) + 1
    return (
        add_cumulative_counts(counts, [], [SCORE_COLUMN], _score_bin())
        .groupBy(decile.alias("decile"))
        .agg(
            F.sum("count").alias("nb_users"),
            F.min(SCORE_COLUMN).alias("min_score"),
            F.max(SCORE_COLUMN).alias("max_score"),
            F.sum("churned").alias("churned_users"),
        )
        .withColumn("churn_rate", ratio("churned_users", "nb_users"))
    )


def top_engaged_users(
    spark: SparkSession,
    source: Source,
    *,
    dates: ReportingDates = DEFAULT_DATES,
    top_n: int = 10
) -> DataFrame:
    """Return the `top_n` non-churned users per country by score, with ties broken by lowest ID."""
    scores = Customers(spark, source, dates).scores("country", "churned")
    candidates = scores.where(F.isnotnull(SCORE_COLUMN) & (F.col("churned") == 0))
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.desc(SCORE_COLUMN), "user_id")
    )
    # Spark applies this limit before the shuffle too, so no task sorts a whole country.
    top_users = candidates.withColumn("place", rank).where(F.col("place") <= top_n)
    candidate_counts = candidates.groupBy("country").agg(
        F.count("*").alias("nb_candidates")
    )
    return join_null_safe(top_users, candidate_counts, ["country"], "inner").select(
        "country", F.col("place").cast("long"), "user_id", SCORE_COLUMN, "nb_candidates"
    )


def kpi_correlations(
    spark: SparkSession, source: Source, *, dates: ReportingDates = DEFAULT_DATES
) -> DataFrame:
    """Compute pairwise correlations among the seven engagement features and churn."""
    customers = Customers(spark, source, dates)
    known_users = (
        customers.features(customers.tenure.withColumn("is_known", F.lit(True)))
        .where("is_known")
        .join(
            count_foreign_countries(customers.payments_by_country()), "user_id", "left"
        )
    )
    return compute_correlations(
        known_users, [*KPI_FEATURES, "churned"]
    ).withColumnRenamed("nb_rows", "nb_users")


def clipped_engagement_score(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the engagement score with transaction frequency clipped to its inlier range.

    Without clipping, a single company account can dominate the scale and compress all other scores.
    """
    frequency_col = "nb_trans_life_time"
    features = Customers(spark, source).score_inputs()
    inlier_range = compute_inlier_range(features, frequency_col)
    clipped = clamp(
        F.col(frequency_col), F.lit(inlier_range.lowest), F.lit(inlier_range.highest)
    )
    return (
        score_engagement(features.withColumn(frequency_col, clipped))
        .dropna(subset="user_id")
        .select(
            "user_id",
            F.col(frequency_col).alias("clipped_frequency"),
            SCORE_COLUMN,
            F.lit(inlier_range.passes).cast("long").alias("nb_rounds"),
        )
    )
