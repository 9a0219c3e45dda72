"""Precomputed aggregates for the user dashboard."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import ratio, sum_or_zero
from ledgerpulse.operators.ranking import add_cumulative_counts, median
from ledgerpulse.plans.customers import Customers
from ledgerpulse.sources.bank import Source
from ledgerpulse.sources.tables import store
from ledgerpulse.sources.workspace import resolve_output_folder

FILTER_DIMENSIONS = ("country", "generation", "plan", "cohort")
COUNT_COLUMNS = ("nb_users", "active_users", "nb_transactions", "notif_count")


def build_profile_cube(profiles: DataFrame) -> DataFrame:
    """Aggregate profiles over every subset of `FILTER_DIMENSIONS`.

    `rolled_up` is the grouping ID, with a bit set for each omitted dimension. The exact median is
    computed from a histogram of `days_sub_first`, which rolls up like any other count.
    """
    partial_aggs = {
        "nb_users": F.count("*"),
        "active_users": F.count("nb_transactions"),
        "nb_transactions": sum_or_zero("nb_transactions"),
        "notif_count": sum_or_zero("notif_count"),
        "ratio_total": F.sum("ratio_international"),
        "nb_ratios": F.count("ratio_international"),
        "nb_waits": F.count("days_sub_first"),
    }
    base_grain = ["days_sub_first", *FILTER_DIMENSIONS]
    grouping_sets = [
        ["days_sub_first", *dimensions]
        for size in range(len(FILTER_DIMENSIONS) + 1)
        for dimensions in combinations(FILTER_DIMENSIONS, size)
    ]
    histogram = (
        profiles.groupBy(*base_grain)
        .agg(*(expr.alias(name) for name, expr in partial_aggs.items()))
        .groupingSets(grouping_sets, *base_grain)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *(F.sum(name).alias(name) for name in partial_aggs),
        )
    )
    group_cols = ["rolled_up", *FILTER_DIMENSIONS]
    return (
        add_cumulative_counts(
            histogram, group_cols, ["days_sub_first"], weight="nb_waits"
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            ratio(F.sum("ratio_total"), F.sum("nb_ratios")).alias(
                "avg_ratio_international"
            ),
            median("days_sub_first", "nb_waits").alias("median_days_sub_first"),
        )
    )


def dashboard_cube(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the dashboard aggregates for every combination of filters."""
    cube = build_profile_cube(Customers(spark, source).profile)
    return store(cube, resolve_output_folder(spark, output, "dashboard-cube"))
