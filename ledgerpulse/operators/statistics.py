"""Exact statistics for low-cardinality features, computed from value counts."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import as_double, clamp
from ledgerpulse.operators.ranking import add_cumulative_counts, mean_rank
from ledgerpulse.sources.workspace import materialize


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations per feature pair, using pairwise-complete rows.

    Ranks are computed within those rows, and ties get their average rank. Both coefficients are
    null when either feature is constant over those rows.
    """
    names = sorted(features)
    pairs = list(combinations(range(len(names)), 2))
    feature_cols = [as_double(name) for name in names]
    exploded_pairs = F.posexplode(
        F.array(*(F.array(feature_cols[a], feature_cols[b]) for a, b in pairs))
    )
    joint_counts = materialize(
        df.select(exploded_pairs.alias("pair", "values"))
        .select("pair", F.col("values")[0].alias("a"), F.col("values")[1].alias("b"))
        .dropna()
        .groupBy("pair", "a", "b")
        .count()
    )
    count = F.col("count")

    def compute_deviations(side: str) -> DataFrame:
        """Return the mean-centred values and ranks for one side of each pair."""
        marginal_counts = joint_counts.groupBy("pair", side).agg(
            F.sum(count).alias("count")
        )
        mean = F.sum(F.col(side) * count).over(Window.partitionBy("pair")) / F.col(
            "total"
        )
        return add_cumulative_counts(marginal_counts, ["pair"], [side]).select(
            "pair",
            side,
            (F.col(side) - mean).alias(f"value_{side}"),
            (mean_rank() - (F.col("total") + 1) / 2).alias(f"rank_{side}"),
        )

    def build_correlation(prefix: str) -> Column:
        a, b = F.col(f"{prefix}_a"), F.col(f"{prefix}_b")
        has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
        denominator = F.sqrt(F.sum(count * a * a) * F.sum(count * b * b))
        return F.when(
            has_variance,
            clamp(F.try_divide(F.sum(count * a * b), denominator), -1.0, 1.0),
        )

    correlations = (
        joint_counts.join(compute_deviations("a"), ["pair", "a"])
        .join(compute_deviations("b"), ["pair", "b"])
        .groupBy("pair")
        .agg(
            F.sum(count).alias("nb_rows"),
            build_correlation("value").alias("pearson"),
            build_correlation("rank").alias("spearman"),
        )
    )
    labels = df.sparkSession.tvf.posexplode(
        F.lit([[names[a], names[b]] for a, b in pairs])
    )
    return (
        labels.toDF("pair", "names")
        .join(correlations, "pair", "left")
        .select(
            F.col("names")[0].alias("feature_a"),
            F.col("names")[1].alias("feature_b"),
            F.zeroifnull("nb_rows").alias("nb_rows"),
            "pearson",
            "spearman",
        )
    )


class InlierRange(NamedTuple):
    """The min and max after outlier removal, and the number of passes that removed outliers."""

    lowest: float | None
    highest: float | None
    passes: int


def compute_inlier_range(
    df: DataFrame, column: str, num_stddevs: int = 3, decimals: int = 2
) -> InlierRange:
    """Return the range of values that remain after iterative sigma clipping.

    Each pass drops values more than `num_stddevs` sample standard deviations from the mean, until
    there are none. Values are assumed to have `decimals` decimal places. They are counted once and
    summed as integers, so each pass reads only the distinct values and rounding errors cannot
    misclassify a borderline value.
    """
    scale = 10**decimals
    units, count = F.col("units"), F.col("count")
    value_counts = materialize(
        df.where(F.isnotnull(column))
        .groupBy(F.round(F.col(column) * scale).cast("long").alias("units"))
        .count()
    )
    weighted_units = units.cast("decimal(38,0)") * count
    stat_exprs = [
        F.sum(count),
        F.sum(weighted_units),
        F.sum(weighted_units * units),
        F.min(units),
        F.max(units),
    ]

    inliers, passes = value_counts, 0
    while True:
        n, total, sum_squares, min_units, max_units = inliers.agg(*stat_exprs).first()
        if not n:
            return InlierRange(None, None, passes)
        total, sum_squares = int(total), int(sum_squares)
        # A value v is an inlier if |n * v - total| <= n * num_stddevs * stddev.
        variance = Fraction(n * sum_squares - total**2, n * max(n - 1, 1))
        threshold = math.isqrt(math.floor((n * num_stddevs) ** 2 * variance))
        lower_bound = max(min_units, math.ceil(Fraction(total - threshold, n)))
        upper_bound = min(max_units, math.floor(Fraction(total + threshold, n)))
        if (lower_bound, upper_bound) == (min_units, max_units):
            return InlierRange(min_units / scale, max_units / scale, passes)
        inliers = value_counts.where(units.between(lower_bound, upper_bound))
        passes = passes + 1
