"""Feature distribution drift relative to a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import as_double, ratio
from ledgerpulse.operators.joins import union_all


def compute_distribution_drift(
    df: DataFrame,
    period: str,
    baseline: object,
    periods: Sequence,
    features: Sequence[str],
) -> DataFrame:
    """Compute drift metrics against the `baseline` period, with one row per period and feature.

    `mean_shift` is in baseline sample standard deviations, and is null if the baseline is constant.
    `ks_distance` is the exact Kolmogorov-Smirnov distance between the two distributions. Both
    exclude nulls, whose rates are reported separately. The input is scanned once and only per-value
    counts are sorted, so features should have low cardinality relative to the row count.
    """
    values = df.select(period, *(as_double(name).alias(name) for name in features))
    counts = (
        values.unpivot(period, None, "feature", "x")
        .groupBy(period, "feature", "x")
        .count()
    )
    # Add zero-count placeholder rows so that empty periods are still reported.
    feature_names = df.sparkSession.tvf.explode(F.lit(list(features))).toDF("feature")
    placeholders = feature_names.withColumns(
        {period: F.lit(baseline), "count": F.lit(0)}
    )

    x = F.col("x")
    count = F.col("count")
    is_baseline = F.col(period) == F.lit(baseline)
    target_periods = F.when(is_baseline, F.lit(list(periods))).otherwise(
        F.array(period)
    )
    comparison = union_all([counts, placeholders]).select(
        F.explode(target_periods).alias(period),
        "feature",
        x,
        F.when(is_baseline, 0).otherwise(count).alias("now"),
        F.when(is_baseline, count).otherwise(0).alias("then"),
    )

    def count_non_null(side: str) -> Column:
        return F.sum(F.when(x.isNotNull(), F.col(side)).otherwise(0))

    def null_share(side: str) -> Column:
        return ratio(F.sum(side) - count_non_null(side), F.sum(side))

    window = Window.partitionBy(period, "feature")
    current_cdf, baseline_cdf = (
        ratio(
            count_non_null(side).over(window.orderBy(x)),
            count_non_null(side).over(window),
        )
        for side in ("now", "then")
    )
    mean = ratio(
        F.sum(x * F.col("then")).over(window), count_non_null("then").over(window)
    )
    diffs = comparison.withColumns(
        {"distance": F.abs(current_cdf - baseline_cdf), "offset": x - mean}
    )

    offset = F.col("offset")
    baseline_value = F.when(F.col("then") > 0, x)
    stddev = F.sqrt(
        ratio(F.sum(offset * offset * F.col("then")), count_non_null("then") - 1)
    )
    shift = ratio(ratio(F.sum(offset * F.col("now")), count_non_null("now")), stddev)
    return (
        diffs.where(F.col(period).isin(*periods))
        .groupBy(period, "feature")
        .agg(
            count_non_null("now").alias("nb_values"),
            null_share("now").alias("null_share"),
            null_share("then").alias("baseline_null_share"),
            F.when(F.min(baseline_value) < F.max(baseline_value), shift).alias(
                "mean_shift"
            ),
            F.max("distance").alias("ks_distance"),
        )
    )
