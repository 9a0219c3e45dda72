"""Combine numeric features into a single score relative to the population.

Functions that need population statistics compute them eagerly, so their input should be stored
or materialized. With `by`, statistics are computed per group. Only `score_when_read` is lazy: it
defers the statistics to a subquery that runs each time the result is evaluated.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import as_double
from ledgerpulse.sources.workspace import materialize

# Maps each engagement score feature to the name of its z-score column.
SCORE_COMPONENTS = {
    "consecutive_notification": "fatigue_z",
    "receptive_notif_in_hours": "receptive_z",
    "nb_trans_life_time": "frequency_z",
    "type_of_card": "card_z",
}
# Nulls in these features are imputed with the mean. Users on an unknown plan are not scored.
MEAN_IMPUTED_FEATURES = (
    "consecutive_notification",
    "receptive_notif_in_hours",
    "nb_trans_life_time",
)
# The other features are low-cardinality bands.
CONTINUOUS_COMPONENT = "nb_trans_life_time"

MAX_BROADCAST_GROUPS = 10_000


def _with_statistics(
    df: DataFrame, stat_exprs: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Add population statistics to each row.

    The statistics are evaluated only once: recomputing them could sum doubles in a different
    order, and the rounding error would keep scores from landing exactly on the scale's bounds.
    """
    stats_df = df.groupBy(*by).agg(
        *(as_double(expr).alias(name) for name, expr in stat_exprs.items())
    )
    if not by:
        global_stats = stats_df.first().asDict()
        return df.withColumns(
            {name: as_double(F.lit(value)) for name, value in global_stats.items()}
        )
    stats_df = materialize(stats_df)
    can_broadcast = stats_df.count() <= MAX_BROADCAST_GROUPS
    return df.join(
        F.broadcast(stats_df) if can_broadcast else stats_df, list(by), "left"
    )


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample stddev, min and max in one pass, with one row per feature."""

    def build_summary(feature: str) -> Column:
        value = as_double(feature)
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count(value).alias("nb_values"),
            F.count_if(value.isNull()).alias("nb_nulls"),
            F.avg(value).alias("mean_value"),
            _sample_stddev(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summary_df = df.agg(F.array(*map(build_summary, features)).alias("moments"))
    return summary_df.select(F.inline("moments"))


def _sample_stddev(value: Column) -> Column:
    """Aggregate to the sample standard deviation, forced to exactly 0 for a constant column."""
    return F.stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def standardize(
    df: DataFrame,
    features: Mapping[str, str],
    zero_if_null: Collection[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a z-score column per feature; `features` maps input columns to output columns.

    Nulls are excluded from the mean and sample standard deviation. A constant feature scores 0,
    and a feature with only one non-null observation scores null.
    """
    stat_exprs, z_scores = _build_z_score_exprs(features, zero_if_null)
    return _with_statistics(df, stat_exprs, by).withColumns(z_scores).drop(*stat_exprs)


def _build_z_score_exprs(
    features: Mapping[str, str], zero_if_null: Collection[str]
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the mean and stddev aggregates and the z-scores that use them, keyed by name."""
    stat_exprs, z_scores = {}, {}
    for feature, output_col in features.items():
        value = F.col(feature)
        mean_col = f"_mean_{feature}"
        stddev_col = f"_deviation_{feature}"
        stat_exprs |= {mean_col: F.avg(value), stddev_col: _sample_stddev(value)}
        z_scores[output_col] = (
            F.when(value.isNull(), 0.0 if feature in zero_if_null else None)
            .when(F.col(stddev_col) == 0, 0.0)
            .otherwise(F.try_divide(value - F.col(mean_col), F.col(stddev_col)))
        )
    return stat_exprs, z_scores


def add_composite_score(df: DataFrame, components: Collection[str]) -> DataFrame:
    """Add `raw_score`, the unweighted sum of the components; null if any component is null."""
    return df.withColumn("raw_score", reduce(operator.add, map(F.col, components)))


def min_max_scale(
    df: DataFrame,
    input_col: str,
    output_col: str,
    scale: float = 100,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `input_col` min-max scaled to exactly [0, `scale`]; null if the input is constant."""
    min_max_exprs, scaled = _build_min_max_exprs(input_col, scale)
    return (
        _with_statistics(df, min_max_exprs, by)
        .withColumn(output_col, scaled)
        .drop(*min_max_exprs)
    )


def _build_min_max_exprs(
    input_col: str, scale: float = 100
) -> tuple[dict[str, Column], Column]:
    """Return the min and max aggregates, keyed by name, and the scaling expression using them."""
    min_max_exprs = {"_lowest": F.min(input_col), "_highest": F.max(input_col)}
    min_value, max_value = map(F.col, min_max_exprs)
    return (
        min_max_exprs,
        F.try_divide(F.col(input_col) - min_value, max_value - min_value) * scale,
    )


def add_raw_engagement_score(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the standardised `SCORE_COMPONENTS` and their sum, `raw_score`."""
    standardized_df = standardize(features, SCORE_COMPONENTS, MEAN_IMPUTED_FEATURES, by)
    return add_composite_score(standardized_df, SCORE_COMPONENTS.values())


def score_engagement(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the 0-100 `engagement_score` and its components."""
    return min_max_scale(
        add_raw_engagement_score(features, by), "raw_score", "engagement_score", by=by
    )


def score_when_read(features: DataFrame) -> DataFrame:
    """Add the same scores as `score_engagement` lazily, using two passes when evaluated.

    The banded features split users into a few hundred segments, and within a segment the score
    increases with the continuous feature. A single pass therefore yields both the moments and
    every candidate for the minimum or maximum score.
    """
    stat_exprs, z_scores = _build_z_score_exprs(SCORE_COMPONENTS, MEAN_IMPUTED_FEATURES)
    min_max_exprs, scaled = _build_min_max_exprs("raw_score")

    def alias_as_doubles(aggregates: Mapping[str, Column]) -> list[Column]:
        return [as_double(expr).alias(name) for name, expr in aggregates.items()]

    def add_scores(df: DataFrame) -> DataFrame:
        return add_composite_score(df.withColumns(z_scores), z_scores)

    band_cols = [name for name in SCORE_COMPONENTS if name != CONTINUOUS_COMPONENT]
    segment = F.struct(*band_cols, F.isnull(CONTINUOUS_COMPONENT))
    components = F.struct(*SCORE_COMPONENTS)
    segment_stats = (
        features.withColumn("_kind", segment)
        .rollup("_kind")
        .agg(
            F.struct(*alias_as_doubles(stat_exprs)).alias("moments"),
            F.array(F.min(components), F.max(components)).alias("ends"),
        )
    )
    candidates = segment_stats.agg(
        F.max(F.when(F.isnull("_kind"), F.col("moments"))).alias("moments"),
        F.flatten(F.collect_list("ends")).alias("ends"),
    ).select("moments.*", F.inline("ends"))
    population_stats = (
        add_scores(candidates)
        .groupBy(*stat_exprs)
        .agg(*alias_as_doubles(min_max_exprs))
    )
    with_stats_df = features.withColumn(
        "_population", population_stats.select(F.struct("*")).scalar()
    )
    scored_df = add_scores(with_stats_df.select(*features.columns, "_population.*"))
    return scored_df.withColumn("engagement_score", scaled).drop(
        *stat_exprs, *min_max_exprs
    )
