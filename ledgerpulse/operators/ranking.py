"""Row numbers, ranks and medians over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpulse.operators.joins import join_null_safe
from ledgerpulse.sources.workspace import materialize


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. The result's partitions are sorted, disjoint ranges.

    Each partition is numbered independently and offset by the row counts of the preceding ones,
    so only one count per partition is collected. Rows that tie in `order` land in the same
    partition, so `order` must break large ties to avoid skew.
    """
    partitioned_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_position"),
        )
    )
    # Range boundaries are randomly sampled, so both passes must read the same materialized data.
    partitioned_df = materialize(partitioned_df)
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_row_number = 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count
    row_number = F.col("_position") + F.get(F.lit(offsets), "_range")
    return partitioned_df.select(*df.columns, row_number.alias(output_col))


def add_cumulative_counts(
    counts: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    bin_expr: Column | None = None,
    weight: str = "count",
) -> DataFrame:
    """Add each group's exclusive cumulative sum of `weight` (`below`) and overall sum (`total`).

    Without `bin_expr`, each group is sorted in one task, which suits low-cardinality value counts
    such as counts per day. For higher cardinality, pass an order-preserving expression with a
    bounded number of bins: each bin is sorted independently and only the bin totals are combined.
    """

    def add_window_sums(
        df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "below": F.coalesce(F.sum(weight).over(preceding_window), F.lit(0)),
                "total": F.sum(weight).over(full_window),
            }
        )

    if bin_expr is None:
        return add_window_sums(counts, by, order)
    binned_df = counts.withColumn("_bin", bin_expr)
    bin_keys = [*by, "_bin"]
    bin_totals = add_window_sums(
        binned_df.groupBy(*bin_keys).agg(F.sum(weight).alias(weight)), by, ["_bin"]
    )
    offsets = bin_totals.select(*bin_keys, F.col("below").alias("_offset"), "total")
    return (
        join_null_safe(
            add_window_sums(binned_df, bin_keys, order).drop("total"),
            offsets,
            bin_keys,
            "inner",
        )
        .withColumn("below", F.col("below") + F.col("_offset"))
        .drop("_bin", "_offset")
    )


def value_at_rank(value_col: str, rank: Column, weight: str = "count") -> Column:
    """Aggregate a group from `add_cumulative_counts` to the value at the 1-based `rank`."""
    below = F.col("below")
    return F.max(
        F.when((below < rank) & (rank <= below + F.col(weight)), F.col(value_col))
    )


def median(value_col: str, weight: str = "count") -> Column:
    """Aggregate a group from `add_cumulative_counts` to its median.

    For an even count, this is the mean of the two middle values.
    """
    mid_rank = (F.col("total") + 1) / 2
    return (
        value_at_rank(value_col, F.floor(mid_rank), weight)
        + value_at_rank(value_col, F.ceil(mid_rank), weight)
    ) / 2


def mean_rank(weight: str = "count") -> Column:
    """Return the average rank of the tied values counted in a row from `add_cumulative_counts`."""
    return F.col("below") + (F.col(weight) + 1) / 2
