"""Churn metrics based on each user's activity cadence."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import (
    days_between,
    hours_between,
    month_boundaries,
    month_start,
)
from ledgerpulse.functions.numbers import flag, ratio
from ledgerpulse.operators.instants import event_instants
from ledgerpulse.operators.sequences import combine_splits_by_user
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.operators.totals import BY_USER
from ledgerpulse.settings import DEFAULT_DATES


def activity_gaps(
    timeline: DataFrame,
    modes: Sequence[str] = ("boundary",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the hours between each user's consecutive actions (non-notification events).

    Each row represents `copies` events in one `month` that occurred `gap_hours` after their
    predecessor (null if none), measured using `hour_mode`. Equal gaps are merged for hot users,
    so the date range bounds each user's row count and a per-user sort is safe.
    """

    def compute_gaps(instants: DataFrame) -> DataFrame:
        gaps = [
            F.struct(
                F.lit(mode).alias("hour_mode"),
                hours_between("acted_at", "created_date", mode).alias("gap_hours"),
            )
            for mode in modes
        ]
        return instants.select(
            "user_id",
            month_start("created_date").alias("month"),
            F.inline(F.array(*gaps)),
            F.col("actions").alias("copies"),
        )

    actions = timeline.where(F.isnull("reason"))
    hot = hot or HotKeys.of(actions)
    return combine_splits_by_user(
        event_instants(actions, hot).both(compute_gaps), {"copies": F.sum}, hot
    )


def _rank_gaps(gaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank each group's gaps, nulls first. Each row spans `copies` ranks ending at `last_place`."""
    window = Window.partitionBy(*by).orderBy(F.asc_nulls_first("gap_hours"))
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return gaps.withColumns(
        {
            "last_place": F.sum("copies").over(running_frame),
            "nb_places": F.sum("copies").over(full_frame),
        }
    )


def _bucket_end(bucket: Column | int, buckets: int) -> Column:
    """Return a bucket's last rank. Sizes differ by at most one, with larger buckets first."""
    total_count = F.col("nb_places")
    return F.floor(total_count / buckets) * bucket + F.least(
        total_count % buckets, F.lit(bucket)
    )


def _mean_gap(weight: Column) -> Column:
    gap = F.col("gap_hours")
    return ratio(F.sum(gap * weight), F.sum(F.when(gap.isNotNull(), weight)))


def compute_activity_cadence(
    gaps: DataFrame,
    by: Sequence[str] = BY_USER,
    *,
    buckets: int = 5,
    bucket: int = 4,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Compute each user's event count, and their percentile and mean gaps in days.

    `_80th_percentile` is the largest gap in the fourth of five buckets. It is not interpolated:
    null gaps count in the ranking, and it is 0 when that bucket is empty or ends in a null.
    Columns listed in `also_sum` are summed in the same aggregation.
    """
    end = _bucket_end(bucket, buckets)
    last_rank = F.col("last_place")
    ends_bucket = (
        (F.col("nb_places") >= bucket)
        & (last_rank - F.col("copies") < end)
        & (end <= last_rank)
    )
    percentile_gap = F.zeroifnull(F.max(F.when(ends_bucket, F.col("gap_hours"))))
    return (
        _rank_gaps(gaps, by)
        .groupBy(*by)
        .agg(
            F.sum("copies").alias("nb_events"),
            (percentile_gap / 24).alias("_80th_percentile"),
            (_mean_gap(F.col("copies")) / 24).alias("avg_day_between_transaction"),
            *(F.sum(name).alias(name) for name in also_sum),
        )
    )


def summarize_gap_buckets(gaps: DataFrame, buckets: int = 5) -> DataFrame:
    """Split each non-null user's sorted gaps into `ntile` buckets and summarize each bucket."""
    last_rank = F.col("last_place")
    prev_rank = last_rank - F.col("copies")
    boundaries = [_bucket_end(bucket, buckets) for bucket in range(1, buckets)]

    def get_bucket(rank: Column) -> Column:
        return 1 + sum(flag(end < rank) for end in boundaries)

    # A run of equal gaps can span several buckets; each counts only the ranks that fall in it.
    spanned_buckets = F.explode(
        F.sequence(get_bucket(prev_rank + 1), get_bucket(last_rank))
    )
    bucket = F.col("bucket")
    overlap = F.least(last_rank, _bucket_end(bucket, buckets)) - F.greatest(
        prev_rank, _bucket_end(bucket - 1, buckets)
    )
    return (
        _rank_gaps(gaps.dropna(subset="user_id"), BY_USER)
        .withColumn("bucket", spanned_buckets)
        .groupBy("user_id", "bucket")
        .agg(
            F.sum(overlap).alias("nb_events"),
            F.min("gap_hours").alias("min_gap_hours"),
            F.max("gap_hours").alias("max_gap_hours"),
            _mean_gap(overlap).alias("avg_gap_hours"),
        )
    )


def add_recency(
    users: DataFrame, as_of: date | Column = DEFAULT_DATES.as_of
) -> DataFrame:
    """Add the signed days from `last_action_date` to the as-of date."""
    inactive_days = days_between("last_action_date", F.lit(as_of))
    return users.withColumn("days_since_last_transaction", inactive_days)


def add_churn_date(users: DataFrame) -> DataFrame:
    """Add `churned_date`: `last_action_date` plus the larger cadence measure, in whole days.

    A null mean gap must give a null date, so this avoids `greatest`, which skips nulls.
    """
    p80_gap = F.col("_80th_percentile")
    mean_gap = F.col("avg_day_between_transaction")
    threshold_days = F.round(
        F.when(p80_gap > mean_gap, p80_gap).otherwise(mean_gap)
    ).cast("int")
    return users.withColumn(
        "churned_date", F.date_add("last_action_date", threshold_days)
    )


def churn_status(
    users: DataFrame, cutoff: date | Column = DEFAULT_DATES.cutoff
) -> DataFrame:
    """Add the months and days from `subscription_date` to `churned_date`, and the churn flag.

    A churn date after the cutoff is censored. The exception is churn on the sign-up day, which
    always counts, as day 1. A user without a churn date has month 0 and has not churned.
    """
    within_cutoff = F.col("churned_date") <= F.lit(cutoff)
    days = days_between("subscription_date", "churned_date")
    months = month_boundaries("subscription_date", "churned_date")
    churn_day = F.when(days == 0, 1).when(within_cutoff, days)
    return users.withColumns(
        {
            "month_when_churned": F.when(F.col("churned_date").isNull(), 0).when(
                within_cutoff, months
            ),
            "day_when_churned": churn_day,
            "churned": flag(churn_day.isNotNull()),
        }
    )


def assess_churn(
    users: DataFrame, as_of: date | Column, cutoff: date | Column
) -> DataFrame:
    """Add recency, churn date and churn status to user rows with cadence and tenure columns."""
    return churn_status(add_churn_date(add_recency(users, as_of)), cutoff)
