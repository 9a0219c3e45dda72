"""Per-user plan history (SCD Type 2), built from the initial snapshot and the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import flag
from ledgerpulse.operators.sequences import compute_running_totals, slice_by_time
from ledgerpulse.operators.skew import HotKeys


def is_delete() -> Column:
    """Return whether a row of the user change feed is a delete."""
    return F.col("change_type") == "DELETE"


def build_initial_versions(users: DataFrame) -> DataFrame:
    """Convert the initial user snapshot to plan versions with an unbounded start."""
    return users.select(
        "user_id",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("long").alias("update_id"),
        F.lit(False).alias("deleted"),
        "plan",
    )


def build_update_versions(updates: DataFrame) -> DataFrame:
    """Convert user change feed rows to plan versions."""
    return updates.select(
        "user_id",
        F.col("changed_at").alias("valid_from"),
        "update_id",
        is_delete().alias("deleted"),
        F.when(~is_delete(), F.col("plan")).alias("plan"),
    )


def build_plan_intervals(versions: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Build per-user validity intervals, split at each plan change, deletion or reactivation.

    `valid_from` is inclusive and `valid_to` exclusive; null means unbounded. Periods on a plan are
    numbered from 1, and intervals in which the user was deleted have a null `period_number`.
    Versions with the same timestamp are deduplicated, keeping the largest `update_id`.
    """
    order = ["valid_from"]
    latest = F.max(F.struct("update_id", "deleted", "plan")).alias("last")
    deduped = (
        versions.groupBy("user_id", *order)
        .agg(latest)
        .select("user_id", *order, "last.*")
    )

    def build_intervals(df: DataFrame) -> DataFrame:
        state = F.struct("deleted", "plan")
        with_state = df.withColumn(
            "before", F.struct("valid_from", state.alias("state"))
        )
        with_previous = compute_running_totals(
            with_state, {"before": F.max}, order, exclusive=True
        )
        starts = with_previous.where(
            ~state.eqNullSafe(F.col("before.state"))
        ).withColumns(
            {"period_number": flag(~F.col("deleted")), "valid_to": F.col("valid_from")}
        )
        numbered = compute_running_totals(starts, {"period_number": F.sum}, order)
        intervals = compute_running_totals(
            numbered, {"valid_to": F.min}, order, exclusive=True, backwards=True
        )
        period_number = F.when(~F.col("deleted"), F.col("period_number")).alias(
            "period_number"
        )
        return intervals.select(
            "user_id", period_number, "plan", "valid_from", "valid_to"
        )

    skew_split = (hot or HotKeys.of(versions)).split(deduped)
    return (
        skew_split.hot_only(lambda df: slice_by_time(df, "valid_from"))
        .both(build_intervals)
        .union()
    )


def build_plan_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply `build_plan_intervals` to the initial user snapshot and the full change feed."""
    versions = build_initial_versions(users).unionByName(build_update_versions(updates))
    return build_plan_intervals(versions, HotKeys.of(updates))
