"""Skew-aware window computations over each user's event history.

An ordinary user's rows are sorted in one window partition. A hot user's rows are pre-aggregated
per timestamp and split into time slices, one hour by default. Each slice is sorted independently,
and the totals of earlier slices are joined in from a table with one row per slice. A hot user's
window partition therefore holds at most one slice's distinct timestamps, or one row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import EPOCH, TICK, timestamp_ntz_literal
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.skew import HotKeys, SkewSplit, get_shuffle_partitions
from ledgerpulse.operators.totals import Totals, merge_pair, merge_totals
from ledgerpulse.settings import SLICE_SECONDS
from ledgerpulse.sources.workspace import materialize

INSTANT_KEY = ["user_id", "created_date"]
SLICE_COLUMN = "_slice"
UNDATED_SLICE = -(2**62)
# The slice comes first because Spark sorts fastest by the first key, and there are few hot users.
USER_SLICE_KEY = [SLICE_COLUMN, "user_id"]
# Salts are hash-partitioned, so many are needed per task to balance the load.
SALTS_PER_TASK = 32


def slice_by_time(rows: DataFrame, time: str = "created_date") -> DataFrame:
    """Add the time slice id that `build_user_window` and `compute_running_totals` partition by."""
    epoch_seconds = (F.col(time) - timestamp_ntz_literal(EPOCH)).cast("long")
    slice_id = F.floor(
        epoch_seconds / int(rows.sparkSession.conf.get(SLICE_SECONDS, "3600"))
    )
    return rows.withColumn(SLICE_COLUMN, F.coalesce(slice_id, F.lit(UNDATED_SLICE)))


def combine_splits_by_user(
    splits: SkewSplit, totals: Totals, hot: HotKeys | None = None
) -> DataFrame:
    """Union both splits into one DataFrame that can be windowed, joined and grouped by user.

    Hot rows are first aggregated by all columns other than `totals`, so those columns must have
    low cardinality. They are then partitioned like the ordinary split, which needs no further
    shuffle. If that split was repartitioned with `HotKeys.spread`, pass the same instance as `hot`.
    """

    def pre_aggregate(rows: DataFrame) -> DataFrame:
        group_cols = [name for name in rows.columns if name not in totals]
        aggregated_df = merge_totals(rows, totals, group_cols)
        is_spread = hot and hot.tasks(rows.sparkSession)
        return (
            hot.spread(aggregated_df)
            if is_spread
            else aggregated_df.repartition("user_id")
        )

    return splits.hot_only(pre_aggregate).union()


def build_user_window(rows: DataFrame, order: Sequence[Column | str]) -> WindowSpec:
    """Return an ordered window partitioned by user, and by time slice if the rows are sliced."""
    partition_cols = USER_SLICE_KEY if SLICE_COLUMN in rows.columns else ["user_id"]
    return Window.partitionBy(*partition_cols).orderBy(*order)


def _is_first_in_tie(window: WindowSpec) -> Column:
    return F.row_number().over(window) == F.rank().over(window)


def merge_instants(events: DataFrame, counts: Sequence[str], hot: HotKeys) -> SkewSplit:
    """Sum `counts` to one row per user and timestamp, and slice the hot split by time.

    Ordinary users' ties are aggregated with a window, reusing the sort that their running totals
    need anyway. The number of tasks for that sort scales with the number of events.
    """
    time_window = build_user_window(events, ["created_date"])
    tie_window = time_window.rangeBetween(Window.currentRow, Window.currentRow)
    sum_exprs = [F.sum(name).over(tie_window).alias(name) for name in counts]

    splits = hot.split(events)
    is_first = _is_first_in_tie(time_window).alias("_first")
    ordinary_df = hot.spread(splits.ordinary).select(*INSTANT_KEY, *sum_exprs, is_first)
    return SkewSplit(ordinary_df.where("_first").drop("_first"), splits.hot).hot_only(
        lambda rows: slice_by_time(
            merge_totals(rows, dict.fromkeys(counts, F.sum), INSTANT_KEY)
        )
    )


def compute_running_totals(
    rows: DataFrame,
    totals: Totals,
    order: Sequence[str] = ("created_date",),
    *,
    exclusive: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Replace each column in `totals` with its running aggregate per user.

    The frame includes the current row and its ties or, if `exclusive`, only the preceding rows.
    `backwards` accumulates from the latest row. For sliced rows, `order` must begin with the time
    column they were sliced by, and totals do not carry over between slices of a null user id.
    """
    direction = F.desc if backwards else F.asc
    window = build_user_window(rows, [direction(name) for name in order])
    if exclusive:
        window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_df = rows.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in totals.items()}
    )
    if SLICE_COLUMN not in rows.columns:
        return running_df

    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy(direction(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.struct(
        *(
            agg_fn(name).over(preceding_window).alias(name)
            for name, agg_fn in totals.items()
        )
    )
    carryover_df = merge_totals(rows, totals, USER_SLICE_KEY).select(
        *USER_SLICE_KEY, carryover.alias("_carried")
    )
    combined_totals = {
        name: merge_pair(agg_fn, F.col("_carried")[name], F.col(name))
        for name, agg_fn in totals.items()
    }
    return (
        running_df.join(carryover_df, USER_SLICE_KEY, "left")
        .withColumns(combined_totals)
        .select(rows.columns)
    )


def _deduplicate(rows: DataFrame, identity: str | None) -> DataFrame:
    if identity not in rows.columns:
        return rows
    surrogate_id = F.when(F.isnull(identity), F.monotonically_increasing_id())
    return rows.withColumn("_apart", surrogate_id).distinct().drop("_apart")


def join_totals_as_of(
    probes: DataFrame,
    facts: DataFrame,
    totals: Totals,
    hot: HotKeys | None = None,
    *,
    backwards: bool = False,
    once_by: str | None = None,
) -> DataFrame:
    """Add to each probe row the `totals` of its user's facts at or before its timestamp.

    Taking the max of a struct that starts with the timestamp gives an as-of join, and summing
    window entry and exit deltas gives a sliding window. Probe-fact pairs are never generated.

    Args:
        probes: Rows with `user_id` and `created_date`. A row missing either matches nothing. Probes
            with `totals` columns also count as facts and must have a user and a timestamp.
        facts: Rows with `user_id`, `created_date` and the columns in `totals`.
        totals: The aggregate function for each column; the result is null if no facts match.
        hot: The hot users, if already known.
        backwards: Aggregate the facts at or after each probe's timestamp instead.
        once_by: An id column to deduplicate by. Each input keeps one row per non-null id.
    """
    id_cols = [once_by] if once_by in facts.columns else []
    facts = facts.dropna(subset=INSTANT_KEY).select(*INSTANT_KEY, *totals, *id_cols)
    hot = hot or HotKeys(lambda: [probes, facts])
    probe_splits = hot.split(probes)
    fact_splits = hot.split(facts)

    combined_df = union_all(
        [probe_splits.ordinary.withColumn("_probe", F.lit(True)), fact_splits.ordinary]
    )
    if once_by:
        # Duplicates are adjacent in the sort that follows, so removing them needs no extra shuffle.
        should_keep = F.isnull(once_by) | _is_first_in_tie(
            build_user_window(combined_df, ["created_date", once_by])
        )
        combined_df = combined_df.withColumn("_first", should_keep).where("_first")
    time = F.col("created_date")
    ordinary_df = (
        compute_running_totals(combined_df, totals, backwards=backwards)
        .where("_probe")
        .withColumns({name: F.when(time.isNotNull(), F.col(name)) for name in totals})
        .select(*dict.fromkeys([*probes.columns, *totals]))
    )
    if probe_splits.hot is None:
        return ordinary_df

    # Hot rows occur in every file, so materialize them once to avoid rescanning in each step below.
    hot_probes = _deduplicate(probe_splits.hot, once_by).withColumn(
        "_probe", F.lit(True)
    )
    combined_df = union_all(
        [hot_probes.withColumn("_asked", time), _deduplicate(fact_splits.hot, once_by)]
    )
    salt = F.monotonically_increasing_id() % (
        SALTS_PER_TASK * get_shuffle_partitions(probes)
    )
    combined_df = materialize(combined_df.withColumn("_salt", salt))

    # Probes with the same user and timestamp have the same totals, so compute those only once.
    aggregates = {**totals, "_asked": F.min if backwards else F.max}
    timestamp_totals = slice_by_time(merge_totals(combined_df, aggregates, INSTANT_KEY))
    probe_totals = compute_running_totals(
        timestamp_totals, aggregates, backwards=backwards
    ).where(F.col("_asked") == time)
    # Replicate the totals for each probe salt, so that a bulk payout does not land in one task.
    join_keys = [*INSTANT_KEY, "_salt"]
    hot_probes = combined_df.where("_probe").drop(*totals, "_asked")
    replicated_totals = (
        hot_probes.select(join_keys).distinct().join(probe_totals, INSTANT_KEY)
    )
    partitioned_probes = hot_probes.repartition(
        get_shuffle_partitions(probes), *join_keys
    )
    return SkewSplit(
        ordinary_df, partitioned_probes.join(replicated_totals, join_keys, "left")
    ).union()


def add_next_event_time(
    probes: DataFrame, events: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add `next_at`, the time of the user's first event strictly after each probe, or null."""
    time = F.col("created_date")
    facts = events.select(
        "user_id", (time - TICK).alias("created_date"), time.alias("next_at")
    )
    return join_totals_as_of(probes, facts, {"next_at": F.min}, hot, backwards=True)
