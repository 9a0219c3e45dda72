"""Hot key detection and data skew mitigation.

A company account can hold a third of all transactions, while other users have a few dozen each.
Splitting every user's rows would cost several extra shuffles of the whole table, so hot keys are
detected first and only their rows take the more expensive path. The choice of hot keys affects
how work is distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators.joins import union_all
from ledgerpulse.settings import HOT_KEY_ROWS, TASK_ROWS

# Up to this many rows, processing a key in one task is faster than splitting it.
MIN_HOT_KEY_ROWS = 50_000
# One task can sort this many events in a few tens of megabytes.
ROWS_PER_TASK = 500_000
# The most frequent keys are listed first, so a key cut off holds at most 1/N of the rows.
MAX_HOT_KEYS = 10_000
# Key counts are estimated from a sample in which a hot key appears at least this many times.
SAMPLES_PER_HOT_KEY = 500
# Even all 17,576 possible three-letter codes would fit in this many bytes.
MAX_CODE_LIST_BYTES = 1024 * 1024


class SkewSplit(NamedTuple):
    """A DataFrame split into ordinary-key and hot-key rows; `hot` is None if no key is hot."""

    ordinary: DataFrame
    hot: DataFrame | None

    def both(self, transform: Callable[[DataFrame], DataFrame]) -> SkewSplit:
        """Apply a transformation to both splits."""
        return SkewSplit(transform(self.ordinary), self.hot).hot_only(transform)

    def hot_only(self, transform: Callable[[DataFrame], DataFrame]) -> SkewSplit:
        """Apply a transformation to the hot split only."""
        return (
            self if self.hot is None else SkewSplit(self.ordinary, transform(self.hot))
        )

    def union(self) -> DataFrame:
        """Union the splits, dropping any helper columns from the hot split."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.union(self.hot.select(self.ordinary.columns))


class HotKeys:
    """The values of `key` that have more rows than an average shuffle partition.

    They are detected lazily across all DataFrames returned by `tables`, then cached. Set
    `spark.ledgerpulse.hotKeyRows` to use a fixed row threshold instead of that average.
    """

    def __init__(self, tables: Callable[[], Sequence[DataFrame]], key: str = "user_id"):
        self._tables = tables
        self.key = key

    @classmethod
    def of(cls, df: DataFrame, key: str = "user_id") -> HotKeys:
        """Return the hot keys of a single DataFrame."""
        return cls(lambda: [df], key)

    @classmethod
    def listed(cls, values: Iterable, key: str = "user_id") -> HotKeys:
        """Create an instance from known hot key values, skipping detection."""
        hot_keys = cls(list, key)
        hot_keys.values = list(values)
        return hot_keys

    @cached_property
    def values(self) -> list:
        """The hot key values, most frequent first; may include null."""
        return self._survey[0]

    @cached_property
    def _survey(self) -> tuple[list, int]:
        """The hot key values and the estimated total row count, or 0 if all tables are small."""
        tables = self._tables()
        if all(map(is_small, tables)):
            # Tables small enough to broadcast cannot overload a single task.
            return [], 0
        keys_df = union_all(table.select(self.key) for table in tables)
        fixed_threshold = keys_df.sparkSession.conf.get(HOT_KEY_ROWS, None)
        min_rows = int(fixed_threshold or MIN_HOT_KEY_ROWS)
        fraction = SAMPLES_PER_HOT_KEY / max(min_rows, SAMPLES_PER_HOT_KEY)
        sample_df = keys_df.sample(fraction, seed=0)
        key_counts = sample_df.rollup(self.key).agg(
            F.grouping(self.key).alias("is_total"), F.count("*").alias("size")
        )
        top_counts = key_counts.orderBy(F.desc("is_total"), F.desc("size")).take(
            1 + MAX_HOT_KEYS
        )

        sample_size = top_counts[0]["size"] if top_counts else 0
        threshold = min_rows * fraction
        if not fixed_threshold:
            threshold = max(threshold, sample_size / get_shuffle_partitions(keys_df))
        values = [row[self.key] for row in top_counts[1:] if row["size"] > threshold]
        return values, round(sample_size / fraction)

    @cached_property
    def matches(self) -> Column:
        """Whether a row's key is hot; never null."""
        non_null_values = [value for value in self.values if value is not None]
        key = F.col(self.key)
        if None in self.values:
            return key.isNull() | key.isin(non_null_values)
        return key.isNotNull() & key.isin(non_null_values)

    def split(self, df: DataFrame) -> SkewSplit:
        """Split a DataFrame into ordinary-key and hot-key rows."""
        if not self.values:
            return SkewSplit(df, None)
        return SkewSplit(df.where(~self.matches), df.where(self.matches))

    def tasks(self, spark: SparkSession) -> int | None:
        """Return the task count at `spark.ledgerpulse.taskRows` rows each, or None if one suffices.

        The count is never below Spark's default parallelism.
        """
        _, row_count = self._survey
        num_tasks = -(-row_count // int(spark.conf.get(TASK_ROWS, str(ROWS_PER_TASK))))
        return (
            max(num_tasks, spark.sparkContext.defaultParallelism)
            if num_tasks > 1
            else None
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by key into `tasks` partitions, leaving small inputs unchanged.

        Spark would size partitions by compressed bytes and cap their number at the session's
        shuffle partitions. Narrow rows take many times that size once sorted or grouped.
        """
        num_partitions = self.tasks(df.sparkSession)
        return df.repartition(num_partitions, self.key) if num_partitions else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(table: DataFrame) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_codes(codes: DataFrame) -> DataFrame:
    """Broadcast a code lookup table to avoid a skewed shuffle on a low-cardinality join key.

    A table larger than `MAX_CODE_LIST_BYTES` gets no hint and is left to a shuffle join.
    """
    return (
        F.broadcast(codes)
        if _estimate_size_bytes(codes) <= MAX_CODE_LIST_BYTES
        else codes
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, hot: HotKeys | None = None, how: str = "left"
) -> DataFrame:
    """Join events to a lookup table with one row per key ("left", "inner" or "left_semi").

    Spark broadcasts a small lookup. Otherwise this is a salted shuffle join: each hot key's rows
    are distributed across the shuffle partitions and its lookup row is replicated for every salt.
    """
    hot = hot or HotKeys.of(df)
    if is_small(lookup_df) or not hot.values:
        return df.join(lookup_df, hot.key, how)

    num_salts = get_shuffle_partitions(df)
    # Salting by input partition id separates even exact duplicates and is stable on task retries.
    salt = F.when(hot.matches, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(hot.matches, num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", salt)
        .join(
            lookup_df.withColumn("_salt", F.explode(all_salts)), [hot.key, "_salt"], how
        )
        .drop("_salt")
    )


def explode_range(
    df: DataFrame, end: Column, output_col: str, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row with `output_col` running from 1 through `end`, which must be at least 1.

    Long ranges are split into chunks that are exploded in parallel.
    """
    chunk_starts = F.sequence(F.lit(1).cast("long"), end, F.lit(chunk))
    chunks_df = df.withColumn("_start", F.explode(chunk_starts)).repartition(
        *df.columns, "_start"
    )
    chunk_values = F.sequence("_start", F.least(F.col("_start") + (chunk - 1), end))
    return chunks_df.withColumn(output_col, F.explode(chunk_values)).drop("_start")
