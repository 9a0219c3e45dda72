"""Table changelogs as signed rows: `sign` is 1 for an insert and -1 for a retraction.

An update is a retraction plus an insert. The changelog is append-only, and the current state of the
table, or of any user's rows, is what remains after opposite changes cancel out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.skew import HotKeys, explode_range, join_lookup
from ledgerpulse.sources.workspace import write_scratch


def to_signed_changes(df: DataFrame, sign: int = 1) -> DataFrame:
    """Mark rows as inserts, or as retractions if `sign` is -1."""
    return df.withColumn("sign", F.lit(sign))


def _compute_net_counts(changes: DataFrame) -> DataFrame:
    value_cols = changes.drop("sign").columns
    return changes.groupBy(value_cols).agg(F.sum("sign").alias("net")).where("net != 0")


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Drop changes that cancel each other out. Duplicate rows are counted individually."""
    expanded = explode_range(_compute_net_counts(changes), F.abs("net"), "copy")
    return expanded.withColumn("sign", F.signum("net").cast("int")).drop("net", "copy")


def replay_changelog(changes: DataFrame) -> DataFrame:
    """Reconstruct the current rows from a complete changelog."""
    return consolidate_changes(changes).drop("sign")


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the changes from `before` to `after`. Assumes unique keys and no deleted keys."""
    value_cols = after.drop(key).columns
    old = before.select(key, F.struct(*value_cols).alias("old"))
    joined = after.select(key, F.struct(*value_cols).alias("new")).join(
        old, key, "left"
    )
    return (
        joined.where(~F.col("new").eqNullSafe(F.col("old")))
        .selectExpr(key, "stack(2, new, 1, old, -1) AS (row, sign)")
        .where(F.isnotnull("row"))
        .select(key, "row.*", "sign")
    )


def row_digest(columns: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of the values that is sensitive to which columns are null."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def total_digest(digest: Column) -> Column:
    """Aggregate row digests, including duplicates, into an order-independent checksum string."""
    return F.sum(digest.cast("decimal(38, 0)")).cast("string")


class AffectedUsers:
    """The users referenced by the given tables, including the null id.

    Attributes:
        ids: The distinct user ids, materialized to scratch storage.
    """

    def __init__(self, *tables: DataFrame):
        self.ids = write_scratch(
            union_all(table.select("user_id") for table in tables).distinct()
        )
        self._has_null = not self.ids.where(F.isnull("user_id")).isEmpty()

    def rows_in(self, table: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Filter a table to the affected users."""
        matched = join_lookup(table, self.ids, hot, "left_semi")
        return (
            matched.unionByName(table.where(F.isnull("user_id")))
            if self._has_null
            else matched
        )

    def standing_in(self, log: DataFrame) -> DataFrame:
        """Reconstruct the affected users' current rows from a complete changelog.

        Regular users' changes are filtered, netted and expanded in a single shuffle by user.
        Only the few hot users and the null id go through the more expensive `replay_changelog`.
        """
        hot = HotKeys.of(log)
        is_hot_or_null = hot.matches | F.isnull("user_id")
        net = _compute_net_counts(hot.spread(log.where(~is_hot_or_null))).join(
            self.ids, "user_id", "semi"
        )
        copy_index = F.explode(F.sequence(F.lit(1), F.abs("net")))
        rows = net.withColumn("copy", copy_index).drop("net", "copy")
        skewed = HotKeys.listed(
            row.user_id for row in self.ids.where(is_hot_or_null).collect()
        )
        return (
            rows.unionByName(replay_changelog(log.where(skewed.matches)))
            if skewed.values
            else rows
        )
