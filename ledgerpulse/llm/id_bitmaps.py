"""Rank documents by ID within each group, without sorting the documents.

Each group's IDs form a sparse bitmap that stores only non-empty 64-bit words. A directory of
popcounts gives the number of IDs before each word. An ID's rank is that count plus the number of
lower bits set in its own word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpulse.llm.runtime import salted_join, checkpoint, checkpoint_and_count
from ledgerpulse.operators.ranking import add_cumulative_counts
from ledgerpulse.operators.skew import explode_range

# Bits of the word index covered by each directory level, lowest first; the root covers the last 16.
# A node has at most 2**bits entries, regardless of group size.
DIRECTORY_BITS = (10, 16, 16)

# Sentinel word index that sorts null IDs after the largest possible ID.
_NULL_WORD = 2**57


def group_scoped_key(index: Column | str) -> Column:
    """Build a composite key from `index` and the row's `group`."""
    return F.concat_ws(":", index, "group")


def rank_by_id(df: DataFrame, tie_break_col: str) -> DataFrame:
    """Add `position`, each row's zero-based rank by ascending `doc_id` within its `group`.

    `df` is read more than once, and `group` must not be null. A bitmap cannot represent duplicates,
    so rows that share an ID are ordered by the hex digest in `tie_break_col`. Null IDs sort last
    and use the same tie-breaker.
    """
    word_index = F.coalesce(F.shiftright("doc_id", 6), F.lit(_NULL_WORD))
    bits = F.zeroifnull(F.bit_or(_shift_to_id_bit(1)))
    bitmaps = df.groupBy("group", word_index.alias("number")).agg(
        bits.alias("bits"), (F.count("*") - F.bit_count(bits)).alias("ties")
    )
    bitmaps, n_ties = checkpoint_and_count(bitmaps, F.col("ties"))
    with_sizes = bitmaps.withColumn("size", F.bit_count("bits") + F.col("ties"))
    directory = _add_prefix_counts(with_sizes, DIRECTORY_BITS)
    directory = checkpoint(
        directory.select(
            group_scoped_key("number").alias("word"), "bits", "ties", "before"
        )
    )

    keyed = df.withColumn("word", group_scoped_key(word_index))
    rank = F.col("before") + F.bit_count(
        F.col("bits").bitwiseAND(F.bitwise_not(_shift_to_id_bit(-1)))
    )
    ranked = salted_join(keyed, directory.where("ties = 0"), "word")
    ranked = ranked.select(*df.columns, rank.alias("position"))
    if not n_ties:
        return ranked
    tied = salted_join(
        keyed, directory.where("ties > 0").select("word", "before"), "word"
    )
    return ranked.union(_rank_ties(tied, tie_break_col).select(ranked.columns))


def _shift_to_id_bit(value: int) -> Column:
    return F.call_function(
        "shiftleft", F.lit(value).cast("long"), F.pmod("doc_id", 64).cast("int")
    )


def _add_prefix_counts(df: DataFrame, levels: tuple[int, ...]) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size` within each group, ordered by `number`."""
    keyed = df.withColumn(
        "node", F.shiftright("number", levels[0]) if levels else F.lit(0)
    )
    node_window = Window.partitionBy("group", "node").orderBy("number")
    local_sums = keyed.withColumn(
        "before", F.sum("size").over(node_window) - F.col("size")
    )
    if not levels:
        return local_sums
    node_sizes = (
        keyed.groupBy("group", "node")
        .agg(F.sum("size"))
        .toDF("group", "number", "size")
    )
    node_offsets = _add_prefix_counts(node_sizes, levels[1:]).select(
        "group", "number", "before"
    )
    joined = local_sums.join(
        node_offsets.toDF("group", "node", "start"), ["group", "node"]
    )
    return joined.withColumn("before", F.col("start") + F.col("before")).drop("start")


def _rank_ties(df: DataFrame, digest_col: str) -> DataFrame:
    """Rank rows in bitmap words with ties. Identical rows are aggregated, then exploded again."""
    bucket = F.struct("doc_id", F.substring(digest_col, 1, 3))
    cumulative = add_cumulative_counts(
        df.groupBy(df.columns).count(), ["word"], ["doc_id", digest_col], bucket
    )
    position = F.col("before") + F.col("below") + F.col("copy") - 1
    return explode_range(cumulative, F.col("count"), "copy").withColumn(
        "position", position
    )
