"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Each representative is indexed by its 128 coordinate-value pairs. Similar documents collide in at
   least `threshold` posting lists, so prefix filtering can skip a document's `threshold - 1`
   longest lists: at least one collision falls in the prefix of shorter ones. Common shingles
   therefore never generate candidates on their own.
3. When a posting list is self-joined, a pair is pruned if its remaining lists, excluding those
   where the two-bit sketches of the values differ, cannot reach the threshold.
4. Collisions are counted for the remaining pairs, and pairs that reach the threshold are verified
   against their full shingle sets.

Document pairs are never materialized. Documents that share the same long posting lists form a
family, and families are split into blocks. Comparing one or two blocks emits just enough edges to
connect their similar documents. The first pass compares each block with itself and its family's
anchor (its most representative member), which connects any number of near copies in linear time.
The second pass self-joins the posting lists at family level and compares all blocks that could
still contain an edge between two components, so that none is missed. Each pass fetches a text once:
cross-block comparisons use packed sets, in which shared shingles are stored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpulse.llm.components import connected_components
from ledgerpulse.llm.runtime import (
    salted_join,
    apply_text_udf,
    checkpoint,
    checkpoint_and_count,
)
from ledgerpulse.llm.set_blocks import PACKED_BLOCK_SCHEMA, SetBlock
from ledgerpulse.llm.signatures import (
    SIGNATURE_LENGTH,
    MASK_WORDS,
    SIGNATURE_SCHEMA,
    SKETCH_WORDS,
    match_threshold,
    sign,
)
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.skew import get_shuffle_partitions

# Coordinates per batch when computing posting list sizes. This bounds the largest shuffle.
COORDINATE_BATCH_SIZE = 64
# Target block size in documents, or in shingles when the documents are long.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 2**19
# Maximum number of block memberships to broadcast (8 MB). Above this, the texts are shuffled.
BROADCAST_SEATS = 250_000

_EDGES_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near duplicates.

    Attributes:
        shingle_words: Number of words per shingle. A-Z are lowercased first.
        similarity: Minimum Jaccard similarity between the two sets of distinct shingles.
        miss_probability: Allowed MinHash false negative rate for a pair at exactly that similarity.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_probability: float = 1e-6

    @cached_property
    def threshold(self) -> int:
        """Minimum number of signature collisions for a candidate pair."""
        return match_threshold(self.similarity, self.miss_probability)

    def links(self, one: SetBlock, other: SetBlock) -> pa.Table:
        """Return enough edges to connect all similar documents across two blocks, or within one."""
        min_similarity = Fraction(self.similarity).limit_denominator(10_000)
        return pa.concat_tables(one.links(other, self.threshold, min_similarity))


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. Shingles are compared by their 64-bit hashes.

    A text shorter than a shingle counts as one shingle. A null text or one without words has no
    shingles and is never matched. A row with a null id is never matched either; it is kept, with a
    null component. Rows that share an id are treated as one document, which can match on any of its
    texts. Other columns are not read, and empty input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signature = apply_text_udf(
        partial(sign, shingle_words=config.shingle_words), SIGNATURE_SCHEMA, "text"
    )
    signatures = texts.select("doc_id", signature.alias("set")).select(
        "doc_id", "set.*"
    )
    signatures = checkpoint(
        signatures.withColumn("row", F.monotonically_increasing_id())
    )
    comparable = signatures.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives, duplicate_edges = _split_exact_duplicates(comparable)

    postings = checkpoint(_prefix_postings(representatives, config.threshold))
    members = checkpoint(_assign_families(postings))
    edges = _link_within_blocks(_fetch(texts, _blocks_with_anchors(members)), config)
    components = connected_components(duplicate_edges.union(edges))

    memberships, comparisons = _plan_cross_block_comparisons(
        postings, members, components, config.threshold
    )
    edges, edge_count = checkpoint_and_count(
        _link_across_blocks(_fetch(texts, memberships), comparisons, config)
    )
    if edge_count:
        components = connected_components(components.union(edges))

    return (
        salted_join(
            signatures.select("doc_id", "n_shingles"), components, "doc_id", "left"
        )
        .withColumn("kept", F.col("component_id").isNull())
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    groups = group_near_duplicates(docs, config).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids, repeated_kept_count = checkpoint_and_count(
        id_counts.where(~F.col("kept") | (F.col("count") > 1)).drop("count"),
        F.col("kept"),
    )
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti")
    if repeated_kept_count:
        repeated_docs = docs.join(duplicate_ids.where("kept"), "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(docs["*"])


def _split_exact_duplicates(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first row for each distinct shingle set, and edges from its duplicates to it."""
    fingerprints = signatures.select("fingerprint", "doc_id", "row")
    first = F.min(F.struct("doc_id", "row")).alias("first")
    groups = (
        fingerprints.groupBy("fingerprint")
        .agg(first, F.count("*").alias("size"))
        .where("size > 1")
    )
    duplicates = salted_join(fingerprints, checkpoint(groups), "fingerprint").where(
        F.col("row") != F.col("first.row")
    )
    duplicates = checkpoint(
        duplicates.select("row", "doc_id", F.col("first.doc_id").alias("component_id"))
    )
    return signatures.join(
        duplicates.select("row"), "row", "left_anti"
    ), duplicates.drop("row")


def _posting_list_stats(signatures: DataFrame, first: int) -> DataFrame:
    """Return each posting list's `count` and first row (`head`) for one batch of coordinates.

    The batch starts at `first`. A document's singleton lists are summed under a null `entry`.
    """
    entries = F.slice("signature", first + 1, COORDINATE_BATCH_SIZE)
    postings = signatures.select("row", F.explode(entries).alias("entry"))
    list_stats = postings.groupBy("entry").agg(
        F.count("*").alias("count"), F.min("row").alias("head")
    )
    shared_entry = F.when(F.col("count") > 1, F.col("entry")).alias("entry")
    return checkpoint(
        list_stats.groupBy(shared_entry, "head").agg(F.sum("count").alias("count"))
    )


def _filter_candidates(
    signatures: DataFrame, list_stats: DataFrame, threshold: int
) -> DataFrame:
    """Keep documents in at least `threshold` shared posting lists, since no others can match."""
    singleton_counts = list_stats.where(F.col("entry").isNull()).select(
        F.col("head").alias("row"), "count"
    )
    totals = (
        singleton_counts.union(signatures.select("row", F.lit(0)))
        .groupBy("row")
        .agg(F.sum("count"))
    )
    candidates = totals.toDF("row", "alone").where(
        SIGNATURE_LENGTH - F.col("alone") >= threshold
    )
    # The candidates grow with the corpus, so avoid a broadcast and shuffle the signatures once.
    return checkpoint(
        signatures.join(candidates.hint("shuffle_hash"), "row", "left_semi")
    )


def _prefix_postings(signatures: DataFrame, threshold: int) -> DataFrame:
    """Return a posting per `entry` in each document's prefix, with a `sketch` of remaining lists.

    The sketch covers the current list and the longer ones. Singleton lists produce no pairs but
    count towards the prefix. Most documents have so many of them that they get no postings at all.
    """
    batch_starts = range(0, SIGNATURE_LENGTH, COORDINATE_BATCH_SIZE)
    list_stats = union_all(
        _posting_list_stats(signatures, start) for start in batch_starts
    )
    candidates = _filter_candidates(signatures, list_stats, threshold)
    shared_lists = list_stats.dropna(subset="entry")
    postings = candidates.select("row", F.explode("signature").alias("entry"))
    doc_window = Window.partitionBy("row").orderBy(F.desc("count"), F.desc("entry"))
    cumulative_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    coordinate = F.col("entry").bitwiseAND(SIGNATURE_LENGTH - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), coordinate % 64)
    masks = [
        F.bit_or(F.when(F.shiftright(coordinate, 6) == word, bit).otherwise(0)).over(
            cumulative_window
        )
        for word in range(MASK_WORDS)
    ]
    # Re-key each posting list by its first row and coordinate, which compress well.
    list_key = F.col("head") * SIGNATURE_LENGTH + coordinate
    shared_postings = salted_join(postings, shared_lists, "entry").select(
        "row", "count", list_key.alias("entry")
    )
    ranked = shared_postings.withColumns(
        {"rank": F.row_number().over(doc_window), "ahead": F.array(*masks)}
    )
    sketch = F.col("sketch")
    remaining_mask = F.col("ahead")
    masked_sketch = F.array(
        *(
            sketch[n].bitwiseAND(remaining_mask[n % MASK_WORDS])
            for n in range(SKETCH_WORDS)
        )
    )
    return (
        ranked.where(F.col("rank") >= threshold)
        .join(candidates, "row")
        .select(
            "entry",
            "count",
            "row",
            "doc_id",
            "n_shingles",
            masked_sketch.alias("sketch"),
        )
    )


def _assign_families(postings: DataFrame) -> DataFrame:
    """Return each indexed document's `family`, anchor score (`typical`) and block share (`room`).

    The family key is derived from the first row of the longest posting lists in the prefix. This
    co-locates similar documents and does not affect the results.
    """
    head = F.col("entry").bitwiseAND(-SIGNATURE_LENGTH).alias("head")
    sort_key = F.struct(-F.floor(F.log2("count")), head)
    block_share = F.greatest(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
    )
    return postings.groupBy("row", "doc_id", block_share.alias("room")).agg(
        F.min(sort_key).head.alias("family"), F.sum("count").alias("typical")
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add each member's `block`, and its family's number of `blocks`, `size` and `anchor`."""
    family_stats = members.groupBy("family").agg(
        F.ceil(F.sum("room")).alias("blocks"),
        F.count("*").alias("size"),
        F.max(F.struct("typical", "row")).row.alias("anchor"),
    )
    block = F.pmod(F.xxhash64("row"), F.col("blocks"))
    return salted_join(members, family_stats, "family").withColumn("block", block)


def _block_indices(block_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1)


def _block_memberships(blocks: DataFrame, component_col: str) -> DataFrame:
    block_key = F.xxhash64("family", "block").alias("block")
    return blocks.select(
        block_key, "doc_id", F.col(component_col).alias("component_id")
    )


def _blocks_with_anchors(members: DataFrame) -> DataFrame:
    """Return block memberships, replicating each family's anchor to all of its blocks."""
    is_anchor = F.col("row") == F.col("anchor")
    target_blocks = F.when(is_anchor, _block_indices("blocks")).otherwise(
        F.array("block")
    )
    blocks = (
        _assign_blocks(members)
        .where("size > 1")
        .withColumn("block", F.explode(target_blocks))
    )
    return _block_memberships(blocks, "doc_id")


def _plan_cross_block_comparisons(
    postings: DataFrame, members: DataFrame, components: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the memberships and comparison plan for blocks that may connect two components.

    For each block, `hosts` lists the target blocks it is sent to, and `is_host` says whether it is
    itself a target. A component larger than one block becomes its own family, which needs no
    self-comparison.
    """
    labelled = members.join(components, "doc_id", "left")
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    large_components = (
        labelled.groupBy("component_id")
        .agg(F.sum("room").alias("rooms"))
        .where("rooms > 1")
    )
    regrouped = salted_join(
        _assign_blocks(labelled), large_components, "component_id", "left"
    ).select(
        *(name for name in labelled.columns if name != "family"),
        F.nvl2("rooms", F.xxhash64("component_id"), "family").alias("family"),
        F.xxhash64("family", "block").alias("first_cell"),
    )
    blocks = checkpoint(_assign_blocks(regrouped))

    pairs = _find_candidate_family_pairs(postings.join(blocks, "row"), threshold)
    source_key = F.xxhash64("one.family", "guest")
    target_key = F.xxhash64("other.family", "host")
    comparisons = checkpoint(
        pairs.withColumn("guest", F.explode(_block_indices("one.blocks")))
        .withColumn("host", F.explode(_block_indices("other.blocks")))
        .where("one.family != other.family OR guest <= host")
        .select(
            F.stack(F.lit(2), source_key, target_key, target_key).alias("block", "host")
        )
        .groupBy("block")
        .agg(
            F.collect_list("host").alias("hosts"),
            F.bool_or(F.isnull("host")).alias("is_host"),
        )
    )
    return (
        _block_memberships(blocks, "component_id").join(
            comparisons, "block", "left_semi"
        ),
        comparisons,
    )


def _find_candidate_family_pairs(postings: DataFrame, threshold: int) -> DataFrame:
    """Return the family pairs (`one`, `other`) that share a posting list and are not pruned.

    A family appears once per list, with the union of its members' sketches. A list longer than a
    block is salted to split its self-join across tasks. `one` is the smaller family, because its
    blocks are replicated to those of `other`.
    """

    def value_if_constant(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    sketch = F.array(
        *(F.bit_or(F.col("sketch")[n]) for n in range(SKETCH_WORDS))
    ).alias("sketch")
    common_values = map(value_if_constant, ("component_id", "first_cell"))
    summary = F.struct(
        "family",
        "blocks",
        F.struct("size", "family").alias("rank"),
        sketch,
        *common_values,
    )
    num_salts = F.ceil(F.col("count") / BLOCK_DOCUMENTS).alias("parts")
    family_postings = postings.groupBy(
        "entry", num_salts, "family", "blocks", "size"
    ).agg(summary.alias("slot"))
    family_postings = checkpoint(
        family_postings.select("entry", "parts", "slot"), "zstd"
    )
    salted = family_postings.select(
        "entry", F.pmod(F.xxhash64("slot.family"), F.col("parts")), "slot"
    )
    replicated = family_postings.select(
        "entry", F.explode(_block_indices("parts")), "slot"
    )

    left, right = F.col("one"), F.col("other")
    matching_bits = [
        left.sketch[n].bitwiseAND(right.sketch[n]) for n in range(SKETCH_WORDS)
    ]
    max_collisions = sum(
        F.bit_count(
            reduce(
                lambda acc, mask: acc.bitwiseOR(mask), matching_bits[word::MASK_WORDS]
            )
        )
        for word in range(MASK_WORDS)
    )
    is_resolved = (left.component_id == right.component_id) | (
        left.first_cell == right.first_cell
    )
    return (
        salted.toDF("entry", "part", "one")
        .join(replicated.toDF("entry", "part", "other"), ["entry", "part"])
        .where(
            (left.rank <= right.rank)
            & ~is_resolved.eqNullSafe(True)
            & (max_collisions >= threshold)
        )
        .select(
            F.struct("one.family", "one.blocks"),
            F.struct("other.family", "other.blocks"),
        )
        .toDF("one", "other")
        .distinct()
    )


def _fetch(texts: DataFrame, seats: DataFrame) -> DataFrame:
    """Join block memberships (`seats`) to their document texts."""
    seats, row_count = checkpoint_and_count(seats)
    return texts.join(
        F.broadcast(seats) if row_count <= BROADCAST_SEATS else seats, "doc_id"
    )


def _link_within_blocks(block_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def find_edges(docs: pa.Table) -> pa.Table:
        block = SetBlock.of_texts(docs, config.shingle_words)
        return config.links(block, block)

    return block_docs.groupBy("block").applyInArrow(find_edges, _EDGES_SCHEMA)


def _link_across_blocks(
    block_docs: DataFrame, comparisons: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def pack_block(docs: pa.Table, block_plan: pa.Table) -> pa.Table:
        sets = SetBlock.of_texts(docs, config.shingle_words).pack()
        # Hashing can leave a block without documents.
        return block_plan.append_column("sets", sets)[: len(docs)]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                blocks = (
                    SetBlock.unpack(packed[row : row + 1]) for packed in batch.columns
                )
                yield from config.links(*blocks).to_batches()

    by_block = block_docs.groupBy("block").cogroup(comparisons.groupBy("block"))
    packed = checkpoint(
        by_block.applyInArrow(
            pack_block, f"{comparisons.schema.toDDL()}, sets {PACKED_BLOCK_SCHEMA}"
        ),
        "zstd",
    )
    sources = packed.select(F.explode("hosts"), "sets").toDF("block", "guest")
    targets = packed.where("is_host").select("block", "sets")
    block_pairs = sources.repartition(get_shuffle_partitions(sources), "block").join(
        targets, "block"
    )
    return block_pairs.select("guest", "sets").mapInArrow(find_edges, _EDGES_SCHEMA)
