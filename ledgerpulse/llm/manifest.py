"""A Merkle manifest: a root digest for a dataset, and a short inclusion proof for each document.

Each group's documents, sorted by ID, form the leaves of a tree, and the group roots (subroots) form
the leaves of a top-level tree. Each parent is the SHA-256 of its children's hex digests. A leaf's
position comes from a rank query on the group's ID bitmap. A node's position determines its parent
and slot, so each level is built by one aggregation with at most `fanout` rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import integer_divide
from ledgerpulse.llm.id_bitmaps import group_scoped_key, rank_by_id
from ledgerpulse.llm.runtime import salted_join, checkpoint
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.ranking import number_rows
from ledgerpulse.sources.tables import TableSet
from ledgerpulse.sources.workspace import resolve_output_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A proof has one step per level, from leaf to root, holding the left and right sibling digests.
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_WITHIN = "within_groups"
_ACROSS = "across_groups"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the fields, each as `<UTF-8 byte length>:<value>`, or `-` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        length_prefixed = F.concat(
            F.octet_length(value).cast("string"), F.lit(":"), value
        )
        return F.coalesce(length_prefixed, F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its proof, without needing the manifest."""
    return F.aggregate(
        proof, leaf, lambda acc, step: F.sha2(F.concat(step.left, acc, step.right), 256)
    )


class Manifest:
    """A manifest stored in a folder as `leaves`, `subroots` and one table per tree level.

    Attributes:
        root: The Merkle root of the dataset, or None if the dataset is empty.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = TableSet(spark, folder)
        if not self._tables.version:
            raise FileNotFoundError(f"no manifest has been built at {folder}")
        metadata = self._tables.notes
        self.root = metadata["root"]
        self.fields = metadata["fields"]
        self.fanout = metadata["fanout"]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        group_by: str = "lang",
        fields: Sequence[str] = FIELDS,
        fanout: int = 8,
        output: str | None = None,
    ) -> "Manifest":
        """Build the Merkle trees with one leaf per row and write them to `output`.

        Every `fanout` nodes share a parent, as does any remainder, until one node is left; a
        single leaf is its own root. Groups are sorted by UTF-8 bytes, nulls first. Null and empty
        fields hash differently, and texts are hashed in full. Duplicate rows each get a leaf.
        Within a group, null IDs sort last and ties are broken by digest. Other columns are not
        read.
        """
        if fanout < 2:
            raise ValueError(f"fanout must be at least 2, not {fanout}")
        spark = docs.sparkSession
        tables = TableSet(spark, resolve_output_folder(spark, output, "manifest"))
        group_key = F.coalesce(
            F.concat(F.lit("="), F.col(group_by).cast("string")), F.lit("")
        )
        hashed = docs.select(
            group_key, F.col("doc_id").cast("long"), leaf_digest(fields)
        )
        hashed = checkpoint(hashed.toDF("group", "doc_id", "digest"))
        tables.table("leaves").replace(rank_by_id(hashed, "digest"))
        subroots, within_height = _build_merkle_levels(
            tables, _WITHIN, tables.read("leaves"), fanout
        )

        numbered = number_rows(checkpoint(subroots), ["group"], "position")
        tables.table("subroots").replace(
            numbered.withColumn("position", F.col("position") - 1)
        )
        subroot_leaves = tables.read("subroots").withColumn("group", F.lit(""))
        root_df, across_height = _build_merkle_levels(
            tables, _ACROSS, subroot_leaves, fanout
        )
        root = next((row.digest for row in root_df.collect()), None)
        heights = {_WITHIN: within_height, _ACROSS: across_height}
        tables.commit(root=root, fields=list(fields), fanout=fanout, heights=heights)
        return cls(spark, tables.path)

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for every leaf."""
        return self._with_proofs(
            self._tables.read("leaves").select("doc_id", "group", "position")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the dataset, row by row.

        Each row gets its leaf's `proofs` columns, a `folded_root` recomputed from its fields and
        that proof, and a `verified` flag. A modified row is compared with the first leaf that has
        its ID. If there is no such leaf, its proof columns are null and `verified` is false.
        """
        hashed = docs.select(
            F.col("doc_id").cast("long"), leaf_digest(self.fields).alias("digest")
        )
        id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
        joined = checkpoint(hashed).withColumn("name", id_key)
        leaves = self._tables.read("leaves").withColumn("name", id_key)
        first_position = F.min(F.struct("group", "position"))
        for join_key in ("digest", "name"):
            first_leaves = leaves.groupBy(join_key).agg(
                first_position.alias(f"by_{join_key}")
            )
            joined = checkpoint(salted_join(joined, first_leaves, join_key, "left"))
        resolved = joined.withColumn("place", F.coalesce("by_digest", "by_name"))
        return (
            self._with_proofs(
                resolved.select("doc_id", F.col("digest").alias("claimed"), "place.*")
            )
            .withColumn("folded_root", compute_root_from_proof("claimed", "proof"))
            .withColumn(
                "verified", (F.col("folded_root") == F.col("root")).eqNullSafe(True)
            )
            .drop("claimed")
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        """Attach proofs, built top-down so they only reach full size after the last join."""
        subroots = self._tables.read("subroots")
        empty_proof = F.array().cast(_PROOF_SCHEMA)
        root_df = self._tables.read(
            f"{_ACROSS}/{self._tables.notes['heights'][_ACROSS]}"
        )
        root_df = root_df.select("group", "position", empty_proof.alias("proof"))
        subroot_proofs = self._children(self._lowest_parents(_ACROSS, root_df))
        groups = subroots.join(
            subroot_proofs.select("position", F.col("proof").alias("above")), "position"
        )
        initial_cols = {"position": F.lit(0).cast("long"), "proof": empty_proof}
        groups = groups.withColumnRenamed("digest", "subroot").withColumns(initial_cols)

        parents = self._lowest_parents(_WITHIN, groups).drop("group", "position")
        keyed_leaves = leaves.withColumn(
            "node", group_scoped_key(integer_divide(F.col("position"), self.fanout))
        )
        slot = (F.col("position") % self.fanout).cast("int")
        return salted_join(keyed_leaves, parents, "node", "left").select(
            *leaves.drop("group", "position").columns,
            F.get("slots", slot).alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            F.concat(self._proof_of(slot), "above").alias("proof"),
        )

    def _lowest_parents(self, tree: str, roots: DataFrame) -> DataFrame:
        """Return the parents of a tree's leaves, each with its `slots` and its own `proof`."""
        nodes = roots
        for level in range(self._tables.notes["heights"][tree], 0, -1):
            level_df = self._tables.read(f"{tree}/{level}").select(
                group_scoped_key("position"), "slots"
            )
            keyed_nodes = nodes.withColumn("node", group_scoped_key("position"))
            parents = keyed_nodes.join(level_df.toDF("node", "slots"), "node")
            nodes = self._children(parents)
        return parents

    def _children(self, parents: DataFrame) -> DataFrame:
        slot = F.col("slot")
        child_cols = {
            "position": F.col("position") * self.fanout + slot,
            "proof": self._proof_of(slot),
        }
        exploded = parents.withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.size("slots") - 1))
        )
        return exploded.withColumns(child_cols).drop("node", "slots", "slot")

    def _proof_of(self, slot: Column) -> Column:
        """Return the proof of the child at `slot`. Single-child nodes above a subroot add no step."""
        step = F.struct(
            F.array_join(F.slice("slots", 1, slot), "").alias("left"),
            F.array_join(F.slice("slots", slot + 2, self.fanout), "").alias("right"),
        )
        above_subroot = (F.size("proof") == 0) & (F.size("slots") == 1)
        return F.when(above_subroot, F.col("proof")).otherwise(
            F.array_prepend("proof", step)
        )


def _build_merkle_levels(
    tables: TableSet, tree: str, leaves: DataFrame, fanout: int
) -> tuple[DataFrame, int]:
    """Write as many levels as the largest group needs; return the group roots and tree height."""
    max_position = leaves.agg(F.max("position")).first()[0] or 0
    nodes, levels = leaves, []
    while not levels or max_position >= fanout ** len(levels):
        digest_by_slot = F.map_from_entries(
            F.collect_list(F.struct(F.col("position") % fanout, "digest"))
        )
        parents = (
            nodes.groupBy(
                "group", integer_divide(F.col("position"), fanout).alias("parent")
            )
            .agg(digest_by_slot.alias("filled"))
            .withColumn(
                "slots", F.array_compact(F.array(*map(_get_slot, range(fanout))))
            )
            .select("group", "parent", "slots", F.sha2(F.array_join("slots", ""), 256))
        )
        level_table = tables.table(f"{tree}/{len(levels) + 1}")
        level_table.replace(parents.toDF("group", "position", "slots", "digest"))
        nodes = level_table.read()
        levels.append(
            nodes.where("position = 0").withColumn("level", F.lit(len(levels) + 1))
        )

    # A group's root is its highest node with multiple children, falling back to its only leaf.
    has_multiple_children = F.size("slots") > 1
    top_digest = F.max_by("digest", F.when(has_multiple_children, F.col("level")))
    root = F.coalesce(top_digest, F.min_by(F.col("slots")[0], "level"))
    return union_all(levels).groupBy("group").agg(root.alias("digest")), len(levels)


def _get_slot(slot: int) -> Column:
    return F.try_element_at("filled", F.lit(slot).cast("long"))
