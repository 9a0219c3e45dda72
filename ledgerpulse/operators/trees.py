"""Roots, depths and subtree sizes in a forest given by parent pointers."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerpulse.operators.skew import HotKeys, join_lookup
from ledgerpulse.sources.workspace import write_scratch


def _pointer_jump(nodes: DataFrame, hops: int) -> DataFrame:
    """Run one iteration of `resolve_hierarchy`, doubling the jump distance from `hops`."""
    unresolved_df = nodes.where(F.isnotnull("ancestor"))
    ancestor_lookup = nodes.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "root", "depth").alias("above"),
    )
    depth = F.col("above.depth") + hops
    updated_df = join_lookup(
        unresolved_df, ancestor_lookup, HotKeys.of(unresolved_df, "ancestor"), "inner"
    ).select("node", "above.ancestor", "above.root", depth.alias("depth"), "size")
    size_contributions = unresolved_df.select(F.col("ancestor").alias("node"), "size")
    return (
        nodes.where(F.isnull("ancestor"))
        .unionByName(updated_df)
        .unionByName(size_contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("ancestor", "root", "depth")),
            F.sum("size").alias("size"),
        )
    )


def resolve_hierarchy(edges: DataFrame) -> DataFrame:
    """Compute `root`, `depth` and `descendants` from rows of a unique `node` and its `parent`.

    A node whose parent is null or unknown is a root. All three results are null for nodes in or
    below a cycle. Pointer jumping doubles the jump distance on each iteration, so a chain of a
    million nodes takes twenty iterations.

    At jump distance r, `ancestor` is the node exactly r hops up, or null once the root is known,
    and `size` counts the nodes fewer than r hops down, including the node itself.
    """
    parent_lookup = edges.select(
        F.col("node").alias("parent"), F.col("node").alias("ancestor")
    )
    is_root = F.isnull("ancestor")
    nodes = join_lookup(edges, parent_lookup, HotKeys.of(edges, "parent")).select(
        "node",
        "ancestor",
        F.when(is_root, F.col("node")).alias("root"),
        F.when(is_root, 0).cast("long").alias("depth"),
        F.lit(1).cast("long").alias("size"),
    )
    nodes, hops = write_scratch(nodes), 1
    while True:
        observation = Observation()
        # Depths are contiguous, so if no node is at the maximum resolvable depth, none is deeper.
        frontier_count = F.count_if(F.col("depth") == 2 * hops - 1).alias("at_edge")
        nodes = write_scratch(
            _pointer_jump(nodes, hops).observe(observation, frontier_count)
        )
        hops *= 2
        if not observation.get["at_edge"]:
            break
    descendants = F.when(F.isnotnull("root"), F.col("size") - 1)
    return nodes.select("node", "root", "depth", descendants.alias("descendants"))
