"""Connected components of a graph of documents, computed on Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.runtime import salted_join, checkpoint_and_count


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `doc_id` to its `component_id`, the smallest id (root) in its component.

    `pairs` has two id columns, in either order. Each iteration links every document to its smallest
    neighbour's smallest neighbour (pointer jumping) and moves its other edges to the parent nodes.
    Path lengths halve, and the number of edges never grows.
    """
    edges = _orient_edges(pairs.toDF("one", "other").dropna()).distinct()
    edges, num_changed = checkpoint_and_count(edges)
    while num_changed:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        low_parents = parents.toDF("low", "next")
        joined = salted_join(
            salted_join(edges, parents, "high"), low_parents, "low", "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        rewired = joined.select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("next", "low").alias("other"),
            (~is_parent_edge | F.col("next").isNotNull()).alias("moved"),
        )
        merged = (
            _orient_edges(rewired)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges, num_changed = checkpoint_and_count(merged, F.col("moved"))
    return edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"high": F.greatest("one", "other"), "low": F.least("one", "other")}
    return (
        edges.where(F.col("one") != F.col("other"))
        .withColumns(endpoints)
        .drop("one", "other")
    )
