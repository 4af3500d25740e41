"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.session import checkpoint


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with the node it was merged into, if any."""
    joined = df.join(mapping.toDF(node_col, "merged_into"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("merged_into", node_col)).select(
        *df.columns
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order endpoints so that `a` < `b`, and drop self-loops and duplicate edges."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` representative.

    Each iteration merges every node into the minimum of itself and its neighbours. Nodes are
    compared by hash, so the graph shrinks by a constant factor regardless of topology, and even
    a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Nodes with only self-loops are excluded.
    """
    hashed_cols = (
        F.struct(F.xxhash64(name), F.col(name).alias("id")).alias(name) for name in "ab"
    )
    remaining = checkpoint(_canonicalize_edges(edges.select(*hashed_cols)))
    mappings = []
    while True:
        endpoints = remaining.select(F.explode(F.array("a", "b")).alias("node"), "a")
        mapping = checkpoint(
            endpoints.groupBy("node").agg(F.min("a").alias("component"))
        )
        mappings.append(mapping)
        remaining = checkpoint(
            _canonicalize_edges(
                _relabel_nodes(_relabel_nodes(remaining, "a", mapping), "b", mapping)
            )
        )
        if remaining.isEmpty():
            break
    # Later mappings are smaller, so composing them in reverse order minimizes join sizes.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components.select(
        *(F.col(name)["id"].alias(name) for name in components.columns)
    )
