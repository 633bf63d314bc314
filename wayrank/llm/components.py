"""Connected components of a graph of document ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayrank.llm.documents import checkpoint_and_clean_shuffle
from wayrank.operators.skew import broadcast_if_small

MAX_EDGES_PER_TASK = 500_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each pair of indices (union-find). A label is the smallest index in its component."""
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable id. Nodes that map to themselves are omitted.

    ``edges`` has two id columns. Each round links every node to its smallest neighbour and contracts the
    resulting trees; every two rounds at least halve the node count. Once at most ``task_edges`` edges remain,
    the rest of the graph is processed in a single task.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = checkpoint_and_clean_shuffle(
        edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
        ).distinct()
    )
    if edges.count() <= task_edges:
        return edges.repartition(1).mapInArrow(_find_local_components, edges.schema)
    roots = _compress_paths(
        edges.groupBy("node").agg(F.min("component").alias("component"))
    )
    root_components = connected_components(
        relabel(relabel(edges.toDF("a", "b"), "a", roots), "b", roots), task_edges
    )
    return checkpoint_and_clean_shuffle(
        relabel(roots, "component", root_components).unionByName(root_components)
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids."""
    joined = df.join(
        broadcast_if_small(components.toDF(column, "_component")), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        *df.columns
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root by pointer jumping, which halves path lengths on each iteration."""
    parents = checkpoint_and_clean_shuffle(parents)
    while not parents.join(
        parents.select(F.col("node").alias("component")), "component", "left_semi"
    ).isEmpty():
        parents = checkpoint_and_clean_shuffle(relabel(parents, "component", parents))
    return parents


def _find_local_components(batches):
    endpoints = [np.stack([batch["node"], batch["component"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        components = nodes[
            merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch(
            {
                "node": nodes[components != nodes],
                "component": components[components != nodes],
            }
        )
