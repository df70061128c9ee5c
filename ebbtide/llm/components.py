"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.session import checkpoint

# The graph is contracted until it has at most this many edges, then solved in a single task.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` must have two non-null integer columns. Each node is attached to its smallest
    neighbour and the resulting trees are contracted, which at least halves the node count every
    two rounds. High-degree nodes add no extra cost, since neighbours are only aggregated or joined.
    """
    endpoints = edges_df.columns
    graph_df = checkpoint(
        edges_df.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
        .filter("node != root")
        .distinct()
    )
    if graph_df.count() <= task_links:
        return checkpoint(
            graph_df.coalesce(1).mapInArrow(
                _find_partition_components, "node long, root long"
            )
        )
    forest_df = _compress_paths(
        graph_df.groupBy("node").agg(F.min("root").alias("root"))
    )
    contracted_df = map_to_roots(
        map_to_roots(graph_df, "node", forest_df), "root", forest_df
    )
    components_df = connected_components(contracted_df, task_links)
    return checkpoint(
        map_to_roots(forest_df, "root", components_df).unionByName(components_df)
    )


def map_to_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup_df = roots_df.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("_root", column))
        .select(*df.columns)
    )


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the root of each node ``0 .. n_nodes - 1`` of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Link each node directly to its root by pointer jumping, which halves the depth per pass."""
    forest_df = checkpoint(forest_df)
    while not forest_df.join(
        forest_df.selectExpr("node AS root"), "root", "left_semi"
    ).isEmpty():
        forest_df = checkpoint(map_to_roots(forest_df, "root", forest_df))
    return forest_df


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack((batch["node"], batch["root"])) for batch in batches]
    if edges:
        nodes, endpoints = np.unique(
            np.concatenate(edges).astype(np.int64), return_inverse=True
        )
        roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(-1, 2).T)]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )
