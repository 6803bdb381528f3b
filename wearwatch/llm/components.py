"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wearwatch.sources.scratch import Stage

EDGE_SCHEMA = "node long, root long"
LINKS_IN_MEMORY = 1 << 20


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory edge list and their roots (the minimum node of each component)."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to its component's minimum node, ``root``, given edges as two long columns.

    Root nodes have no output row. Each task first reduces its local edges to star graphs. Each iteration then
    repartitions the edges by node, reduces them again and applies pointer jumping, until every component is a star.
    Partitioning by leaf rather than root avoids skew: a very large star's edges are never sent to a single task.
    """
    stars = edges.toDF("node", "root").mapInArrow(_reduce_to_stars, EDGE_SCHEMA)
    while True:
        stars = stage(
            stars.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_reduce_to_stars, EDGE_SCHEMA)
        )
        if _has_converged(stars):
            return stars
        grandparents = stage(
            stars.groupBy(col("node").alias("root")).agg(F.min("root").alias("above"))
        )
        stars = stars.join(grandparents, "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )


def _has_converged(stars: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a parent."""
    roles = stars.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) as (node, roots, is_root)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("roles")
    )
    return role_counts.where("roles > 1").count() == 0


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each buffer of edges to stars. Carry over the last node's edge, since more of its edges may follow."""
    buffer, n_edges = [np.zeros((2, 0), np.int64)], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        n_edges += len(batch)
        if n_edges >= LINKS_IN_MEMORY:
            stars = np.stack(spanning_stars(*np.hstack(buffer)))
            carry_over = stars[0] == buffer[-1][0, -1]
            yield pa.record_batch(list(stars[:, ~carry_over]), ["node", "root"])
            buffer, n_edges = [stars[:, carry_over]], 0
    yield pa.record_batch(list(spanning_stars(*np.hstack(buffer))), ["node", "root"])
