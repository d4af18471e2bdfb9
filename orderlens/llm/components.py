"""Connected components of a graph stored as a distributed edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import skew_aware_join
from orderlens.sources.scratch import materialize_to_parquet

EDGE_SCHEMA = "node long, parent long"

# Row limit for each chunk that a task contracts.
_CHUNK_ROWS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, given edges from ``node`` to a smaller ``parent``.

    The root is the component's smallest node and has no output row. Each iteration joins edges to
    their grandparent, repartitions by node and contracts the edges in each task. This combines both
    star operations of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so
    long chains shrink geometrically. A hub's children are never grouped into a single partition.
    """
    while True:
        edges = materialize_to_parquet(edges.distinct())
        if _is_star_forest(edges):
            return edges
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        partitioned = (
            skew_aware_join(edges, grandparents, "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        with_ancestors = partitioned.selectExpr(
            "node", "parent", "coalesce(grandparent, parent) AS top"
        )
        edges = with_ancestors.mapInArrow(_contract, EDGE_SCHEMA)


def stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract local edges into stars, linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "parent": nodes[roots[children]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr("stack(2, node, 1, 0, parent, 0, 1) AS (node, up, down)")
    role_counts = roles.groupBy("node").agg(
        (F.sum("up") + F.max("down")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _overlapping_chunks(batches):
        nodes, parents, ancestors = (column.to_numpy() for column in chunk.columns)
        yield stars(
            np.concatenate([nodes, parents]), np.concatenate([parents, ancestors])
        )


def _overlapping_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into chunks that overlap by one row, so a node's edges stay connected."""
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += len(batch)
        if n_rows >= _CHUNK_ROWS:
            yield pa.Table.from_batches(chunk)
            chunk, n_rows = [batch[-1:]], 1
    if chunk:
        yield pa.Table.from_batches(chunk)
