"""Distributed connected components, for graphs that need not fit on one machine.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected components in
MapReduce and beyond" (2014). Before each iteration, every task contracts its partition locally.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.kernels.graphs import label_connected_components
from stillwatch.runtime import materialize, materialize_with_metrics, ship_package

MAX_EDGES_PER_TASK = 2_000_000


def connected_components(
    raw_edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``raw_edges`` has two integer columns and is treated as undirected; self-loops, duplicates and
    nulls are ignored. Neighbours are only ever aggregated to a minimum, so nodes may have any
    degree. Each task holds about ``task_edges`` edges in memory at a time.
    """
    ship_package(raw_edges.sparkSession)
    edges, metrics = materialize_with_metrics(
        _orient_edges(raw_edges), count=F.count("*")
    )
    n_partitions = max(ceil(metrics["count"] / task_edges), 1)
    while True:
        edges = materialize(
            _contract_partitions(edges.coalesce(n_partitions), task_edges)
        )
        if n_partitions == 1 or _is_star_forest(edges := materialize(edges.distinct())):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter("a != b")
    node = F.greatest("a", "b").cast("bigint")
    root = F.least("a", "b").cast("bigint")
    return endpoints.select(node.alias("node"), root.alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False))
    )
    degrees = (
        endpoints.toDF("id", "points").groupBy("id").agg(F.max("points"), F.count("*"))
    )
    return (
        degrees.toDF("id", "points", "edges").filter("points AND edges > 1").count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return _orient_edges(
        edges.join(min_roots, "root", "left").select("node", F.nvl("least", "root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = _get_min_roots(edges)
    return _orient_edges(
        edges.join(min_roots, "node").select("root", "least").union(min_roots)
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    # Materialize so both sides of a later join are plain shuffles, letting AQE split skewed keys.
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _contract_partitions(edges: DataFrame, task_edges: int) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), task_edges):
                buffer.append(batch.slice(start, task_edges))
                if sum(map(len, buffer)) >= task_edges:
                    yield _compute_local_components(pa.concat_batches(buffer))
                    buffer = []
        if buffer:
            yield _compute_local_components(pa.concat_batches(buffer))

    return edges.mapInArrow(contract_batches, "node bigint, root bigint")


def _compute_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    node_ids, endpoints = np.unique(
        np.stack([edges["node"], edges["root"]]), return_inverse=True
    )
    roots = label_connected_components(len(node_ids), endpoints)
    is_non_root = roots != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_non_root], "root": node_ids[roots[is_non_root]]}
    )
