"""Distributed connected components using iterative local graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearhum.storage.scratch import materialized

EDGES_PER_BATCH = 1 << 19


def connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` of the ``left``-``right`` edges with the smallest node in its component.

    In each iteration, tasks run union-find on batches of about ``links_at_once`` edges, and each
    node is mapped to the lowest-hash representative that any task found for it. Edges between
    different representatives form the next, smaller graph. Hashes are reseeded every iteration,
    so even a path graph shrinks by a constant fraction, and a node's edges never have to be
    collected in a single task.
    """
    edges = materialized(edges.select("left", "right").filter("left != right"))
    mappings = []
    while edge_count := edges.count():
        num_partitions = -(-edge_count // links_at_once)
        representatives = materialized(
            _find_representatives(
                edges.coalesce(num_partitions), len(mappings), links_at_once
            )
        )
        mappings.append(representatives)
        for endpoint in ("left", "right"):
            joined = edges.join(
                representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        edges = materialized(
            edges.filter("left != right").select(*endpoints).distinct()
        )
    if not mappings:
        return edges.toDF("node", "component")

    resolved = mappings.pop()
    for mapping in reversed(mappings):
        composed = mapping.join(resolved.toDF("leader", "last"), "leader", "left")
        resolved = materialized(
            composed.select("node", F.coalesce("last", "leader").alias("leader"))
        )
    component_ids = materialized(
        resolved.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return resolved.join(component_ids, "leader").select("node", "component")


def _find_representatives(edges: DataFrame, seed: int, links_at_once: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), links_at_once):
                buffer.append(batch.slice(start, links_at_once))
                if sum(map(len, buffer)) >= links_at_once:
                    yield _find_local_representatives(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _find_local_representatives(pa.Table.from_batches(buffer))

    hashes = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("left", "right")
    }
    candidates = edges.withColumns(hashes).mapInArrow(
        contract_partition, "node long, leader long"
    )
    representative = F.min_by("leader", F.xxhash64(F.lit(seed), "leader"))
    return candidates.groupBy("node").agg(representative.alias("leader"))


def _find_local_representatives(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-hash node reachable from it through this batch of edges."""
    endpoints = np.concatenate([edges["left"], edges["right"]])
    hashes = np.concatenate([edges["left_hash"], edges["right_hash"]])
    nodes, first_indices, inverse = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices], kind="stable")
    nodes, (left, right) = nodes[hash_order], np.argsort(hash_order)[inverse].reshape(
        2, -1
    )
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return pa.record_batch({"node": nodes, "leader": nodes[roots]})
