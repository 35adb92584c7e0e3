"""Distributed connected components using hooking and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from synthledger.llm.corpus import stored
from synthledger.operators.joins import skew_aware_join

LINKS_SCHEMA = "node long, root long"


def components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edges` holds undirected (node, root) pairs. The smallest node of a component has no output row.
    Each iteration halves the depth of the current trees and is materialized to shared storage.
    """
    while True:
        edges = stored(edges.distinct().mapInArrow(_contract_batches, LINKS_SCHEMA))
        if _is_star_forest(edges):
            return edges
        parents = stored(edges.groupBy("node").agg(F.min("root").alias("parent")))
        hooked = skew_aware_join(edges, parents, ["node"], "inner").filter(
            "root != parent"
        )
        grandparents = parents.toDF("parent", "grandparent")
        jumped = skew_aware_join(parents, grandparents, ["parent"], "left")
        edges = (
            hooked.select("root", "parent")
            .union(jumped.select("node", coalesce("grandparent", "parent")))
            .toDF("node", "root")
        )


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Contract an edge list so each non-root node points to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(jumped := root[root], root):
            root = jumped
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from contract_to_stars(
            batch["node"].to_numpy(), batch["root"].to_numpy()
        ).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one root and no root has a root of its own."""
    roles = edges.select("node", lit(0).alias("is_root")).union(
        edges.select("root", lit(1))
    )
    use_count = F.sum(1 - col("is_root")) + F.max("is_root")
    return (
        not roles.groupBy("node")
        .agg(use_count.alias("uses"))
        .filter("uses > 1")
        .count()
    )
