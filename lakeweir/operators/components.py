"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with its lowest-hash neighbour, counting the node itself. This removes
a constant fraction of the nodes regardless of graph shape, so chains of any length need only a
logarithmic number of iterations over a shrinking edge set.
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lakeweir.operators.joins import skew_aware_join
from lakeweir.session import materialize

LOCAL_EDGE_THRESHOLD = 100_000


def connected_components(
    edges: DataFrame, local_edge_threshold: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Label every `node` of the undirected edges `(a, b)` with its `component`, identified by a representative node.

    Once at most `local_edge_threshold` edges remain, a single task resolves them with union-find, which avoids
    a long tail of tiny jobs.
    """
    label_mappings = []
    for seed in itertools.count():
        label_mappings.append(
            materialize(_find_min_neighbours(edges, seed), "component-names")
        )
        edges = materialize(
            _contract_edges(edges, label_mappings[-1]), "component-edges"
        )
        edge_count = edges.count()
        if edge_count <= local_edge_threshold:
            break
    if edge_count:
        label_mappings.append(
            edges.coalesce(1).mapInArrow(_union_find, label_mappings[-1].schema)
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        composed = skew_aware_join(
            mapping, final_labels, ["component"], "left", spread_by=["node"]
        )
        labels = materialize(
            composed.select("node", coalesce("final", "component").alias("component")),
            "components",
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str):
        return struct(
            xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("name")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_by_hash("a"), rank_by_hash("b")).alias("lowest"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["name"].alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of every edge, and drop the resulting self-loops and duplicates."""
    with_a_label = skew_aware_join(
        edges, labels.toDF("a", "new_a"), ["a"], "inner", spread_by=["b"]
    )
    with_both_labels = skew_aware_join(
        materialize(with_a_label, "component-ends"),
        labels.toDF("b", "new_b"),
        ["b"],
        "inner",
        spread_by=["a"],
    )
    non_loop_edges = with_both_labels.filter(col("new_a") != col("new_b"))
    return non_loop_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    edges = pa.Table.from_batches(batches)
    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parents[find_root(a)] = find_root(b)
    nodes, node_type = list(parents), edges["a"].type
    yield pa.record_batch(
        {
            "node": pa.array(nodes, node_type),
            "component": pa.array(map(find_root, nodes), node_type),
        }
    )
