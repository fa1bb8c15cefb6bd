"""Connected components by iterative graph contraction.

Each iteration merges every node into the member of its neighbourhood with the lowest hash, which
shrinks any graph, including long chains, by a constant fraction on average (Bögeholz, Brand and Todor,
*In-database connected component analysis*, 2020). The rest is solved with union-find in one task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.operators.joins import lookup_join
from downrange.runtime import checkpoint, checkpoint_as_table

# A graph with at most this many edges is processed in a single task.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each node ``id`` in an edge list with columns ``a`` and ``b``.

    Each component is labelled with the id of one of its nodes. Self-loops are ignored.
    """
    mappings = []
    edges = checkpoint(_normalize_edges(edges))
    while edges.count() > max_edges_per_task:
        mapping = checkpoint_as_table(_merge_targets(edges, seed=len(mappings)))
        edges = checkpoint_as_table(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)
    labels = checkpoint_as_table(_label_components_in_single_task(edges))
    for mapping in reversed(mappings):
        labels = checkpoint_as_table(_relabel(mapping, "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("id"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("id").agg(F.min("offer")["node"].alias("component"))


def _relabel(df: DataFrame, column_name: str, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(df, labels, column_name, {"component": "_label"})
    return labelled.withColumn(column_name, F.coalesce("_label", column_name)).select(
        df.columns
    )


def _label_components_in_single_task(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, node_type = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if parent:
            columns = {
                "id": list(parent),
                "component": [find_root(node) for node in parent],
            }
            yield pa.record_batch(
                {name: pa.array(v, node_type) for name, v in columns.items()}
            )

    return edges.repartition(1).mapInArrow(
        union_find, edges.toDF("id", "component").schema
    )
