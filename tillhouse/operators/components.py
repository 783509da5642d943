"""Connected components by randomised contraction.

Each iteration merges every node into a nearby representative, chosen by a reseeded hash, and drops the
resulting self-loops. That removes a constant fraction of the connected nodes, so even a long chain takes
only a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Tasks also follow their local edges beyond direct neighbours, which only speeds up convergence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillhouse.operators.lookup import HotKeys, lookup
from tillhouse.scratch import Scratch


def connected_components(
    edges: DataFrame, scratch: Scratch, batches_in_memory: int = 100
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member node."""
    edges = scratch.keep(edges.select("a", "b"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            scratch.keep(
                _choose_representatives(edges, len(mappings), batches_in_memory)
            )
        )
        edges = scratch.keep(_contract_edges(edges, mappings[-1]))
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = scratch.keep(_relabel_nodes(mapping, "leader", components))
    return components.withColumnRenamed("leader", "component")


def _choose_representatives(
    edges: DataFrame, seed: int, batches_in_memory: int
) -> DataFrame:
    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_in_memory)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in "ab" for batch in chunk]
            ).dictionary_encode()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[endpoints.indices] = np.concatenate(
                [batch[f"{column}_hash"] for column in "ab" for batch in chunk]
            )
            priority_order = np.argsort(priority)
            nodes = endpoints.dictionary.take(priority_order)
            a, b = np.argsort(priority_order)[endpoints.indices].reshape(2, -1)
            parent = np.arange(len(nodes))
            while (a != b).any():
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                a, b = parent[a], parent[b]
            yield pa.record_batch({"node": nodes, "leader": nodes.take(parent)})

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
        )
        .mapInArrow(find_local_representatives, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    hot_keys = HotKeys(edges, ["a", "b"])
    relabeled = _relabel_nodes(
        _relabel_nodes(edges, "a", mapping, hot_keys), "b", mapping, hot_keys
    )
    return (
        relabeled.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    representatives = mapping.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = lookup(
        df, representatives, column, "left", spread_by=df.columns, hot_keys=hot_keys
    )
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
