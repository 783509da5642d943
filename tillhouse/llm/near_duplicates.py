"""Near-duplicate clustering using LSH over BagMinHash signatures, with exact verification.

Two documents match if their bags of word shingles have a weighted Jaccard similarity of at least the
threshold. A cluster is a connected component of the match graph. Identical bags are first deduplicated
into one *node*. Nodes with the same signature band share a *bucket*. Buckets are never capped or expanded
into pairs. Instead, nodes are partitioned into *cells* of bounded size, each compared pairwise by one task:

1. Every node is assigned to one cell, along with other nodes of its largest bucket and that bucket's most
   central node. This resolves most buckets of any size, since near duplicates resemble their original.
2. If a bucket still spans several cells and clusters, each node outside its main cluster is compared with
   the other cells, unless the shingles unique to that node rule out a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.llm.arrays import hash_rows, to_list_array, records, mix64
from tillhouse.llm.bag_minhash import (
    build_shingle_bags,
    compute_signatures,
    pairwise_similarities,
)
from tillhouse.llm.corpus import identity, join_findings
from tillhouse.llm.workers import apply_in_arrow, apply_text_udf
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.components import connected_components
from tillhouse.scratch import Scratch

# Short texts count as this many shingles toward a cell's capacity, which also bounds the nodes per cell.
_MIN_NODE_COST = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how they are looked for.

    There are as many bands as it takes to miss a pair right at the threshold with a chance of at most
    ``miss_chance``. ``cell_shingles`` bounds the work and memory of one comparison, but not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    slots_per_band: int = 5
    miss_chance: float = 1e-6
    cell_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-(self.threshold**self.slots_per_band))
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, self.shingle_words)
        slots = compute_signatures(bags, self.bands * self.slots_per_band).reshape(
            -1, self.bands, self.slots_per_band
        )
        buckets = hash_rows(mix64(slots)) + np.arange(self.bands, dtype=np.uint64)
        doc_indices = np.repeat(np.arange(bags.count), self.bands)
        return records(
            digest=pa.array(bags.digests(), pa.binary()),
            size=bags.sizes(),
            buckets=to_list_array(
                buckets.ravel().view(np.int64), doc_indices, bags.count
            ),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        doc_indices, occurrences = build_shingle_bags(
            texts, self.shingle_words
        ).occurrences()
        return to_list_array(occurrences.view(np.int64), doc_indices, len(texts))

    def label_cell(self, cell: pa.Table) -> pa.Table:
        """Label each node with the most central node of its connected component within the cell."""
        cell = cell.sort_by([("centrality", "descending"), ("node", "descending")])
        adjacency = (
            pairwise_similarities(
                build_shingle_bags(cell["text"].combine_chunks(), self.shingle_words)
            )
            >= self.threshold
        )
        labels = np.arange(len(cell))
        while (
            (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            != labels
        ).any():
            labels = min_labels[min_labels]
        return pa.table(
            {
                "cell": cell["cell"],
                "node": cell["node"],
                "label": cell["node"].take(labels),
            }
        )


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every input row.

    ``class_id`` is the smallest id in the cluster, and only that row is marked ``kept``. A row with a null id is
    kept only if all ids in its cluster are null. Repeated rows count as duplicates, as do all texts without words.
    """
    return _build_clusters(docs, config, Scratch(docs.sparkSession)).select(
        "identity.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, returning the one row per cluster that ``find_duplicate_clusters`` marks ``kept``."""
    with Scratch(docs.sparkSession) as scratch:
        duplicates = _build_clusters(docs, config, scratch).filter("class_size > 1")
        keep_flags = Scratch(docs.sparkSession).keep(
            duplicates.groupBy("identity")
            .agg(F.max("kept").alias("stays"), F.min("kept").alias("sole"))
            .filter("NOT sole")
        )
    flagged = join_findings(docs, keep_flags)
    deduplicated = flagged.filter("stays IS NULL")
    if not keep_flags.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def _build_clusters(
    docs: DataFrame, config: SimilarityConfig, result_store: Scratch
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Both sides of the bucket, digest and component joins are materialized so that Spark can split skewed keys.
    """
    spark = docs.sparkSession
    sketch = apply_text_udf(
        spark, config.sketch, "digest binary, size bigint, buckets array<bigint>"
    )
    with Scratch(spark) as scratch:
        sketches = scratch.keep(
            docs.select(identity(), sketch.alias("sketch")).select(
                monotonically_increasing_id().alias("row"), "identity", "sketch.*"
            )
        )
        nodes = scratch.keep(
            sketches.groupBy("digest", "size")
            .agg(
                F.min(struct("identity", "row")).alias("first"),
                first("buckets").alias("buckets"),
            )
            .select(
                "digest",
                "size",
                "buckets",
                "first.identity",
                col("first.row").alias("node"),
            )
        )
        components = connected_components(_links(docs, nodes, config, scratch), scratch)
        by_digest = nodes.join(components, "node", "left").selectExpr(
            "digest", "nvl(component, node) AS component"
        )
        members = result_store.keep(
            sketches.join(by_digest, "digest").select("component", "identity", "row")
        )
    clusters = result_store.keep(
        members.groupBy("component")
        .agg(F.min(struct("identity", "row")).alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )
    return members.join(clusters, "component", "left").selectExpr(
        "identity",
        "nvl(first.identity, identity).doc_id AS class_id",
        "nvl(size, 1) AS class_size",
        "nvl(first.row = row, true) AS kept",
    )


def _links(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all matching pairs that share a bucket."""
    candidates = scratch.keep(_find_candidates(nodes, scratch))
    prefiltered = BloomFilter.broadcast(candidates, "identity").screen(
        docs.select(identity(), "text"), "identity"
    )
    texts = scratch.keep(
        prefiltered.dropDuplicates(["identity"])
        .join(candidates, "identity")
        .select("node", "centrality", "text")
    )

    def label_cells(assignments: DataFrame) -> DataFrame:
        cells = assignments.select("cell", "node").join(texts, "node")
        return scratch.keep(
            apply_in_arrow(
                cells, "cell", config.label_cell, "cell long, node long, label long"
            )
        )

    primary_cells, pivots = _assign_cells_by_largest_bucket(candidates, config, scratch)
    labels = label_cells(primary_cells.unionByName(pivots, allowMissingColumns=True))
    unresolved = _find_unresolved_members(
        scratch.keep(primary_cells.join(labels.distinct(), ["cell", "node"])), scratch
    )
    if not unresolved.isEmpty():
        matchable = scratch.keep(_with_size_bound(unresolved, texts, config))
        labels = labels.union(
            label_cells(_assign_cross_cell_comparisons(matchable, config, scratch))
        )
    return labels.filter("node != label").selectExpr("node AS a", "label AS b")


def _find_candidates(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the nodes that share a bucket with another node.

    ``buckets`` lists the shared buckets, ``venue`` is the largest one, and ``centrality`` is their total size.
    """
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = scratch.keep(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    return (
        node_buckets.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.max(struct("count", "bucket")).bucket.alias("venue"),
            F.sum("count").alias("centrality"),
        )
        .join(nodes.select("node", "identity", "size"), "node")
    )


def _assign_cells_by_largest_bucket(
    candidates: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate's primary ``cell``, and each bucket's most central node replicated to all its cells."""
    bucket_pivots = scratch.keep(
        candidates.select("*", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.max(struct("centrality", "node")).node.alias("node"),
            _required_cell_count(
                when(col("bucket") == col("venue"), _node_cost()), config
            ),
        )
        .filter("cells > 0")
        .withColumnRenamed("bucket", "venue")
    )
    return _hash_to_cell(
        candidates.join(bucket_pivots.drop("node"), "venue")
    ), _replicate_to_cells(bucket_pivots)


def _find_unresolved_members(labeled_nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of buckets in which some pair of nodes has been neither compared nor connected."""
    members = labeled_nodes.select(
        explode("buckets").alias("bucket"),
        "node",
        "size",
        "centrality",
        "cell",
        "label",
    )
    is_unresolved = expr("min(cell) < max(cell) AND min(label) < max(label) AS divided")
    buckets = scratch.keep(
        members.groupBy("bucket").agg(is_unresolved).filter("divided").select("bucket")
    )
    return scratch.keep(members.join(buckets, "bucket"))


def _with_size_bound(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter to members that could still match, adding ``reach``: the maximum size of a matching bag.

    A bag's overlap with any other is at most its size minus the number of shingles unique to it.
    """
    shingles = apply_text_udf(texts.sparkSession, config.shingles, "array<bigint>")
    unshared_counts = (
        texts.join(members.select("node").distinct(), "node")
        .select("node", explode_outer(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    max_overlap = col("size") - coalesce("unshared", lit(0))
    return (
        members.join(unshared_counts, "node", "left")
        .filter(max_overlap / col("size") >= config.threshold)
        .withColumn(
            "reach", ceil(max_overlap / config.threshold) + max_overlap - col("size")
        )
        .drop("unshared")
    )


def _assign_cross_cell_comparisons(
    members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Group nodes outside a bucket's main cluster with each of its other cells that could contain a match."""
    size_bounds = F.min("size").alias("least_size"), F.max("reach").alias(
        "greatest_reach"
    )
    size_filter = "reach >= least_size AND size <= greatest_reach"
    bucket_stats = scratch.keep(
        members.groupBy("bucket").agg(
            F.max(struct("centrality", "label")).label.alias("main_label"), *size_bounds
        )
    )
    cell_stats = scratch.keep(
        members.groupBy("bucket", col("cell").alias("venue")).agg(
            expr("if(min(label) = max(label), min(label), NULL) AS sole_label"),
            *size_bounds,
        )
    )
    probe_nodes = scratch.keep(
        members.join(bucket_stats, "bucket")
        .filter(f"label != main_label AND {size_filter}")
        .select(*members.columns)
    )
    comparisons = scratch.keep(
        probe_nodes.join(cell_stats, "bucket")
        .filter(f"venue != cell AND NOT label <=> sole_label AND {size_filter}")
        .select("venue", "node", "size")
        .distinct()
    )
    cell_counts = scratch.keep(
        comparisons.groupBy("venue").agg(_required_cell_count(_node_cost(), config))
    )
    targets = members.selectExpr("cell AS venue", "node").distinct()
    probe_cells = _hash_to_cell(comparisons.join(cell_counts, "venue"))
    return probe_cells.unionByName(
        _replicate_to_cells(targets.join(cell_counts, "venue")),
        allowMissingColumns=True,
    )


def _node_cost() -> Column:
    return greatest("size", lit(_MIN_NODE_COST))


def _required_cell_count(node_cost: Column, config: SimilarityConfig) -> Column:
    return ceil(F.sum(node_cost) / config.cell_shingles).alias("cells")


def _hash_to_cell(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn(
        "cell", expr("xxhash64(venue, pmod(xxhash64(node), cells))")
    )


def _replicate_to_cells(nodes: DataFrame) -> DataFrame:
    replicas = nodes.selectExpr(
        "venue", "node", "explode(sequence(0L, cells - 1)) AS part"
    )
    return replicas.selectExpr("xxhash64(venue, part) AS cell", "node")
