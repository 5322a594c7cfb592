"""Connected components by iterative graph contraction.

Each pass assigns random priorities, merges every node into the lowest-priority node it is known to
be connected to, and drops the resulting self-loops. The graph shrinks by a constant factor on
average, so even a long chain takes a logarithmic number of passes ("In-database connected component
analysis", Bögeholz, Brand and Todor, 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.joins import join_skewed
from corkboard.workspace import discard, materialize

LINKS_PER_CHUNK = 1_000_000


def connected_components(
    links: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return one (node, component, size) row per node that is connected to another node.

    ``links`` is a two-column edge list. Each component is labelled with its smallest node.
    """
    edges = _deduplicate_edges(links.toDF("a", "b"))
    leader_maps = []
    while (edge_count := edges.count()) or not leader_maps:
        # Fuller chunks contract more per pass; a final pass over a single chunk leaves no edges.
        num_chunks = max(1, -(-edge_count // links_per_chunk))
        leader_maps.append(
            materialize(
                _choose_leaders(
                    edges.coalesce(num_chunks), len(leader_maps), links_per_chunk
                )
            )
        )
        if num_chunks == 1:
            break
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = contracted.join(
                leader_maps[-1].toDF(endpoint, "leader"), endpoint
            )
            contracted = contracted.withColumn(endpoint, F.col("leader")).select(
                "a", "b"
            )
        stale_df = edges
        edges = _deduplicate_edges(contracted)
        discard(stale_df)
    discard(edges)

    # Resolve each node's root by joining the mappings from the last (smallest) back to the first.
    roots = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        resolved = leader_map.join(roots.toDF("leader", "root"), "leader", "left")
        stale_df = roots
        roots = materialize(
            resolved.select("node", F.coalesce("root", "leader").alias("leader"))
        )
        discard(stale_df, leader_map)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(roots, components, "leader").select("node", "component", "size")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int, links_per_chunk: int) -> DataFrame:
    """Return one (node, leader) row per node.

    Each task finds components within bounded chunks of its partition, like a map-side combiner.
    The aggregation then selects each node's lowest-priority leader across chunks.
    """

    def find_chunk_leaders(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        def concat_endpoints(prefix: str) -> pa.Array:
            return pa.concat_arrays(
                [batch[prefix + endpoint] for endpoint in "ab" for batch in chunk]
            )

        # Index the nodes in priority order, so that a component's leader has its smallest index.
        priority_order = np.argsort(concat_endpoints("priority_").to_numpy())
        nodes = concat_endpoints("").take(priority_order).dictionary_encode()
        node_idx = np.empty_like(priority_order)
        node_idx[priority_order] = nodes.indices.to_numpy()
        a, b = np.split(node_idx, 2)
        leader = np.arange(len(nodes.dictionary))
        while (a != b).any():
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while (leader[leader] != leader).any():
                leader = leader[leader]
            a, b = leader[a], leader[b]
        return pa.record_batch(
            {"node": nodes.dictionary, "leader": nodes.dictionary.take(leader)}
        )

    def find_partition_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, batch.num_rows, links_per_chunk):
                chunk.append(batch.slice(start, links_per_chunk))
                if sum(part.num_rows for part in chunk) >= links_per_chunk:
                    yield find_chunk_leaders(chunk)
                    chunk = []
        if chunk:
            yield find_chunk_leaders(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    ranked_leader = F.struct(F.xxhash64("leader", F.lit(seed)), "leader")
    return (
        edges.withColumns(
            {
                f"priority_{endpoint}": F.xxhash64(endpoint, F.lit(seed))
                for endpoint in "ab"
            }
        )
        .mapInArrow(find_partition_leaders, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(F.min(ranked_leader)["leader"].alias("leader"))
    )
