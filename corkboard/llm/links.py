"""Compute connected components and link counts without materializing a table of similar pairs.

Exact duplicates are collapsed into one representative before any comparison. Each tile then emits
one row per linked item, with its link count and the smallest id it is connected to in that tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.components import connected_components
from corkboard.operators.joins import join_skewed
from corkboard.workspace import materialize

SUMMARY_SCHEMA = "id long, leader long, links long"


def with_representatives(df: DataFrame) -> DataFrame:
    """Add ``representative`` (the minimum ``id``) and ``copies`` (the row count) per ``digest``.

    A row with a null digest is its own representative.
    """
    digest_groups = (
        df.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("id").alias("representative"), F.count("*").alias("copies"))
    )
    return join_skewed(df, digest_groups, "digest", "left").withColumns(
        {
            "representative": F.coalesce("representative", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def summarize_links(
    build: pa.RecordBatch, probe: pa.RecordBatch, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Summarize a tile's boolean adjacency matrix. Both batches need ``id`` and ``copies``."""
    ids, copies = (
        np.concatenate([build[name].to_numpy(), probe[name].to_numpy()])
        for name in ("id", "copies")
    )
    nodes, node_idx = np.unique(ids, return_inverse=True)
    rows, columns = np.nonzero(adjacency)
    columns += build.num_rows
    src, dst = node_idx[rows], node_idx[columns]
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[columns])
    np.add.at(link_counts, dst, copies[rows])

    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "id": nodes[has_links],
            "leader": nodes[parent[has_links]],
            "links": link_counts[has_links],
        }
    )


def summarize_cliques(df: DataFrame, clique_col: str) -> DataFrame:
    """Return link summaries for (id, copies) rows that are fully connected per ``clique_col``."""
    totals = df.groupBy(clique_col).agg(
        F.min("id").alias("leader"), F.sum("copies").alias("total")
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    return join_skewed(df, totals, clique_col).select("id", "leader", link_count)


def with_components(df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the result of ``with_representatives``."""
    summaries = materialize(summaries)
    components = connected_components(summaries.select("id", "leader"))
    linked_nodes = (
        summaries.groupBy(F.col("id").alias("node"))
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
        .select(F.col("node").alias("representative"), "links", "component")
    )
    return join_skewed(df, linked_nodes, "representative", "left").select(
        *df.columns,
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "representative").alias("component_id"),
    )
