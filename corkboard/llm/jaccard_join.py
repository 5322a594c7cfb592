"""Exact Jaccard self-join on word shingles, tiled by size band.

Similar sets have similar sizes, so each size band is compared only with itself and the next band.
Within a tile, the popcount of two hashed bitmaps gives an upper bound on the overlap, and only
pairs that pass this filter have their sorted arrays intersected (see the ``shingle_sets`` module).

Tiling a whole corpus would be quadratic, so three lossless steps first prune the candidates:

1. Documents with identical shingle sets are deduplicated.
2. A document is pruned if too many of its smallest shingle hashes (its *prefix*, stored in the
   ``head`` column) appear in no other prefix.
3. The remaining documents are grouped by their rarest shingles. No similar pair spans two groups.

A group may be very large. The sets close to its consensus set form its *core*. They are pairwise
similar by the triangle inequality, so their links are counted without comparison. The remaining
work is split into tiles of bounded size, and pairs are never materialized in a table.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    list_array,
    configure_arrow_batch_size,
    encode_utf8,
)
from corkboard.llm.links import (
    SUMMARY_SCHEMA,
    summarize_cliques,
    summarize_links,
    with_components,
    with_representatives,
)
from corkboard.llm.shingle_sets import build_shingle_sets, find_similar_pairs
from corkboard.llm.tiles import map_tiles
from corkboard.operators.components import connected_components
from corkboard.operators.joins import broadcast_if_small, join_skewed
from corkboard.workspace import discard, materialize

_SHINGLES_PER_TILE = 1 << 19


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = 512,
) -> DataFrame:
    """Cluster similar documents and return (doc_id, n_shingles, component_id, n_links) for each.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if
    the Jaccard similarity of their shingle sets is at least ``threshold`` (inclusive). A
    component's id is its minimum ``doc_id``. Shingles are compared by their 64-bit hashes.

    A text shorter than ``shingle_words`` forms a single shingle. A null or wordless text has no
    shingles and no links. Texts are never truncated. Duplicate rows count once, rows with a null
    ``doc_id`` are dropped, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("a shingle needs a word, and the threshold must be in (0, 1]")
    configure_arrow_batch_size()
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = (
        docs.select(F.col("doc_id").cast("long"), encode_utf8("text"))
        .toDF("id", "text")
        .dropna()
    )
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: _compute_set_sketches(batches, shingle_words, ratio),
            "id long, size long, digest binary, spare long, head array<long>",
        )
    )
    documents = materialize(
        with_representatives(sketches.drop("head").dropDuplicates(["id"]))
    )
    candidates = materialize(_filter_by_prefix_overlap(documents, sketches))
    discard(sketches)

    sets = materialize(
        texts.join(broadcast_if_small(candidates), "id")
        .dropDuplicates(["id"])
        .mapInArrow(
            lambda batches: _with_shingles(batches, shingle_words),
            "id long, copies long, size long, shingles array<long>",
        )
        .withColumn("band", F.floor(F.log(1.001 / threshold, "size")))
    )
    groups = _with_cores(
        materialize(_build_candidate_groups(sets, ratio)), sets, ratio, tile_documents
    )
    tile_summaries = _compare_in_tiles(
        sets.join(broadcast_if_small(groups), "id"), ratio, tile_documents
    )
    core_summaries = summarize_cliques(
        groups.filter("core").join(candidates, "id"), "group"
    )
    return with_components(documents, tile_summaries.union(core_summaries)).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    All columns are preserved. Rows with no words or a null id are always kept, as are duplicate
    rows of a retained document.
    """
    components = jaccard_join(docs, shingle_words, threshold)
    duplicates = materialize(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _compute_set_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, digest, prefix and maximum number of unshared prefix shingles.

    If two sets share o shingles, the w smallest of those are among the size - o + w smallest
    shingles of each set.
    """

    def min_overlap(size: np.ndarray) -> np.ndarray:
        return -(-size * ratio.numerator // ratio.denominator)

    def min_prefix_matches(size: np.ndarray) -> np.ndarray:
        return -(-min_overlap(size) // 8)

    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            sets = build_shingle_sets(batch["text"][chunk], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            prefix_lengths = sizes - min_overlap(sizes) + min_prefix_matches(sizes)
            prefixes = np.concatenate(
                [shingles[:n] for shingles, n in zip(sets, prefix_lengths)]
            )
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "size": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    # The smallest possible similar set requires the fewest prefix matches.
                    "spare": prefix_lengths - min_prefix_matches(min_overlap(sizes)),
                    "head": list_array(prefixes, lengths_to_offsets(prefix_lengths)),
                }
            )


def _filter_by_prefix_overlap(documents: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return (id, copies) for representatives with enough prefix overlap to be candidates."""
    is_representative = F.col("id") == F.col("representative")
    duplicate_ids = broadcast_if_small(
        documents.filter(~is_representative).select("id")
    )
    unshared_counts = (
        sketches.join(duplicate_ids, "id", "left_anti")
        .select("id", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("unshared"))
    )
    return (
        documents.filter(is_representative & (F.col("size") > 0))
        .join(unshared_counts, "id", "left")
        .filter(F.coalesce("unshared", F.lit(0)) <= F.col("spare"))
        .select("id", "copies")
    )


def _with_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            sets = build_shingle_sets(batch["text"][chunk], shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "copies": batch["copies"][chunk],
                    "size": sizes,
                    "shingles": list_array(
                        np.concatenate(sets), lengths_to_offsets(sizes)
                    ),
                }
            )


def _build_candidate_groups(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return (id, group, group_size) rows such that similar sets share a group.

    The rarest shingle shared by two similar sets is among the (1 - ratio) * size + 1 rarest of
    each. Sets in the same or adjacent bands are connected if they share such a shingle.
    """
    postings = sets.select("id", "size", "band", F.explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    # Rank by descending frequency so that shingles unique to one set can stay out of the shuffle.
    frequency_window = Window.partitionBy("id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    rare_postings = materialize(
        join_skewed(postings, shared_shingles, "shingle")
        .withColumn("place", F.row_number().over(frequency_window).cast("long"))
        .filter(F.col("place") * ratio.denominator >= F.col("size") * ratio.numerator)
        .select(
            "id", "shingle", F.explode(F.array(F.col("band") - 1, "band")).alias("band")
        )
    )
    min_ids = rare_postings.groupBy("shingle", "band").agg(F.min("id").alias("first"))
    edges = join_skewed(rare_postings, min_ids, ["shingle", "band"]).select(
        "id", "first"
    )
    return connected_components(edges).toDF("id", "group", "group_size")


def _with_cores(
    groups: DataFrame, sets: DataFrame, ratio: Fraction, tile_documents: int
) -> DataFrame:
    """Flag each group's core, returning (id, group, core). Groups that fit one tile need no core.

    Two sets are similar if their symmetric difference is at most (1 - ratio) / (1 + ratio) of their
    combined size. This holds if each differs from a third set by at most that fraction of its own
    size.
    """
    large_groups = groups.filter(F.col("group_size") > tile_documents)
    if large_groups.isEmpty():
        return groups.select("id", "group", F.lit(False).alias("core"))
    postings = sets.join(broadcast_if_small(large_groups), "id").select(
        "id", "size", "group", "group_size", F.explode("shingles").alias("shingle")
    )
    counts = postings.groupBy("group", "group_size", "shingle").count()
    consensus = materialize(
        counts.filter("2 * count > group_size").select("group", "shingle")
    )
    consensus_sizes = consensus.groupBy("group").agg(
        F.count("*").alias("consensus_size")
    )
    overlaps = (
        postings.join(consensus, ["group", "shingle"])
        .groupBy("id", "size", "group")
        .agg(F.count("*").alias("overlap"))
    )
    diff_size = F.col("size") + F.col("consensus_size") - 2 * F.col("overlap")
    max_diff_ratio = (1 - ratio) / (1 + ratio)
    is_core = (
        diff_size * max_diff_ratio.denominator
        <= F.col("size") * max_diff_ratio.numerator
    )
    cores = join_skewed(overlaps, consensus_sizes, "group").select(
        "id", is_core.alias("core")
    )
    return materialize(
        groups.select("id", "group").join(cores, "id", "left").fillna(False)
    )


def _compare_in_tiles(
    sets: DataFrame, ratio: Fraction, tile_documents: int
) -> DataFrame:
    """Compare candidate sets tile by tile and return their link summaries.

    Non-core sets probe smaller candidates. Core sets probe both smaller and larger candidates and
    are excluded from the build side.
    """
    band = F.col("band")
    sets = sets.withColumn(
        "load",
        F.greatest(F.col("size") / _SHINGLES_PER_TILE, F.lit(1 / tile_documents)),
    )
    return map_tiles(
        sets.filter("NOT core"),
        sets.withColumn(
            "band", F.explode(F.sequence(band - 1, band + F.col("core").cast("int")))
        ),
        ["group", "band"],
        lambda build, probe: summarize_links(
            build, probe, find_similar_pairs(build, probe, ratio)
        ),
        SUMMARY_SCHEMA,
    )
