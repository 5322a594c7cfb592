"""Discover themes within each category using spherical k-means over the full vocabulary.

Each pin is one row holding its words, and each theme centroid is stored as one row per word.
Categories are split into blocks of pins, and each block is cogrouped with only the centroid rows
for its own words, so no task holds a whole category and no pin is shuffled once per word or theme.
Each category starts with more themes than it needs, and themes with similar centroids are merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.numbers import ceil_div
from corkboard.learning.features import drop_null_ids, category_key, extract_words
from corkboard.operators.baskets import Baskets
from corkboard.operators.joins import join_skewed
from corkboard.operators.ordering import top_per_group
from corkboard.workspace import discard, materialize

# Theme number assigned to pins with no words.
NO_THEME = 0
# Approximate number of words per block, which uses about 50 MB per task.
BLOCK_WORDS = 1_000_000

_PIN = ["subject", "unique_id"]
_WORD = ["subject", "word"]
_THEME = ["subject", "theme"]
_BLOCK_KEYS = ["subject", "block"]
# Contrast floor for words that are no more frequent in their category than elsewhere.
_MIN_CONTRAST = 0.05


def discover_themes(
    pins: DataFrame,
    themes_per_category: int = 16,
    rounds: int = 4,
    merge_threshold: float = 0.5,
    num_top_words: int = 8,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return (unique_id, category, theme_no, theme_pins, typical_words) per pin and category.

    Categories are trimmed and lowercased. Themes are numbered from 1 within each category, largest
    first, and are merged if their cosine similarity is at least ``merge_threshold``. Every pin with
    at least one word is assigned a theme, described by the top-weighted words of its centroid.
    ``block_words`` only affects how the work is partitioned.
    """
    words = extract_words("title", "description", "tag_list")
    tokenized = materialize(
        drop_null_ids(pins).select(category_key(), "unique_id", words)
    )
    texts = _split_into_blocks(tokenized, block_words)
    empty_rows = tokenized.filter(F.size("words") == 0).select(*_PIN).distinct()
    empty_pins = materialize(empty_rows.join(texts, _PIN, "left_anti"))
    discard(tokenized)
    vocabulary = materialize(_count_document_frequencies(texts, _BLOCK_KEYS))
    weights = materialize(_compute_term_weights(vocabulary))

    assignments = _sample_seeds(texts, themes_per_category)
    stale_dfs = []
    for _ in range(rounds):
        centroids = _compute_centroids(assignments, weights)
        discard(*stale_dfs)
        assignments = _assign_themes(texts, vocabulary, centroids, merge_threshold)
        stale_dfs = [centroids]
    assignments = materialize(assignments)
    discard(texts, vocabulary, *stale_dfs)

    centroids = _compute_centroids(assignments, weights)
    assignments = assignments.drop("words")
    summaries = _summarize_themes(centroids, assignments, num_top_words)
    empty_counts = empty_pins.groupBy("subject").agg(F.count("*").alias("theme_pins"))
    return (
        join_skewed(assignments, summaries, _THEME)
        .unionByName(
            join_skewed(empty_pins, empty_counts, "subject"), allowMissingColumns=True
        )
        .select(
            "unique_id",
            F.nullif("subject", F.lit("")).alias("category"),
            F.coalesce("theme_no", F.lit(NO_THEME)).alias("theme_no"),
            "theme_pins",
            "typical_words",
        )
    )


def _split_into_blocks(tokenized: DataFrame, block_words: int) -> DataFrame:
    """Materialize (subject, block, unique_id, words) with distinct, space-separated words."""
    baskets = Baskets.of(tokenized.select(F.struct(*_PIN), "words"))
    pin_words = baskets.short
    if baskets.long is not None:
        pin_words = pin_words.union(
            baskets.long.groupBy("basket").agg(F.collect_list("item"))
        )
    pin_words = pin_words.select("basket.*", "items")
    num_blocks = ceil_div(F.sum(F.size("items")), block_words).alias("blocks")
    block = F.pmod(F.xxhash64("unique_id"), "blocks").alias("block")
    texts = materialize(
        join_skewed(
            pin_words, pin_words.groupBy("subject").agg(num_blocks), "subject"
        ).select(
            "subject", block, "unique_id", F.array_join("items", " ").alias("words")
        )
    )
    discard(baskets.short)
    return texts


def _count_document_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``count`` of pins containing each ``word`` within each group."""
    occurrences = texts.select(*keys, F.explode(F.split("words", " ")).alias("word"))
    return occurrences.groupBy(*keys, "word").count()


def _compute_term_weights(vocabulary: DataFrame) -> DataFrame:
    """Weight each word by its category specificity and in-category inverse document frequency."""
    counts = materialize(vocabulary.groupBy(*_WORD).agg(F.sum("count").alias("count")))
    total = counts.agg(F.sum("count")).first()[0]
    by_word = counts.groupBy("word").agg(F.sum("count").alias("word_uses"))
    by_subject = counts.groupBy("subject").agg(
        F.sum("count").alias("subject_uses"), F.max("count").alias("commonest")
    )
    expected_count = F.col("word_uses") / F.lit(total) * F.col("subject_uses")
    contrast = F.greatest(
        F.log2(F.col("count") / (expected_count + 1)), F.lit(_MIN_CONTRAST)
    )
    weight = contrast * F.log1p(F.col("commonest") / F.col("count"))
    weights = join_skewed(join_skewed(counts, by_word, "word"), by_subject, "subject")
    return weights.select(*_WORD, weight.alias("weight"))


def _sample_seeds(texts: DataFrame, max_themes: int) -> DataFrame:
    """Sample one seed pin per theme, capped at the square root of the category size."""
    sampled = top_per_group(
        texts, ["subject"], [F.xxhash64("unique_id"), "unique_id"], max_themes
    )
    return (
        sampled.join(texts.groupBy("subject").count(), "subject")
        .filter(F.col("place") <= F.sqrt("count"))
        .select(*_PIN, "words", F.col("place").alias("theme"))
    )


def _compute_centroids(assignments: DataFrame, weights: DataFrame) -> DataFrame:
    """Materialize the centroids as (subject, theme, word, weight, share) rows.

    A theme's ``share`` values are the L2-normalized sum of its pin vectors.
    """
    counts = _count_document_frequencies(assignments, _THEME).join(weights, _WORD)
    sums = materialize(counts.withColumn("sum", F.col("count") * F.col("weight")))
    norms = sums.groupBy(*_THEME).agg(F.sqrt(F.sum(F.col("sum") ** 2)).alias("length"))
    share = F.round(F.col("sum") / F.col("length"), 12).alias("share")
    normalized = join_skewed(sums, norms, _THEME).select(
        *_THEME, "word", "weight", share
    )
    centroids = materialize(normalized)
    discard(sums)
    return centroids


def _assign_themes(
    texts: DataFrame,
    vocabulary: DataFrame,
    centroids: DataFrame,
    merge_threshold: float,
) -> DataFrame:
    """Assign each pin to the lowest-numbered theme similar to its nearest centroid.

    Pins that match no centroid fall back to the first theme in their category.
    """
    other_centroids = centroids.drop("weight").toDF(
        "subject", "other", "word", "other_share"
    )
    merge_mapping = (
        centroids.join(other_centroids, _WORD)
        .filter(F.col("other") <= F.col("theme"))
        .groupBy(*_THEME, "other")
        .agg(F.sum(F.col("share") * F.col("other_share")).alias("cosine"))
        .filter(
            (F.col("cosine") >= merge_threshold) | (F.col("other") == F.col("theme"))
        )
        .groupBy(*_THEME)
        .agg(F.min("other").alias("merged"))
    )
    term_score = (F.col("weight") * F.col("share")).alias("pull")
    term_scores = (
        join_skewed(centroids, merge_mapping, _THEME)
        .join(vocabulary, _WORD)
        .select(*_BLOCK_KEYS, "word", "theme", "merged", term_score)
    )

    def assign_block_themes(pins: pa.Table, term_scores: pa.Table) -> pa.Table:
        word_lists = pc.split_pattern(pins["words"].combine_chunks(), " ")
        pin_idx = word_lists.value_parent_indices().to_numpy()
        tokens = word_lists.flatten().dictionary_encode()
        word_idx = pc.index_in(term_scores["word"], tokens.dictionary).to_numpy()
        theme_ids, merged_ids, scores = (
            term_scores[name].to_numpy() for name in ("theme", "merged", "pull")
        )
        best_scores = np.full(len(pins), -1.0)
        labels = np.ones(len(pins), np.int32)
        for theme_id, first_idx in zip(
            *np.unique(theme_ids, return_index=True), strict=True
        ):
            centroid = np.zeros(len(tokens.dictionary))
            centroid[word_idx[theme_ids == theme_id]] = scores[theme_ids == theme_id]
            dot_products = np.bincount(pin_idx, centroid[tokens.indices.to_numpy()])
            is_closer = (dot_products > 0) & (dot_products.round(9) > best_scores)
            best_scores[is_closer], labels[is_closer] = (
                dot_products[is_closer].round(9),
                merged_ids[first_idx],
            )
        return pins.select(["subject", "unique_id", "words"]).append_column(
            "theme", [labels]
        )

    # Use a fixed partition count, since the compressed size of these rows understates their cost.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pins, term_scores = (
        df.repartition(num_partitions, *_BLOCK_KEYS).groupBy(*_BLOCK_KEYS)
        for df in (texts, term_scores)
    )
    schema = "subject string, unique_id string, words string, theme int"
    return pins.cogroup(term_scores).applyInArrow(assign_block_themes, schema)


def _summarize_themes(
    centroids: DataFrame, assignments: DataFrame, num_top_words: int
) -> DataFrame:
    """Return one (subject, theme, theme_pins, theme_no, typical_words) row per theme."""
    top_words = top_per_group(
        centroids, _THEME, [F.desc("share"), "word"], num_top_words
    )
    joined_words = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], ", "
    )
    size_window = Window.partitionBy("subject").orderBy(F.desc("theme_pins"), "theme")
    return (
        assignments.groupBy(*_THEME)
        .agg(F.count("*").alias("theme_pins"))
        .withColumn("theme_no", F.row_number().over(size_window))
        .join(
            top_words.groupBy(*_THEME).agg(joined_words.alias("typical_words")), _THEME
        )
    )
