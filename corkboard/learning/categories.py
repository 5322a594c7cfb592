"""Predict a pin's category from its text, to impute missing labels and flag suspect ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import normalize_label
from corkboard.learning.features import drop_null_ids, extract_words
from corkboard.learning.holdout import is_held_out
from corkboard.operators.joins import join_skewed
from corkboard.workspace import materialize


def predict_categories(pins: DataFrame, least_odds: float = 2.0) -> DataFrame:
    """Return (index, unique_id, label, predicted) for held-out and unlabelled rows.

    The model is one-vs-rest naive Bayes over the words in the title, description and tags. A word
    counts as evidence for a label if it occurs at least ``least_odds`` times as often as expected
    from the other labels, so words equally common in all labels are ignored. The model is a table
    of (word, label) weights applied with a join, so vocabulary size and label count are unbounded.
    Rows with no evidence for any label fall back to the most frequent label.
    """
    label = normalize_label(F.col("category"))
    features = materialize(
        drop_null_ids(pins).select(
            F.monotonically_increasing_id().alias("row"),
            "index",
            "unique_id",
            label.alias("label"),
            (label.isNotNull() & ~is_held_out()).alias("trains"),
            extract_words("title", "description", "tag_list"),
        )
    )
    training_rows = features.filter("trains")
    inference_rows = features.filter("NOT trains")
    label_stats = materialize(
        training_rows.groupBy("label").agg(
            F.count("*").alias("examples"), F.sum(F.size("words")).alias("label_uses")
        )
    )
    most_frequent_label = F.min_by("label", F.struct(-F.col("examples"), "label"))
    total_words, fallback_label = label_stats.agg(
        F.sum("label_uses"), most_frequent_label
    ).first()

    counts = training_rows.select("label", F.explode("words").alias("word")).groupBy(
        "word", "label"
    )
    counts = materialize(counts.count())
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("word_uses"))
    other_labels_rate = F.try_divide(
        F.col("word_uses") - F.col("count"), F.lit(total_words) - F.col("label_uses")
    )
    odds = (F.col("count") + 1) / (other_labels_rate * F.col("label_uses") + 1)
    model = materialize(
        join_skewed(counts, word_totals, "word")
        .join(label_stats, "label")
        .filter(odds >= least_odds)
        .select("word", "label", "examples", F.log(odds).alias("evidence"))
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round(F.sum("evidence") + F.log("examples"), 6)
    best_labels = (
        inference_rows.select("row", F.explode("words").alias("word"))
        .join(model, "word")
        .groupBy("row", "label", "examples")
        .agg(score.alias("score"))
        .groupBy("row")
        .agg(F.min(F.struct(-F.col("score"), "label"))["label"].alias("best"))
    )
    predicted = F.coalesce("best", F.lit(fallback_label)).alias("predicted")
    return inference_rows.join(best_labels, "row", "left").select(
        "index", "unique_id", "label", predicted
    )
