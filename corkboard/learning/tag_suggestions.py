"""Suggest tags for untagged pins.

A tag's score is the maximum of three estimates of the probability that a pin has it: how often the
same word in a title or description is also a tag, the tag's frequency within the category, and its
global frequency. All three are computed in linear time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.text import split_tags
from corkboard.learning.features import drop_null_ids, category_key, extract_words
from corkboard.learning.holdout import is_held_out
from corkboard.operators.joins import join_skewed
from corkboard.operators.ordering import top_per_group
from corkboard.workspace import materialize

# Smoothing pseudo-counts added to the denominators so that low-support rules are not overconfident.
# A category's top tags need more smoothing, as picking the best of many introduces selection bias.
_WORD_PRIOR = 2
_CATEGORY_PRIOR = 60


def suggest(pins: DataFrame, places: int = 3) -> DataFrame:
    """Return the top ``places`` tags as (unique_id, place, tag) per held-out or untagged pin."""
    tags = split_tags(F.when(~is_held_out(), F.col("tag_list"))).alias("tags")
    features = drop_null_ids(pins).select(
        "unique_id", category_key(), extract_words("title", "description"), tags
    )
    features = materialize(features.withColumn("trains", F.size("tags") > 0))
    training_rows = features.filter("trains")
    training_ids = training_rows.select("unique_id").distinct()
    untagged_rows = features.filter(~F.col("trains"))
    inference_rows = materialize(
        join_skewed(untagged_rows, training_ids, "unique_id", "left_anti")
    )

    # Append a null sentinel tag to every row: its count is the row count, and it ranks first.
    exploded_tag = F.explode(F.array_append("tags", None)).alias("tag")
    tag_counts = materialize(
        training_rows.select("subject", exploded_tag).groupBy("subject", "tag").count()
    )
    words = inference_rows.select("unique_id", F.explode("words").alias("tag"))
    columns = ["unique_id", "tag", "score"]
    candidates = (
        words.join(materialize(_fit_word_rules(training_rows)), "tag")
        .select(*columns)
        .union(
            join_skewed(
                inference_rows, _fit_category_rules(tag_counts, places), "subject"
            ).select(*columns)
        )
        .union(_with_fallback_tags(inference_rows, tag_counts, places).select(*columns))
        .groupBy("unique_id", "tag")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_per_group(candidates, ["unique_id"], [F.desc("score"), "tag"], places)
    return ranked.select("unique_id", "place", "tag")


def _fit_word_rules(training_rows: DataFrame) -> DataFrame:
    non_tag_and_tag_words = F.array(
        F.array_except("words", "tags"), F.array_intersect("words", "tags")
    )
    return (
        training_rows.select(
            F.posexplode(non_tag_and_tag_words).alias("tagged", "some_words")
        )
        .select("tagged", F.explode("some_words").alias("tag"))
        .groupBy("tag")
        .agg((F.sum("tagged") / (F.count("*") + _WORD_PRIOR)).alias("score"))
        .filter(F.col("score") > 0)
    )


def _fit_category_rules(tag_counts: DataFrame, places: int) -> DataFrame:
    top_tags = top_per_group(
        tag_counts, ["subject"], [F.desc("count"), "tag"], places + 1
    )
    category_row_count = F.max("count").over(Window.partitionBy("subject"))
    scored = top_tags.withColumn(
        "score", F.col("count") / (category_row_count + _CATEGORY_PRIOR)
    )
    return scored.filter(F.col("tag").isNotNull())


def _with_fallback_tags(
    inference_rows: DataFrame, tag_counts: DataFrame, places: int
) -> DataFrame:
    """Return the global top ``places`` tags for every pin, even one with no text or category."""
    global_counts = tag_counts.groupBy("tag").agg(F.sum("count").alias("uses"))
    top_counts = dict(global_counts.orderBy(F.desc("uses"), "tag").take(places + 1))
    total_rows = top_counts.pop(None, 0)
    tag_frequencies = F.create_map(
        *(
            F.lit(item)
            for tag in top_counts
            for item in (tag, top_counts[tag] / total_rows)
        )
    )
    return inference_rows.select(
        "unique_id", F.explode(tag_frequencies).alias("tag", "score")
    )
