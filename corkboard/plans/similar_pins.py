"""Tag-based pin recommendations and grouping of duplicate pins by shared image."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import is_http_url
from corkboard.operators.components import connected_components
from corkboard.operators.joins import join_skewed
from corkboard.operators.similarity import find_similar_baskets
from corkboard.plans.tags import tag_baskets


def recommend_by_tags(
    pins: DataFrame,
    top_n: int = 5,
    min_similarity: Fraction = Fraction(1, 2),
    min_tags: int = 3,
) -> DataFrame:
    """Return up to ``top_n`` related pins per pin, with the Jaccard similarity of their tags.

    Pins with fewer than ``min_tags`` tags are excluded. Recall is complete, except that up to about
    1% of matches requiring nine or more shared tags may be missed.
    """
    related = find_similar_baskets(tag_baskets(pins), min_similarity, top_n, min_tags)
    return related.toDF("unique_id", "related_id", "similarity")


def group_by_shared_images(pins: DataFrame) -> DataFrame:
    """Group pins into connected components linked by shared image URLs.

    ``group_id`` is the minimum ``unique_id`` in the group. Unlinked pins form singleton groups.
    """
    pins_with_id = pins.filter(F.col("unique_id").isNotNull())
    images = pins_with_id.filter(is_http_url(F.col("image_src"))).select(
        "image_src", "unique_id"
    )
    # Linking an image's pins to their minimum ID yields the same components as linking all pairs.
    shared_images = (
        images.groupBy("image_src")
        .agg(F.min("unique_id").alias("least"), F.max("unique_id").alias("greatest"))
        .filter(F.col("least") < F.col("greatest"))
    )
    edges = join_skewed(images, shared_images, "image_src").select("unique_id", "least")
    components = connected_components(edges).toDF("unique_id", "group_id", "group_size")
    return (
        pins_with_id.select("unique_id")
        .distinct()
        .join(components, "unique_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "unique_id"))
        .fillna({"group_size": 1})
    )
