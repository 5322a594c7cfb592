"""Queries for tag tables, tag reports and pin similarity."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.plans import similar_pins, sketches, tags
from corkboard.queries import sql_parts as sql
from corkboard.sources import dataset
from corkboard.workspace import scratch_folder


def pin_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of pins and their tags and read it back."""
    location = f"{scratch_folder(spark)}/pin_tags"
    return tags.store_tag_index(dataset.source_pins(spark, data_dir), location)


PIN_TAGS_SQL = f"""
SELECT unique_id, tag, count(*) AS row_count
FROM (SELECT unique_id, unnest({sql.TAGS}) AS tag FROM pin_source)
WHERE unique_id IS NOT NULL GROUP BY ALL"""


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags per category, with each tag's share of the category's pins."""
    return tags.top_tags_by_category(dataset.source_pins(spark, data_dir))


TOP_TAGS_PER_CATEGORY_SQL = f"""
WITH uses AS (
    SELECT category, unique_id, unnest({sql.TAGS}) AS tag,
        count(DISTINCT unique_id) OVER (PARTITION BY category) AS total
    FROM pin_source WHERE unique_id IS NOT NULL
)
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY pins DESC, tag)::INTEGER AS place,
    tag, pins, pins / total AS share
FROM (SELECT category, tag, total, count(DISTINCT unique_id) AS pins FROM uses GROUP BY ALL)
QUALIFY place <= 10"""


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur on at least three pins, with their lift."""
    return tags.compute_tag_cooccurrence(dataset.source_pins(spark, data_dir))


TAG_PAIRS_SQL = f"""
WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS total FROM {sql.PIN_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pins,
    count(*) * (SELECT count(DISTINCT unique_id) FROM uses) / max(a.total * b.total) AS lift
FROM uses a JOIN uses b ON a.unique_id = b.unique_id AND a.tag < b.tag
GROUP BY a.tag, b.tag HAVING count(*) >= 3"""


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top twenty tags by day-over-day increase in pin count."""
    return tags.top_trending_tags(dataset.messages(spark, data_dir))


TRENDING_TAGS_SQL = f"""
WITH daily AS (
    SELECT msg_ts::DATE AS post_day, tag, count(DISTINCT unique_id) AS pins
    FROM (SELECT *, unnest({sql.TAGS}) AS tag FROM {sql.POSTINGS}) GROUP BY ALL
), compared AS (
    SELECT a.*, coalesce(b.pins, 0) AS pins_before, a.pins - pins_before AS gain
    FROM daily a LEFT JOIN daily b ON a.tag = b.tag AND a.post_day = b.post_day + 1
)
SELECT post_day,
    row_number() OVER (PARTITION BY post_day ORDER BY gain DESC, tag)::INTEGER AS place,
    tag, pins, pins_before, gain
FROM compared WHERE gain > 0 QUALIFY place <= 20"""


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags in the feed, with approximate counts."""
    return sketches.estimate_frequent_tags(dataset.messages(spark, data_dir))


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank in the tag co-occurrence graph."""
    return tags.compute_tag_pagerank(dataset.source_pins(spark, data_dir))


def related_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related pins per pin, with a tag Jaccard similarity of at least 0.5."""
    return similar_pins.recommend_by_tags(dataset.source_pins(spark, data_dir))


def repin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of pins linked by shared images."""
    return similar_pins.group_by_shared_images(dataset.source_pins(spark, data_dir))
