"""Exact and approximate reports on categories, followers, downloads and postings."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.plans import audience, sketches
from corkboard.queries import sql_parts as sql
from corkboard.sources import dataset
from corkboard.workspace import scratch_folder


def category_media_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, download rate and followers by category and media type, with subtotals."""
    return audience.summarize_categories(dataset.source_pins(spark, data_dir))


CATEGORY_MEDIA_SUMMARY_SQL = f"""
SELECT CASE grouping(category, is_image_or_video) WHEN 0 THEN 'media' WHEN 1 THEN 'category'
        ELSE 'all' END AS grain,
    category, is_image_or_video, count(*) AS row_count, count(DISTINCT unique_id) AS pins,
    avg(downloaded::INTEGER) AS download_rate, avg(follower_count) AS mean_followers,
    max(follower_count) AS max_followers
FROM {sql.cleaned(sql.SOURCE)} GROUP BY ROLLUP (category, is_image_or_video)"""


def top_pins_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pins by follower count in each category."""
    return audience.top_pins_by_followers(dataset.source_pins(spark, data_dir))


TOP_PINS_PER_CATEGORY_SQL = f"""
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY followers DESC, unique_id)::INTEGER AS place,
    unique_id, followers
FROM (SELECT category, unique_id, max({sql.FOLLOWERS}) AS followers FROM pin_source GROUP BY ALL)
WHERE unique_id IS NOT NULL AND followers IS NOT NULL QUALIFY place <= 10"""


def follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact follower count quantiles for each category."""
    return audience.follower_distribution(dataset.source_pins(spark, data_dir))


FOLLOWER_QUANTILES_SQL = f"""
SELECT category, known, total - known AS not_known,
    sorted[(25 * known + 99) // 100] AS p25, sorted[(50 * known + 99) // 100] AS p50,
    sorted[(75 * known + 99) // 100] AS p75, sorted[(99 * known + 99) // 100] AS p99
FROM (
    SELECT category, count(*) AS total, count(follower_count) AS known,
        list(follower_count ORDER BY follower_count NULLS LAST) AS sorted
    FROM {sql.cleaned(sql.SOURCE)} GROUP BY category
)"""


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List images pending download, with their pin count, max followers and target folder."""
    return audience.images_to_download(dataset.source_pins(spark, data_dir))


DOWNLOAD_BACKLOG_SQL = f"""
SELECT image_src, count(DISTINCT unique_id) AS pins, max(follower_count) AS max_followers,
    min(save_location) AS save_folder
FROM {sql.cleaned(sql.SOURCE)}
ANTI JOIN (SELECT image_src FROM pin_source WHERE downloaded = 1) USING (image_src)
WHERE NOT downloaded AND regexp_matches(image_src, '^https?://') GROUP BY image_src"""


def most_posted_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pins by post count, with their first and last follower counts."""
    return audience.top_pins_by_post_count(dataset.messages(spark, data_dir))


MOST_POSTED_PINS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, unique_id)::INTEGER AS place, unique_id,
    count(*) AS posts, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
    first(follower_count ORDER BY {sql.OLDEST_FIRST}) AS first_followers,
    first(follower_count ORDER BY {sql.NEWEST_FIRST}) AS last_followers
FROM {sql.cleaned(sql.POSTINGS)} GROUP BY unique_id QUALIFY place <= 100"""


def daily_new_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's new pins per day and its cumulative coverage of the source table."""
    messages = dataset.messages(spark, data_dir)
    source = dataset.source_pins(spark, data_dir)
    return audience.daily_novelty(messages, source)


DAILY_NEW_PINS_SQL = f"""
WITH postings AS (
    SELECT unique_id, msg_ts::DATE AS post_day,
        post_day = min(post_day) OVER (PARTITION BY unique_id) AS is_new,
        unique_id IN (SELECT unique_id FROM pin_source) AS in_source
    FROM {sql.POSTINGS}
), days AS (
    SELECT post_day, count(*) AS posts, count(DISTINCT unique_id) AS pins,
        count(DISTINCT unique_id) FILTER (is_new) AS new_pins,
        count(DISTINCT unique_id) FILTER (is_new AND in_source) AS covered
    FROM postings GROUP BY post_day
)
SELECT * EXCLUDE (covered), sum(new_pins) OVER so_far::BIGINT AS pins_so_far,
    sum(covered) OVER so_far / (SELECT nullif(count(DISTINCT unique_id), 0) FROM pin_source)
    AS source_coverage
FROM days WINDOW so_far AS (ORDER BY post_day)"""


def approx_distinct_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posted pins per day and category, with totals, from stored sketches."""
    output_path = f"{scratch_folder(spark)}/summaries"
    summaries = sketches.store_pin_summaries(
        dataset.messages(spark, data_dir), output_path
    )
    return sketches.estimate_distinct_pins(summaries)


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of follower counts per day."""
    return sketches.estimate_follower_quantiles(dataset.messages(spark, data_dir))
