"""Streaming queries, each run from the earliest offset until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.operators.decoding import allow_duplicate_keys
from corkboard.queries import sql_parts as sql
from corkboard.schema import MESSAGE_POSITION
from corkboard.sources import dataset
from corkboard.sources.topic import FolderTopic
from corkboard.streaming import aggregates, feed, matching
from corkboard.streaming.runner import StreamJob, start_appending
from corkboard.workspace import scratch_folder


def _run_on_topic(
    spark: SparkSession, data_dir: str, start: Callable[[DataFrame, str], StreamJob]
) -> DataFrame:
    return start(dataset.topic(data_dir).stream(spark), scratch_folder(spark)).result()


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's raw messages, including their metadata, to a table."""
    return _run_on_topic(spark, data_dir, start_appending)


def stream_clean_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and clean the topic's records and append them to a table."""
    return _run_on_topic(spark, data_dir, feed.start_cleaning)


STREAM_CLEAN_PINS_SQL = (
    f"SELECT {sql.PIN_COLUMNS} FROM {sql.cleaned(sql.TOPIC_RECORDS)}"
)


def stream_console_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the schema and the first raw records of each micro-batch, and return all records."""
    return _run_on_topic(spark, data_dir, feed.start_watching)


STREAM_CONSOLE_RECORDS_SQL = f"SELECT {sql.PIN_COLUMNS} FROM {sql.TOPIC_RECORDS}"


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish the request stream, and return the outcome of each request."""
    work_dir = scratch_folder(spark)
    requests = dataset.request_log(data_dir).stream(spark)
    return feed.start_ingest(
        requests, FolderTopic(f"{work_dir}/topic"), f"{work_dir}/ingest"
    ).result()


STREAM_INGEST_REQUESTS_SQL = f"""
SELECT request_id, index IS NOT NULL AS published, index, unique_id, downloaded
FROM pin_requests LEFT JOIN {sql.ACCEPTED_REQUESTS} USING (request_id)"""


def stream_archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each message as it arrives, and return its archive status."""
    entries = _run_on_topic(spark, data_dir, feed.start_archiving)
    allow_duplicate_keys(spark)
    raw_id = F.try_variant_get(F.try_parse_json("body"), "$.unique_id", "variant")
    is_string = F.schema_of_variant("given_id") == "STRING"
    return entries.withColumn("given_id", raw_id).select(
        *MESSAGE_POSITION,
        F.col("object_key").isNotNull().alias("archived"),
        F.when(is_string, F.col("given_id").cast("string")).alias("unique_id"),
        "body",
    )


STREAM_ARCHIVE_TOPIC_SQL = f"""
SELECT msg_partition, msg_offset, doc IS NOT NULL AS archived,
    if({sql.json_type_of("unique_id")} = 'VARCHAR', {sql.json_text_of("unique_id")}, NULL) AS unique_id,
    doc AS body
FROM {sql.with_members(sql.MESSAGES, "doc")}"""


def stream_distinct_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of cleaned records."""
    return _run_on_topic(spark, data_dir, feed.start_deduplicating)


STREAM_DISTINCT_PINS_SQL = f"SELECT DISTINCT * FROM ({STREAM_CLEAN_PINS_SQL})"


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly post, download and follower totals per category."""
    return _run_on_topic(spark, data_dir, aggregates.start_category_counts)


STREAM_CATEGORY_COUNTS_SQL = f"""
SELECT date_trunc('hour', msg_ts) AS hour_start, category, count(*) AS posts,
    count(*) FILTER (downloaded) AS downloaded_posts, sum(follower_count)::BIGINT AS follower_sum
FROM {sql.cleaned(sql.TOPIC_RECORDS)} GROUP BY ALL"""


def stream_tag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tags in six-hour windows that slide every two hours."""
    return _run_on_topic(spark, data_dir, aggregates.start_tag_windows)


STREAM_TAG_WINDOWS_SQL = f"""
WITH placed AS (
    SELECT tag_list,
        time_bucket(INTERVAL 2 HOUR, msg_ts) - to_hours(unnest([0, 2, 4])) AS window_start
    FROM {sql.TOPIC_RECORDS}
)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, tag, count(*) AS posts
FROM (SELECT window_start, unnest({sql.TAGS}) AS tag FROM placed) GROUP BY ALL HAVING posts >= 3"""


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest cleaned record for each pin into a table."""
    return _run_on_topic(spark, data_dir, aggregates.start_latest_pins)


STREAM_UPSERT_LATEST_SQL = f"""
SELECT {sql.PIN_COLUMNS}, msg_ts AS last_ts, count(*) OVER (PARTITION BY unique_id) AS posts
FROM {sql.cleaned(sql.POSTINGS)}
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY {sql.NEWEST_FIRST}) = 1"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for the feed."""
    return _run_on_topic(spark, data_dir, aggregates.start_quality_monitor)


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT date_trunc('hour', m.msg_ts) AS hour_start,
    count(*) FILTER (coalesce(element_no, 0) = 0) AS messages,
    coalesce(sum(octet_length(msg_value)) FILTER (coalesce(element_no, 0) = 0), 0)::BIGINT
        AS size_bytes,
    count(*) - count(element_no) AS dropped_messages, count(element_no) AS records,
    count(*) FILTER (title = 'No Title Data Available'
        OR description = 'No description available Story format'
        OR tag_list = 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'
        OR image_src = 'Image src error.') AS placeholder_records,
    count(follower_count) - count({sql.FOLLOWERS}) AS unparsed_followers
FROM pin_messages m LEFT JOIN {sql.TOPIC_RECORDS} USING (msg_partition, msg_offset) GROUP BY 1"""


def stream_repost_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of repeated posts of the same pin."""
    return _run_on_topic(spark, data_dir, aggregates.start_burst_detection)


STREAM_REPOST_BURSTS_SQL = f"""
WITH spaced AS (
    SELECT *, lag(msg_ts) OVER (PARTITION BY unique_id ORDER BY msg_ts) AS previous
    FROM {sql.POSTINGS}
), numbered AS (
    SELECT *, count(*) FILTER (msg_ts > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY unique_id ORDER BY msg_ts) AS burst_no
    FROM spaced
)
SELECT unique_id, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS posts
FROM numbered GROUP BY unique_id, burst_no HAVING posts >= 3"""


def stream_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed records that are new or changed relative to the source table."""
    messages = dataset.topic(data_dir).stream(spark)
    source = dataset.source_pins(spark, data_dir)
    return matching.start_change_detection(
        messages, source, scratch_folder(spark)
    ).result()


STREAM_SOURCE_CHANGES_SQL = f"""
SELECT msg_partition, msg_offset, element_no, unique_id,
    if(unique_id IN (SELECT unique_id FROM pin_source), 'changed', 'new') AS change_kind
FROM (SELECT *, struct_pack({sql.PIN_COLUMNS}) AS posted FROM {sql.POSTINGS})
ANTI JOIN (SELECT struct_pack({sql.PIN_COLUMNS}) AS stored FROM {sql.SOURCE})
    ON posted IS NOT DISTINCT FROM stored"""


def stream_unpublished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted requests that were not published to the topic within a minute."""
    requests = dataset.request_log(data_dir).stream(spark)
    messages = dataset.topic(data_dir).stream(spark)
    return matching.start_delivery_check(
        requests, messages, scratch_folder(spark)
    ).result()


STREAM_UNPUBLISHED_REQUESTS_SQL = f"""
SELECT request_id, unique_id, received_at FROM {sql.ACCEPTED_REQUESTS} r
ANTI JOIN {sql.POSTINGS} p ON r.unique_id = p.unique_id
    AND msg_ts BETWEEN received_at AND received_at + INTERVAL 60 SECOND"""
