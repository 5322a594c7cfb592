"""Reports on source table data quality and feed health."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.plans import feed_health, source_quality
from corkboard.queries import sql_parts as sql
from corkboard.sources import dataset
from corkboard.workspace import scratch_folder


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each cleaner sets to null and the usable values left, per category."""
    return source_quality.audit_cleaning(dataset.source_pins(spark, data_dir))


_NON_NULL_COUNTS = """(
    UNPIVOT (SELECT category, count(*) AS total, count(COLUMNS(* EXCLUDE category))
        FROM {pins} GROUP BY category)
    ON title, description, tag_list, image_src, save_location, downloaded, follower_count
    INTO NAME column_name VALUE filled)"""
CLEANING_AUDIT_SQL = f"""
SELECT a.category, a.column_name, a.total - a.filled AS null_before, a.filled - b.filled AS nulled,
    b.filled AS usable, b.filled / a.total AS usable_share
FROM {_NON_NULL_COUNTS.format(pins=sql.SOURCE)} a
JOIN {_NON_NULL_COUNTS.format(pins=sql.cleaned(sql.SOURCE))} b
    ON a.category IS NOT DISTINCT FROM b.category AND a.column_name = b.column_name"""


def unparsed_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the follower count formats that the standard cleaner cannot parse."""
    return source_quality.unparsed_count_shapes(dataset.source_pins(spark, data_dir))


UNPARSED_FOLLOWER_COUNTS_SQL = f"""
SELECT regexp_replace(follower_count, '[0-9]+', '9', 'g') AS shape, count(*) AS row_count,
    count(DISTINCT follower_count) AS distinct_values, min(follower_count) AS example
FROM pin_source WHERE follower_count IS NOT NULL AND {sql.FOLLOWERS} IS NULL GROUP BY shape"""


def missed_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank values and placeholder variants that remain after cleaning."""
    return source_quality.placeholder_lookalikes(dataset.source_pins(spark, data_dir))


MISSED_PLACEHOLDERS_SQL = """
SELECT column_name, raw_value, if(trim(raw_value, ' ') = '', 'blank', 'variant') AS kind,
    count(*) AS row_count
FROM (UNPIVOT pin_source ON title, description, tag_list, image_src
    INTO NAME column_name VALUE raw_value)
JOIN (VALUES
    ('title', 'No Title Data Available'),
    ('description', 'No description available Story format'),
    ('tag_list', 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'),
    ('image_src', 'Image src error.')) known(column_name, placeholder) USING (column_name)
WHERE trim(raw_value, ' ') = '' OR raw_value <> placeholder
    AND lower(rtrim(trim(raw_value, ' '), '.')) = lower(rtrim(placeholder, '.'))
GROUP BY ALL"""


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: null and distinct counts, lengths and most frequent value."""
    return source_quality.profile_columns(dataset.source_table(spark, data_dir))


PROFILE_SOURCE_COLUMNS_SQL = """
WITH cells AS (
    SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pin_source)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(copies) AS row_count, count(copies) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_values,
    min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY copies DESC, cell) AS top_value, nullif(max(copies), 0) AS top_count
FROM (DESCRIBE pin_source) LEFT JOIN cells USING (column_name) GROUP BY column_name"""


def conflicting_pin_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the source table and report whether their rows conflict."""
    table = dataset.source_table(spark, data_dir)
    return source_quality.find_id_conflicts(table, "unique_id", dataset.SOURCE_INDEX)


CONFLICTING_PIN_IDS_SQL = """
SELECT 'unique_id' AS id_kind, unique_id AS id_value, count(*) AS row_count,
    count(DISTINCT s) AS versions, count(DISTINCT pin_index) AS other_ids
FROM pin_source s GROUP BY unique_id HAVING count(unique_id) > 1
UNION ALL
SELECT 'pin_index', pin_index::VARCHAR, count(*), count(DISTINCT s), count(DISTINCT unique_id)
FROM pin_source s GROUP BY pin_index HAVING count(pin_index) > 1"""


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected requests by day, field and reason."""
    return feed_health.summarize_rejections(dataset.requests(spark, data_dir))


REJECTION_SUMMARY_SQL = f"""
WITH dated AS (
    SELECT *, received_at::DATE AS request_day, count(*) OVER (PARTITION BY request_day) AS total
    FROM {sql.REQUESTS}
), listed AS (
    SELECT *, unnest(if(status = 'invalid', faults, [{{'field_name': '', 'reason': status}}])) AS f
    FROM dated WHERE status <> 'accepted'
)
SELECT request_day, f.field_name, f.reason, count(*) AS requests, count(*) / max(total) AS share,
    min(request_id) AS first_request_id
FROM listed GROUP BY ALL"""


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages that decoding drops or leaves incomplete."""
    output_path = f"{scratch_folder(spark)}/dead_letters"
    dead_letters = feed_health.quarantine_dead_letters(
        dataset.messages(spark, data_dir), output_path
    )
    return dead_letters.drop("msg_ts", "msg_value")


_NULL_FIELDS = ", ".join(
    f"if(bool_or({name} IS NULL), '{name}', NULL)"
    for name in sorted(sql.PIN_COLUMNS.split(", "))
)
TOPIC_DEAD_LETTERS_SQL = f"""
SELECT msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN doc IS NULL THEN 'malformed'
        WHEN lacking IS NULL THEN 'no_records' ELSE 'incomplete' END AS reason,
    coalesce(lacking, '') AS null_fields,
    coalesce(octet_length(msg_value), 0)::INTEGER AS size_bytes
FROM {sql.MESSAGES} LEFT JOIN (
    SELECT msg_partition, msg_offset, concat_ws(',', {_NULL_FIELDS}) AS lacking
    FROM {sql.TOPIC_RECORDS} GROUP BY msg_partition, msg_offset
) USING (msg_partition, msg_offset) WHERE lacking IS DISTINCT FROM ''"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return feed_health.find_offset_gaps(dataset.messages(spark, data_dir))


TOPIC_OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_offsets,
    lag(msg_ts) OVER log AS ts_before, msg_ts AS ts_after
FROM pin_messages WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_offsets > 0"""


def topic_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the event-time lateness of messages in each partition."""
    return feed_health.summarize_lateness(dataset.messages(spark, data_dir))


TOPIC_LATENESS_SQL = """
SELECT msg_partition,
    CASE WHEN late = 0 THEN 'on_time' WHEN late <= 60000 THEN 'minute'
        WHEN late <= 3600000 THEN 'hour' WHEN late <= 86400000 THEN 'day' ELSE 'longer' END AS band,
    count(*) AS messages, max(late) AS max_late_ms
FROM (
    SELECT *, max(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest,
        (epoch_us(newest) - epoch_us(msg_ts)) // 1000 AS late
    FROM pin_messages
) GROUP BY ALL"""


def reconcile_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pins that were lost or duplicated between the endpoint, topic and archive."""
    return feed_health.reconcile(
        dataset.requests(spark, data_dir),
        dataset.messages(spark, data_dir),
        dataset.read_archive_objects(spark, data_dir),
    )


RECONCILE_STAGES_SQL = f"""
SELECT unique_id, count(*) FILTER (stage = 1) AS accepted, count(*) FILTER (stage = 2) AS published,
    count(*) FILTER (stage = 3) AS archived,
    published - accepted AS topic_surplus, archived - published AS archive_surplus
FROM (
    SELECT unique_id, 1 AS stage FROM {sql.ACCEPTED_REQUESTS}
    UNION ALL SELECT unique_id, 2 FROM {sql.TOPIC_RECORDS}
    UNION ALL SELECT unique_id, 3 FROM {sql.ARCHIVE_RECORDS} WHERE {sql.IS_DOCUMENT}
) WHERE unique_id IS NOT NULL GROUP BY unique_id
HAVING topic_surplus <> 0 OR archive_surplus <> 0"""


def archive_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize topic-to-archive latency per day."""
    messages = dataset.messages(spark, data_dir)
    objects = dataset.read_archive_objects(spark, data_dir)
    return feed_health.summarize_archiving_delay(messages, objects)


ARCHIVE_LATENCY_SQL = f"""
WITH lags AS (
    SELECT modified_at, (epoch_us(modified_at) - epoch_us(msg_ts)) // 1000 AS lag
    FROM {sql.ARCHIVE_RECORDS} a ASOF LEFT JOIN {sql.POSTINGS} p
        ON a.unique_id = p.unique_id AND modified_at >= msg_ts
), days AS (
    SELECT modified_at::DATE AS archive_day, count(*) AS records, count(lag) AS n,
        list(lag ORDER BY lag NULLS LAST) AS sorted
    FROM lags GROUP BY ALL
)
SELECT archive_day, records, records - n AS unmatched, sorted[(n + 1) // 2] AS median_ms,
    sorted[(99 * n + 99) // 100] AS p99_ms, sorted[n] AS max_ms
FROM days"""
