"""Batch queries on the topic, from raw payloads to persisted tables of cleaned pins."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.json_text import decode_utf8
from corkboard.operators.decoding import decode_messages, with_records
from corkboard.plans import pin_state, reprocessing
from corkboard.queries import sql_parts as sql
from corkboard.schema import MESSAGE_POSITION
from corkboard.sources import dataset
from corkboard.workspace import scratch_folder


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's value as a string, or null if it is not valid UTF-8."""
    payload = decode_utf8(F.col("msg_value")).alias("payload")
    return dataset.messages(spark, data_dir).select(*MESSAGE_POSITION, payload)


PAYLOAD_TEXTS_SQL = """
SELECT msg_partition, msg_offset, try(decode(msg_value)) AS payload FROM pin_messages"""


def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into an array of typed records."""
    parsed = with_records(dataset.messages(spark, data_dir), "msg_value")
    return parsed.select(*MESSAGE_POSITION, "records")


def flat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten payloads to one row per record and one column per field, without message metadata."""
    return payload_records(spark, data_dir).select(F.inline("records"))


FLAT_RECORDS_SQL = f"SELECT {sql.PIN_COLUMNS} FROM {sql.TOPIC_RECORDS}"


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole topic into typed, uncleaned records with their message metadata."""
    return decode_messages(dataset.messages(spark, data_dir))


DECODE_TOPIC_SQL = f"SELECT * FROM {sql.TOPIC_RECORDS}"


def rebuild_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table partitioned by day, reprocess the latest day and return the table."""
    messages = dataset.messages(spark, data_dir)
    location = scratch_folder(spark)
    table = reprocessing.rebuild(messages, location)
    if days := table.day_folders():
        reprocessing.rebuild(messages, location, max(days))
    return table.read()


REBUILD_CURATED_TABLE_SQL = f"""
SELECT msg_ts::DATE AS post_day, {sql.CURATED_COLUMNS} FROM {sql.cleaned(sql.TOPIC_RECORDS)}"""


def replay_topic_from_time(
    spark: SparkSession, data_dir: str, start: datetime | None = None
) -> DataFrame:
    """Replay cleaned records from ``start``, which defaults to a week before the latest message."""
    messages = dataset.messages(spark, data_dir)
    if start is None:
        start = messages.agg(F.max("msg_ts") - F.lit(timedelta(weeks=1))).first()[0]
    return reprocessing.replay_from(messages, start or datetime.min)


REPLAY_TOPIC_FROM_TIME_SQL = f"""
SELECT * EXCLUDE (first_offset) FROM {sql.cleaned(sql.TOPIC_RECORDS)} JOIN (
    SELECT msg_partition, min(msg_offset) AS first_offset FROM pin_messages
    WHERE msg_ts >= (SELECT max(msg_ts) - INTERVAL 168 HOUR FROM pin_messages) GROUP BY ALL
) USING (msg_partition) WHERE msg_offset >= first_offset"""


def upsert_current_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table from the source, upsert the topic's latest records, and read it back."""
    table = pin_state.current_pins_table(spark, scratch_folder(spark))
    pin_state.initialize_from_source(table, dataset.source_pins(spark, data_dir))
    pin_state.upsert_latest_records(table, dataset.messages(spark, data_dir))
    return table.read()


UPSERT_CURRENT_PINS_SQL = f"""
WITH stored AS (
    SELECT unique_id, struct_pack({sql.PIN_COLUMNS}) AS pin FROM {sql.cleaned(f'''(
        SELECT * FROM {sql.SOURCE} WHERE unique_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY {sql.SOURCE_ORDER}) = 1)''')}
), posted AS (
    SELECT unique_id, struct_pack({sql.PIN_COLUMNS}) AS pin FROM {sql.cleaned(sql.POSTINGS)}
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY {sql.NEWEST_FIRST}) = 1
)
SELECT unnest(coalesce(posted.pin, stored.pin)), CASE
    WHEN stored.pin IS NULL THEN 'inserted'
    WHEN posted.pin IS NULL OR posted.pin IS NOT DISTINCT FROM stored.pin THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM stored FULL JOIN posted USING (unique_id)"""


def pin_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each pin's title, tags, follower count and download flag."""
    return pin_state.build_version_history(dataset.messages(spark, data_dir))


PIN_VERSION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, struct_pack(title, tag_list, follower_count, downloaded) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY unique_id ORDER BY {sql.OLDEST_FIRST})
        AS changed
    FROM {sql.cleaned(sql.POSTINGS)}
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY unique_id ORDER BY {sql.OLDEST_FIRST})
        AS version_no
    FROM marked
)
SELECT unique_id, version_no, min(msg_ts) AS valid_from,
    lead(min(msg_ts)) OVER (PARTITION BY unique_id ORDER BY version_no) AS valid_to,
    title, tag_list, follower_count, downloaded, count(*) AS records
FROM numbered GROUP BY unique_id, version_no, title, tag_list, follower_count, downloaded"""
