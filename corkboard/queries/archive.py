"""Jobs that write, read and maintain the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.cleaners import PLACEHOLDERS
from corkboard.operators.decoding import decode_objects, extract_string_field
from corkboard.operators.sampling import PREVIEW_ROWS
from corkboard.plans import (
    archiving,
    compaction,
    curation,
    recovery,
    schema_inference,
    takedown,
)
from corkboard.queries import sql_parts as sql
from corkboard.schema import MESSAGE_POSITION, PIN_FIELDS
from corkboard.sources import dataset
from corkboard.sources.archive import DOCUMENT_PATTERN, key_matches
from corkboard.sources.topic import FolderTopic
from corkboard.workspace import scratch_folder


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the entire topic as numbered, pretty-printed documents and read them back."""
    output_path = scratch_folder(spark)
    archiving.archive_messages(dataset.messages(spark, data_dir), output_path)
    return archiving.read_documents(spark, output_path)


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill messages whose pins are missing from the archive and read the new documents back."""
    output_path = scratch_folder(spark)
    messages = dataset.messages(spark, data_dir)
    objects = dataset.read_archive_objects(spark, data_dir)
    archiving.backfill(messages, objects, output_path)
    return archiving.read_documents(spark, output_path)


def scan_all_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from every object, regardless of its key, using the declared schema."""
    records = decode_objects(dataset.read_archive_objects(spark, data_dir))
    return records.select(*curation.LINEAGE_COLUMNS, "modified_at", *PIN_FIELDS)


SCAN_ALL_OBJECTS_SQL = f"SELECT * FROM {sql.ARCHIVE_RECORDS}"


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from objects matching ``DOCUMENT_PATTERN``, with unknown fields in a map."""
    documents = dataset.read_archive_objects(spark, data_dir).filter(
        key_matches(DOCUMENT_PATTERN)
    )
    return schema_inference.read_with_inferred_types(documents, PIN_FIELDS)


def curate_archive(
    spark: SparkSession, data_dir: str, infer: bool = False
) -> DataFrame:
    """Run the main batch job: read the documents, clean them, and show the first curated rows."""
    objects = dataset.read_archive_objects(spark, data_dir)
    curated = curation.curate_objects(objects, scratch_folder(spark), infer=infer)
    curated.show(PREVIEW_ROWS)
    return curated


CURATE_ARCHIVE_SQL = f"""
SELECT {sql.CURATED_COLUMNS} FROM {sql.cleaned(sql.ARCHIVE_RECORDS)} WHERE {sql.IS_DOCUMENT}"""


def archive_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed follower count of every archived record and show the first rows."""
    counts = curation.extract_follower_counts(
        dataset.read_archive_objects(spark, data_dir), scratch_folder(spark)
    )
    counts.show(PREVIEW_ROWS)
    return counts


ARCHIVE_FOLLOWER_COUNTS_SQL = (
    f"SELECT follower_count FROM {sql.cleaned(sql.ARCHIVE_RECORDS)}"
)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all records into JSON Lines files and read them back."""
    scratch_dir = scratch_folder(spark)
    compaction.compact(
        dataset.read_archive_objects(spark, data_dir),
        f"{scratch_dir}/packed",
        f"{scratch_dir}/unreadable",
    )
    return compaction.read_compacted(spark, f"{scratch_dir}/packed")


COMPACT_ARCHIVE_SQL = SCAN_ALL_OBJECTS_SQL


def inventory_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inventory of all objects with their size, checksum and readability."""
    return recovery.build_inventory(
        dataset.read_archive_objects(spark, data_dir), scratch_folder(spark)
    )


def erase_archived_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase pins with a broken image from a copy of the archive and return a per-object report."""
    has_broken_image = F.col("image_src") == PLACEHOLDERS["image_src"]
    pins_to_erase = dataset.source_table(spark, data_dir).filter(has_broken_image)
    return takedown.WorkingCopy(dataset.read_archive_objects(spark, data_dir)).erase(
        pins_to_erase
    )


def restore_topic_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived documents to a new topic, oldest first, and read the messages back."""
    scratch_dir = scratch_folder(spark)
    topic = FolderTopic(f"{scratch_dir}/topic")
    published = recovery.restore_topic(
        dataset.read_archive_objects(spark, data_dir),
        topic,
        f"{scratch_dir}/unreadable",
    )
    messages = topic.read(spark).withColumns(
        {
            "msg_no": F.col("msg_offset") * topic.partitions + F.col("msg_partition"),
            "payload": F.col("msg_value").cast("string"),
        }
    )
    return messages.join(published, "msg_no").select(
        "object_key",
        F.col("msg_ts").alias("modified_at"),
        *MESSAGE_POSITION,
        extract_string_field(messages, "payload", "unique_id").alias("unique_id"),
        "payload",
    )


def infer_archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields found in the documents, with their observed and inferred types."""
    documents = dataset.read_archive_objects(spark, data_dir).filter(
        key_matches(DOCUMENT_PATTERN)
    )
    return schema_inference.describe_fields(documents)


INFER_ARCHIVE_SCHEMA_SQL = f"""
WITH members AS (
    SELECT *, unnest(list_distinct(names)) AS field_name
    FROM {sql.ARCHIVE_ELEMENTS} WHERE {sql.IS_DOCUMENT}
), typed AS (
    SELECT field_name, modified_at, list_position(names, field_name) AS place, CASE kinds[place]
        WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'struct'
        WHEN 'UBIGINT' THEN if(TRY_CAST(texts[place] AS BIGINT) IS NULL, 'double', 'bigint')
        ELSE lower(kinds[place]) END AS kind
    FROM members
), fields AS (
    SELECT field_name, coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
        count(DISTINCT kind) AS kind_count, count(*) AS records, min(modified_at) AS first_seen
    FROM typed GROUP BY field_name
)
SELECT field_name, CASE WHEN kind_count = 1 THEN kinds WHEN kinds = 'bigint,double' THEN 'double'
    ELSE 'string' END AS inferred_type, kinds, records, first_seen
FROM fields"""
