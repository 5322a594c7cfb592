"""Archive raw topic messages as named JSON documents.

Each run appends one batch to the archive directory. A batch is partitioned into ``kind=document``,
which ``PackedArchive`` reads, and ``kind=unreadable``, the raw bytes of messages that are not valid
JSON. Both partitions are committed together, so every message is in exactly one of them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corkboard.functions.json_text import indent_json, is_json, decode_utf8
from corkboard.functions.times import to_utc_ntz
from corkboard.operators.decoding import decode_objects, decode_postings
from corkboard.operators.joins import join_skewed
from corkboard.operators.ordering import integer_slices, with_preceding_sum
from corkboard.schema import MESSAGE_POSITION, MESSAGE_SCHEMA, OBJECT_SCHEMA
from corkboard.sources.archive import document_key, document_number
from corkboard.sources.outputs import BatchTable
from corkboard.sources.topic import Topic, at_or_after
from corkboard.workspace import materialize, scratch_scope

_ENTRY_SCHEMA = StructType(
    [
        *OBJECT_SCHEMA,
        *(MESSAGE_SCHEMA[name] for name in (*MESSAGE_POSITION, "msg_value")),
    ]
)

StoreSettings = Mapping[str, str] | None


def entry_table(
    spark: SparkSession, location: str, options: StoreSettings = None
) -> BatchTable:
    return BatchTable(spark, location, _ENTRY_SCHEMA, options)


def read_entries(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per archived message, with its partition and offset.

    Documents have an ``object_key`` and a ``body``; unreadable messages keep their ``msg_value``.
    """
    return entry_table(spark, location).read()


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents in an archive directory, each with its message's partition and offset."""
    documents = read_entries(spark, location).filter(F.col("object_key").isNotNull())
    return documents.select("object_key", *MESSAGE_POSITION, "body")


def to_archive_entries(messages: DataFrame) -> DataFrame:
    """Return each message's position with a ``body`` if it is strict UTF-8 JSON of any type, or
    with its raw ``msg_value`` otherwise.
    """
    is_readable = F.col("readable")
    text = F.col("msg_value").cast("string")
    return messages.withColumn("readable", is_json(decode_utf8(text))).select(
        *MESSAGE_POSITION,
        is_readable,
        F.when(is_readable, text).alias("body"),
        F.when(~is_readable, F.col("msg_value")).alias("msg_value"),
    )


def store_entries(
    entries: DataFrame,
    document_id: Column,
    location: str,
    batch: str | None = None,
    options: StoreSettings = None,
) -> bool:
    """Write readable entries as documents named by ``document_id``, and quarantine the rest."""
    is_readable = F.col("readable")
    output = entries.withColumns(
        {
            "object_key": F.when(is_readable, document_key(document_id)),
            "modified_at": to_utc_ntz(F.current_timestamp()),
            "kind": F.when(is_readable, "document").otherwise("unreadable"),
        }
    )
    table = entry_table(entries.sparkSession, location, options)
    return table.append(
        output.select(*_ENTRY_SCHEMA.names, "kind"), batch, partition_by=["kind"]
    )


def archive_messages(
    messages: DataFrame, location: str, options: StoreSettings = None
) -> None:
    """Archive messages as pretty-printed documents numbered from 1, by partition and then offset.

    Later runs are incremental: they resume after the last archived offsets and continue the
    numbering, so a document is never renamed or duplicated.
    """
    progress = _read_archive_progress(messages.sparkSession, location, options)
    _store_new_messages(messages, *progress, location, options)


def archive_from_topic(
    spark: SparkSession, topic: Topic, location: str, options: StoreSettings = None
) -> None:
    """Like ``archive_messages``, but read only unarchived offsets from the topic."""
    next_offsets, last_number = _read_archive_progress(spark, location, options)
    _store_new_messages(
        topic.read(spark, next_offsets), next_offsets, last_number, location, options
    )


def _read_archive_progress(
    spark: SparkSession, location: str, options: StoreSettings
) -> tuple[dict, int]:
    """Return the next offset for each partition and the last assigned document number."""
    progress = (
        entry_table(spark, location, options)
        .read()
        .groupBy("msg_partition")
        .agg(F.max("msg_offset") + 1, F.max(document_number(F.col("object_key"))))
        .collect()
    )
    next_offsets = {partition: offset for partition, offset, _ in progress}
    return next_offsets, max((number or 0 for _, _, number in progress), default=0)


def _store_new_messages(
    messages: DataFrame,
    next_offsets: dict,
    last_number: int,
    location: str,
    options: StoreSettings,
) -> None:
    if next_offsets:
        messages = messages.filter(
            at_or_after(next_offsets) | ~F.col("msg_partition").isin(*next_offsets)
        )
        if messages.isEmpty():
            return
    _store_numbered_documents(messages, last_number, location, options)


@scratch_scope()
def backfill(messages: DataFrame, objects: DataFrame, location: str) -> None:
    """Archive messages that contain a pin whose ``unique_id`` is missing from the archive.

    The archive is the union of ``objects`` and the documents already at ``location``, so reruns are
    idempotent. Numbering continues after the highest existing document number.
    """
    existing_documents = read_documents(messages.sparkSession, location)
    archive = objects.unionByName(existing_documents, allowMissingColumns=True)
    last_number = (
        archive.agg(F.max(document_number(F.col("object_key")))).first()[0] or 0
    )
    archived_ids = decode_objects(archive, ["unique_id"]).select("unique_id").distinct()
    postings = decode_postings(messages, [])
    unarchived = join_skewed(postings, archived_ids, "unique_id", "left_anti")
    positions = materialize(unarchived.select(*MESSAGE_POSITION))
    missing_messages = materialize(
        messages.join(positions, list(MESSAGE_POSITION), "left_semi")
    )
    _store_numbered_documents(missing_messages, last_number, location)


def _store_numbered_documents(
    messages: DataFrame, last_number: int, location: str, options: StoreSettings = None
) -> None:
    coarse_slice, fine_slice = integer_slices(F.col("msg_offset"))
    numbered = with_preceding_sum(
        to_archive_entries(messages),
        "documents_before",
        F.col("readable").cast("int"),
        keys=[],
        slices=[F.struct("msg_partition", coarse_slice), fine_slice],
        order="msg_offset",
    )
    # Pretty-print after the shuffle, since indentation increases the payload size.
    indented = numbered.withColumn("body", indent_json(F.col("body")))
    store_entries(
        indented, F.col("documents_before") + last_number + 1, location, options=options
    )
