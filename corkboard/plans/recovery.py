"""Archive inventory and recovery of a lost topic from the archive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corkboard.functions.json_text import to_ascii_line, is_json, decode_utf8
from corkboard.operators.decoding import with_records
from corkboard.operators.ordering import with_row_number
from corkboard.schema import OBJECT_SCHEMA
from corkboard.sources.archive import DOCUMENT_PATTERN, key_matches
from corkboard.sources.outputs import BatchTable
from corkboard.sources.topic import Topic


def build_inventory(
    objects: DataFrame, location: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write and return an inventory of all objects, with size, checksum, record count and status.

    ``status`` is empty, malformed, no_records or readable. The main batch job skips objects for
    which ``matches_pattern`` is false. Each run appends a full snapshot as a new batch.
    """
    body = F.col("body")
    record_count = F.size("records")
    status = (
        F.when(record_count > 0, "readable")
        .when(body == "", "empty")
        .when(is_json(decode_utf8(body)), "no_records")
        .otherwise("malformed")
    )
    inventory = with_records(objects, "body", StructType()).select(
        "object_key",
        "modified_at",
        F.octet_length(body).cast("bigint").alias("size_bytes"),
        F.md5(body).alias("checksum"),
        key_matches(DOCUMENT_PATTERN).alias("matches_pattern"),
        record_count.cast("bigint").alias("records"),
        status.alias("status"),
    )
    table = BatchTable(objects.sparkSession, location, inventory.schema, options)
    batch_id = table.next_number()
    table.append(inventory, batch_id)
    return table.read([batch_id])


def restore_topic(
    objects: DataFrame,
    topic: Topic,
    quarantine: str,
    pattern: str = DOCUMENT_PATTERN,
    delivery_id: str = "restore",
) -> DataFrame:
    """Republish the archived JSON documents as is, ordered by modification time.

    Invalid JSON goes to ``quarantine``. Reruns with the same ``delivery_id`` are idempotent.
    Returns each published ``object_key`` with its message's sequence number in the delivery.
    """
    documents = objects.filter(key_matches(pattern))
    flagged = documents.withColumn("readable", is_json(decode_utf8(F.col("body"))))
    numbered = with_row_number(
        flagged, "msg_no", ["modified_at", "object_key"], flag="readable"
    )
    quarantined = numbered.filter("NOT readable").select(*OBJECT_SCHEMA.names)
    BatchTable(objects.sparkSession, quarantine).append(quarantined, delivery_id)
    outbox = numbered.filter("readable").select(
        "object_key",
        "msg_no",
        to_ascii_line(F.col("body")).cast("binary").alias("msg_value"),
        F.col("modified_at").alias("msg_ts"),
    )
    topic.publish(outbox, delivery_id)
    return outbox.select("object_key", "msg_no")
