"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends return ``MESSAGE_SCHEMA``, so jobs are transport-agnostic. Both publish an *outbox*:
a DataFrame with ``msg_no`` (0, 1, 2, ... within one delivery), ``msg_value``, ``msg_ts`` and an
optional ``request_id``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.numbers import int_div
from corkboard.functions.times import to_utc_ntz
from corkboard.schema import MESSAGE_POSITION, MESSAGE_SCHEMA
from corkboard.sources.files import FileSource
from corkboard.sources.outputs import BatchTable
from corkboard.workspace import materialize

DEFAULT_NAME = "pins"
DEFAULT_PARTITIONS = 3
_TIMESTAMP_TYPE_CREATE_TIME = 0
_MESSAGES_PER_MICRO_BATCH = 100_000_000
_EARLIEST_OFFSET = -2
_ID_HEADER = "message_id"

# Starting position of a read: a UTC timestamp, or offsets for a subset of the partitions.
StartPosition = datetime | Mapping[int, int] | None


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed message log. Concurrent publishers are not supported."""

    location: str
    name: str = DEFAULT_NAME
    partitions: int = DEFAULT_PARTITIONS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, start: StartPosition = None) -> DataFrame:
        """Read all messages. ``start`` is ignored because the job's filter skips older files."""
        return FileSource(self.location, MESSAGE_SCHEMA, self.options).read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        return FileSource(self.location, MESSAGE_SCHEMA, self.options).stream(spark)

    def publish(self, outbox: DataFrame, delivery_id: str) -> None:
        """Publish the outbox round-robin across partitions. Idempotent per ``delivery_id``."""
        log = BatchTable(outbox.sparkSession, self.location, MESSAGE_SCHEMA)
        batch_ids = log.batches()
        if any(batch_id.partition("-")[2] == delivery_id for batch_id in batch_ids):
            return
        start_seq = self._next_slot(log, batch_ids)
        seq = F.col("msg_no") + start_seq
        messages = outbox.select(
            int_div(seq, self.partitions).alias("msg_offset"),
            (seq % self.partitions).cast("int").alias("msg_partition"),
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            "msg_ts",
            F.lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("msg_ts_type"),
        )
        log.append(messages, f"{start_seq:019d}-{delivery_id}")

    def _next_slot(self, log: BatchTable, batch_ids: list[str]) -> int:
        """Return the next topic-wide sequence number.

        Batch IDs start with their first sequence number, so only the latest batches are read.
        """
        if not log.folder.exists():
            return 0
        latest_prefix = batch_ids[-1].partition("-")[0] if batch_ids else "0"
        latest_df = log.read(
            [b for b in batch_ids if b.startswith(latest_prefix)] or None
        )
        next_seq = (
            F.max(F.col("msg_offset") * self.partitions + F.col("msg_partition")) + 1
        )
        return latest_df.agg(next_seq).first()[0] or int(latest_prefix)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it.

    The connector provides at-least-once delivery, so each message carries an ID that is stable
    across retries. Batch and streaming reads deduplicate on that ID.
    """

    servers: str
    name: str = DEFAULT_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = DEFAULT_PARTITIONS

    def read(self, spark: SparkSession, start: StartPosition = None) -> DataFrame:
        """Materialize the messages from ``start`` (default: earliest) to the latest offset.

        The topic keeps growing, so scanning it twice would otherwise return different messages.
        """
        return materialize(self._load(spark.read, self.reader_options(spark, start)))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        return self._load(spark.readStream, self.reader_options(spark))

    def publish(self, outbox: DataFrame, delivery_id: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_rows(outbox, delivery_id).write.format("kafka").options(
            **options
        ).save()

    def reader_options(
        self, spark: SparkSession, start: StartPosition = None
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            # Without this, read parallelism is limited to one task per Kafka partition.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(_MESSAGES_PER_MICRO_BATCH),
            **self._starting_options(start),
            **self.options,
        }

    def _starting_options(self, start: StartPosition) -> dict[str, str]:
        if not start:
            return {"startingOffsets": "earliest"}
        if isinstance(start, datetime):
            millis = str(
                int(start.replace(tzinfo=start.tzinfo or UTC).timestamp() * 1000)
            )
            # Don't fail on partitions that have no messages at or after the timestamp.
            return {
                "startingTimestamp": millis,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        offsets = {**dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET), **start}
        return {"startingOffsets": json.dumps({self.name: offsets})}

    @staticmethod
    def _load(reader, options: Mapping[str, str]) -> DataFrame:
        return from_kafka_rows(reader.format("kafka").options(**options).load())


Topic = FolderTopic | KafkaTopic


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``MESSAGE_SCHEMA`` and deduplicate by message ID."""
    header_id = F.get(
        F.filter("headers", lambda header: header["key"] == _ID_HEADER), 0
    )["value"]
    # Messages from other producers have no ID header, so each is treated as unique.
    fallback_id = F.concat_ws("@", "offset", "partition")
    messages = df.select(
        F.coalesce(header_id.cast("string"), fallback_id).alias(_ID_HEADER),
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        to_utc_ntz(F.col("timestamp")).alias("msg_ts"),
        F.col("timestampType").alias("msg_ts_type"),
    )
    if df.isStreaming:
        return messages.dropDuplicates([_ID_HEADER]).drop(_ID_HEADER)
    earliest = F.min_by(
        F.struct(*MESSAGE_SCHEMA.names), F.struct("msg_ts", *MESSAGE_POSITION)
    )
    return messages.groupBy(_ID_HEADER).agg(earliest.alias("first")).select("first.*")


def to_kafka_rows(outbox: DataFrame, delivery_id: str) -> DataFrame:
    """Convert an outbox to Kafka sink rows with no message key.

    The message ID combines ``delivery_id`` with ``request_id`` if that column exists, and otherwise
    with the message number and a hash of the payload.
    """
    id_cols = (
        ["request_id"]
        if "request_id" in outbox.columns
        else ["msg_no", F.xxhash64("msg_value")]
    )
    message_id = F.concat_ws(":", F.lit(delivery_id), *id_cols).cast("binary")
    header = F.struct(F.lit(_ID_HEADER).alias("key"), message_id.alias("value"))
    return outbox.select(
        F.col("msg_value").alias("value"), F.array(header).alias("headers")
    )


def at_or_after(start_offsets: Mapping[int, int]) -> Column:
    """Build a predicate for messages in the given partitions, at or after their start offsets."""
    if not start_offsets:
        return F.lit(False)
    partition = F.col("msg_partition")
    offset = F.col("msg_offset")
    offset_map = F.create_map(
        *(F.lit(value) for pair in start_offsets.items() for value in pair)
    )
    # The third predicate implies the first two, but only those can be pushed down to the scan.
    return (
        partition.isin(*start_offsets)
        & (offset >= min(start_offsets.values()))
        & (offset >= offset_map[partition])
    )
