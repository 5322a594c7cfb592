"""Streaming jobs that ingest, archive, preview, clean and deduplicate the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from corkboard.functions.text import fingerprint
from corkboard.operators.cleaning import STANDARD_RULES, CleaningRules, clean
from corkboard.operators.decoding import decode_messages, pin_schema
from corkboard.operators.sampling import PREVIEW_ROWS
from corkboard.plans import archiving
from corkboard.plans.ingest import RECEIPT_FIELDS, ingest
from corkboard.schema import MESSAGE_POSITION, PIN_FIELDS, REQUEST_SCHEMA
from corkboard.sources.outputs import BatchTable
from corkboard.sources.topic import Topic
from corkboard.streaming.runner import (
    BatchWriter,
    StreamJob,
    start_appending,
    start_stream,
)

_OUTCOME_SCHEMA = StructType(
    [
        REQUEST_SCHEMA["request_id"],
        StructField("published", BooleanType()),
        *pin_schema(RECEIPT_FIELDS),
    ]
)
# Number of salt values used to spread a record's duplicates across tasks before the final stage.
_DEDUPLICATION_SALTS = 256


def start_ingest(
    requests: DataFrame, topic: Topic, location: str, follow: bool = False
) -> StreamJob:
    """Validate and publish incoming requests, and output the outcome of each.

    Outcomes are written to ``location``/outcomes and rejected requests to ``location``/rejects.
    """
    spark = requests.sparkSession
    outcomes = BatchTable(spark, f"{location}/outcomes", _OUTCOME_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable across restarts and keeps delivery IDs unique across publishers.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        receipts = ingest(
            batch_df, topic, f"{location}/rejects", f"{query_id}-{batch_id}"
        )
        outcomes.append(receipts.select(*_OUTCOME_SCHEMA.names), batch_id)

    return StreamJob(
        start_stream(requests, write_batch, location, follow), outcomes.read
    )


def start_archiving(
    messages: DataFrame, location: str, follow: bool = False
) -> StreamJob:
    """Archive raw messages, quarantining any that are not valid JSON.

    Documents are named by partition and offset (``consumer-2-37.json``), so names need no counter
    and are stable across restarts.
    """
    name_suffix = F.concat_ws("-", F.lit(""), *MESSAGE_POSITION)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return archiving.store_entries(
            batch_df, name_suffix, location, f"stream-{batch_id}"
        )

    query = start_stream(
        archiving.to_archive_entries(messages), write_batch, location, follow
    )
    return StreamJob(
        query, lambda: archiving.read_entries(messages.sparkSession, location)
    )


def start_watching(
    messages: DataFrame, location: str, follow: bool = False, rows: int = PREVIEW_ROWS
) -> StreamJob:
    """Print the record schema, then preview the raw records of each micro-batch.

    All records, including those not printed, are written to ``location`` for later inspection.
    """
    records = decode_messages(messages).select(*PIN_FIELDS)
    table = BatchTable(messages.sparkSession, location, records.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        was_written = table.append(batch_df, batch_id)
        print(f"Batch {batch_id}")
        table.read([batch_id]).show(rows)
        return was_written

    records.printSchema()
    return StreamJob(start_stream(records, write_batch, location, follow), table.read)


def start_cleaning(
    messages: DataFrame,
    location: str,
    follow: bool = False,
    rules: CleaningRules = STANDARD_RULES,
    write: BatchWriter | None = None,
) -> StreamJob:
    """Call ``write`` with each micro-batch of cleaned pins and its batch ID.

    The default writer appends to the table at ``location``. A custom writer must be idempotent, as
    the last batch may be replayed; ``location`` then holds only the checkpoint.
    """
    pins = clean(decode_messages(messages), rules).select(*PIN_FIELDS)
    table = BatchTable(messages.sparkSession, location, pins.schema)
    return StreamJob(
        start_stream(pins, write or table.append, location, follow), table.read
    )


def start_deduplicating(
    messages: DataFrame, location: str, follow: bool = False
) -> StreamJob:
    """Deduplicate cleaned records, appending the first occurrence of each.

    The state store holds fingerprints rather than full records. Streaming deduplication has no
    map-side step, so a salted stage runs first to keep a hot key from overloading one task.
    """
    salt = F.pmod(F.xxhash64(*MESSAGE_POSITION), _DEDUPLICATION_SALTS)
    deduplicated_df = (
        clean(decode_messages(messages))
        .select(
            *PIN_FIELDS, fingerprint(PIN_FIELDS).alias("content"), salt.alias("salt")
        )
        .dropDuplicates(["content", "salt"])
        .dropDuplicates(["content"])
    )
    return start_appending(deduplicated_df.select(*PIN_FIELDS), location, follow)
