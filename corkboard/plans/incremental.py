"""Scheduled incremental batch jobs that process only new input.

Each job tracks processed files in a streaming checkpoint and stops once it has caught up.
Input files are expected to be immutable: new rows arrive in new files.
"""

from pyspark.sql import DataFrame, SparkSession

from corkboard.operators.cleaning import curate
from corkboard.operators.decoding import decode_objects, pin_schema
from corkboard.plans.archiving import archive_messages
from corkboard.plans.curation import LINEAGE_COLUMNS, read_records
from corkboard.schema import CURATED_FIELDS, MESSAGE_SCHEMA
from corkboard.sources.archive import (
    DOCUMENT_PATTERN,
    Archive,
    LooseArchive,
    PackedArchive,
    key_matches,
)
from corkboard.sources.files import FileSource
from corkboard.sources.outputs import BatchTable
from corkboard.sources.topic import FolderTopic
from corkboard.streaming.feed import start_ingest
from corkboard.streaming.runner import start_stream
from corkboard.workspace import materialize


def curate_new_objects(
    spark: SparkSession,
    archive: Archive,
    location: str,
    pattern: str = DOCUMENT_PATTERN,
) -> DataFrame:
    """Append the curated pins from new objects to ``location``/pins and return that table.

    Rows include lineage columns. Objects without records go to ``location``/unreadable.
    """
    if isinstance(archive, LooseArchive):
        archive = archive.take_stock(spark, f"{location}/inventory")
    objects = archive.stream(spark).filter(key_matches(pattern))
    schema = curate(decode_objects(objects), LINEAGE_COLUMNS).schema
    table = BatchTable(spark, f"{location}/pins", schema)

    def write_batch(new_objects: DataFrame, batch_id: int) -> None:
        if not isinstance(archive, PackedArchive):
            # Individual objects are slow to fetch, so materialize them to avoid a second read.
            new_objects = materialize(new_objects)
        quarantine = f"{location}/unreadable"
        records = read_records(
            new_objects, quarantine, pin_schema(CURATED_FIELDS), batch_id
        )
        table.append(curate(records, LINEAGE_COLUMNS), batch_id)

    start_stream(objects, write_batch, location).awaitTermination()
    return table.read()


def run_batch_route(
    spark: SparkSession, requests: FileSource, location: str
) -> DataFrame:
    """Ingest new requests, archive the topic, curate the archive, and return the curated table.

    Each stage writes to a subdirectory of ``location`` and tracks its own progress, so the pipeline
    can be rerun after an interruption at any point, or on a schedule, without creating duplicates.
    """
    topic = FolderTopic(f"{location}/topic")
    archive = PackedArchive(f"{location}/archive")
    start_ingest(
        requests.stream(spark), topic, f"{location}/ingest"
    ).query.awaitTermination()
    archive_messages(
        BatchTable(spark, topic.location, MESSAGE_SCHEMA).read(), archive.location
    )
    return curate_new_objects(spark, archive, f"{location}/curated")
