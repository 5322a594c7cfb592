"""Archives of raw JSON documents, packed into Parquet files or stored as one file per document.

All readers return ``OBJECT_SCHEMA`` with one row per object, so no job depends on the layout.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.schema import OBJECT_SCHEMA
from corkboard.sources.files import FileSource
from corkboard.sources.object_store import (
    list_objects,
    object_bytes,
    open_store,
    repartition_for_io,
)
from corkboard.sources.outputs import BatchTable

# Archived messages are named consumer1.json, consumer2.json and so on.
DOCUMENT_PREFIX = "consumer"
DOCUMENT_SUFFIX = ".json"
DOCUMENT_PATTERN = f"{DOCUMENT_PREFIX}*{DOCUMENT_SUFFIX}"

_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
_INVENTORY_SCHEMA = OBJECT_SCHEMA[:2]


@dataclass(frozen=True)
class PackedArchive:
    """Archive with multiple documents per Parquet file, as written by the archiving jobs.

    To look up a document, filter on ``object_key``; the predicate is pushed down to the scan.
    """

    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._objects(
            FileSource(self.location, OBJECT_SCHEMA, self.options).read(spark)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._objects(
            FileSource(self.location, OBJECT_SCHEMA, self.options).stream(spark)
        )

    @staticmethod
    def _objects(df: DataFrame) -> DataFrame:
        # Messages rejected by an archiving job have a null key and are not archive objects.
        return df.filter(F.col("object_key").isNotNull())


@dataclass(frozen=True)
class LooseArchive:
    """Archive with one file per document in a directory or bucket.

    Keys are paths relative to ``location``. All objects are included regardless of name or size.
    Filters on the key are applied before objects are fetched.
    """

    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return _fetch_bodies(
            list_objects(spark, self.location, self.options),
            self.location,
            self.options,
        )

    def take_stock(self, spark: SparkSession, inventory: str) -> "ListedArchive":
        """Append missing keys to ``inventory`` so that streaming readers pick up new objects."""
        table = BatchTable(spark, inventory, _INVENTORY_SCHEMA, self.options)
        listing = list_objects(spark, self.location, self.options)
        table.append(listing.join(table.read(), "object_key", "left_anti"))
        return ListedArchive(self.location, inventory, self.options)


@dataclass(frozen=True)
class ListedArchive:
    """Archive with one file per document, discovered through an ``inventory`` instead of a listing.

    The inventory is a Parquet table of ``object_key`` and ``modified_at``. It can be exported by
    an object store or built with ``LooseArchive.take_stock``.
    """

    location: str
    inventory: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return _fetch_bodies(self._keys().read(spark), self.location, self.options)

    def stream(self, spark: SparkSession) -> DataFrame:
        return _fetch_bodies(self._keys().stream(spark), self.location, self.options)

    def _keys(self) -> FileSource:
        return FileSource(self.inventory, _INVENTORY_SCHEMA, self.options)


def _fetch_bodies(
    keys: DataFrame, location: str, options: Mapping[str, str]
) -> DataFrame:
    body = object_bytes(F.col("object_key"), location, options).cast("string")
    return repartition_for_io(keys, "object_key").withColumn("body", body)


Archive = PackedArchive | LooseArchive | ListedArchive


def key_matches(pattern: str) -> Column:
    """Test ``object_key`` against a case-sensitive glob, in which only ``**`` spans slashes."""
    tokens = re.split(r"(\*\*|\*|\?)", pattern)
    regex = "".join(_WILDCARDS.get(token) or re.escape(token) for token in tokens)
    key = F.col("object_key")
    # The prefix check is redundant, but unlike the regex it supports predicate pushdown.
    return key.startswith(tokens[0]) & key.rlike(rf"(?s)\A{regex}\z")


def document_key(label: Column) -> Column:
    """Build the object key for a document number or label."""
    return F.concat(
        F.lit(DOCUMENT_PREFIX), label.cast("string"), F.lit(DOCUMENT_SUFFIX)
    )


def document_number(key: Column) -> Column:
    """Extract the number from a numbered document's key, or return null for any other key."""
    pattern = rf"\A{DOCUMENT_PREFIX}([0-9]{{1,18}}){re.escape(DOCUMENT_SUFFIX)}\z"
    return F.nullif(F.regexp_extract(key, pattern, 1), F.lit("")).cast("bigint")


def write_loose_objects(
    objects: DataFrame, location: str, options: Mapping[str, str] | None = None
) -> int:
    """Write each object to a separate file in a new directory and return the file count.

    Intended for tools that fetch individual documents. Executors write the files directly, so
    ``location`` must be a path on shared storage or a URI supported by PyArrow.
    """
    store, root = open_store(location, options)
    if store.get_file_info(root).type != pyarrow.fs.FileType.NotFound:
        raise FileExistsError(location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["object_key"].to_pylist()
            if any(".." in key.split("/") for key in keys):
                raise ValueError("an object key leads out of the target folder")
            for folder in {f"{root}/{key}".rpartition("/")[0] for key in keys}:
                store.create_dir(folder)
            for key, body in zip(keys, batch["body"].to_pylist(), strict=True):
                with store.open_output_stream(
                    f"{root}/{key}", compression=None
                ) as stream:
                    stream.write(body)
            yield pa.record_batch({"files": [len(keys)]})

    contents = objects.select("object_key", F.col("body").cast("binary"))
    return (
        contents.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
