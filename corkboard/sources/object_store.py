"""Distributed listing and fetching of objects in a directory or bucket.

Spark's file readers keep the listing on the driver, and skip empty files and names that start with
``_`` or ``.``. These functions use PyArrow instead, so a location must be a path on shared
storage or a URI supported by PyArrow.
"""

import os
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.workspace import materialize

# Maps Hadoop S3A config keys to PyArrow S3FileSystem arguments.
_S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.assumed.role.arn": "role_arn",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}
_REQUESTS_PER_TASK = 16
_ENTRIES_PER_BATCH = 10_000


def open_store(
    location: str, settings: Mapping[str, str] | None = None
) -> tuple[fs.FileSystem, str]:
    """Return a serializable file system for ``location`` and the root path within it.

    S3 access uses the session's ``fs.s3a`` configuration, overridden by ``settings``.
    """
    location = str(location)
    if not (s3_match := re.fullmatch(r"s3[an]?://(.*)", location)):
        store, root = fs.FileSystem.from_uri(
            location if ":/" in location else Path(location)
        )
        return store, root.rstrip("/")
    hadoop_conf = SparkSession.active()._jsparkSession.sessionState().newHadoopConf()
    s3_kwargs = {
        arg_name: value
        for conf_key, arg_name in _S3_SETTINGS.items()
        if (value := (settings or {}).get(conf_key) or hadoop_conf.get(conf_key))
    }
    return fs.S3FileSystem(**s3_kwargs), s3_match[1].rstrip("/")


def list_objects(
    spark: SparkSession, location: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Return a materialized (object_key, modified_at) listing of all objects under ``location``.

    Executors list the directories breadth-first.
    """
    store, root = open_store(location, settings)

    def iter_entries(folder: str) -> Iterator[fs.FileInfo]:
        if isinstance(store, fs.LocalFileSystem):
            # Iterate lazily; PyArrow would load the entire directory listing at once.
            with os.scandir(folder) as entries:
                yield from (store.get_file_info(entry.path) for entry in entries)
        else:
            yield from store.get_file_info(fs.FileSelector(folder))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = (folder for batch in batches for folder in batch["path"].to_pylist())
        all_entries = (entry for folder in folders for entry in iter_entries(folder))
        existing_entries = (
            entry for entry in all_entries if entry.type != fs.FileType.NotFound
        )
        for entries in batched(existing_entries, _ENTRIES_PER_BATCH):
            mtimes_us = [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries]
            yield pa.record_batch(
                {
                    "path": [entry.path for entry in entries],
                    "modified_at": pa.array(mtimes_us, pa.timestamp("us")),
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in entries
                    ],
                }
            )

    schema = "path string, modified_at timestamp_ntz, is_folder boolean"
    folders, levels = spark.range(1).select(F.lit(root).alias("path")), []
    while not folders.isEmpty():
        levels.append(
            materialize(
                repartition_for_io(folders, "path").mapInArrow(list_folders, schema)
            )
        )
        folders = levels[-1].filter("is_folder").select("path")
    key = F.substr("path", F.lit(len(root) + 2)).alias("object_key")
    return (
        reduce(DataFrame.unionByName, levels)
        .filter("NOT is_folder")
        .select(key, "modified_at")
    )


def object_bytes(
    key: Column, location: str, settings: Mapping[str, str] | None = None
) -> Column:
    """Fetch the bytes of the object at ``key``. Spark applies filters on other columns first."""
    store, root = open_store(location, settings)

    def read_object(object_key: str) -> bytes:
        with store.open_input_stream(
            f"{root}/{object_key}", compression=None
        ) as stream:
            return stream.read()

    def fetch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for keys in batches:
                yield pa.array(
                    list(pool.map(read_object, keys.to_pylist())), pa.binary()
                )

    return F.arrow_udf(fetch, "binary")(key)


def repartition_for_io(df: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` across all cores, since each row is small but triggers slow I/O."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
