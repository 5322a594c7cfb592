"""Batch and streaming readers for tables stored as a file or a directory of files."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corkboard.sources.folders import COMMIT_MARKER_DIR, Folder
from corkboard.sources.object_store import open_store, repartition_for_io
from corkboard.sources.outputs import BatchTable

# By default a file stream silently skips files that are a week older than the newest one.
_NO_AGE_LIMIT = "36500d"
# Split a large backlog into micro-batches so that a failure does not lose all progress.
_BYTES_PER_MICRO_BATCH = 256 << 30


@dataclass(frozen=True)
class FileSource:
    """Reader for immutable files under ``location``, including subdirectories.

    For output tables that use commit markers, only committed files are read.

    ``options`` are passed to Spark's reader, e.g. storage settings such as ``fs.s3a.endpoint``, or
    ``maxBytesPerTrigger`` to change the micro-batch size.
    """

    location: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        table = BatchTable(spark, self.location, self.schema, self.options)
        return table.read() if table.folder.has_markers() else self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.option("maxFileAge", _NO_AGE_LIMIT)
        if "maxfilespertrigger" not in map(str.lower, self.options):
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH)
        if Folder(spark, self.location, self.options).has_markers():
            markers = reader.options(**self.options).text(
                f"{self.location}/{COMMIT_MARKER_DIR}"
            )
            return self._follow(markers)
        return self._load(reader)

    def _follow(self, markers: DataFrame) -> DataFrame:
        """Read files via their commit markers; a plain file stream would read uncommitted files."""
        store, root = open_store(self.location, self.options)
        schema = to_arrow_schema(self.schema)

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for subdir in (
                subdir for batch in batches for subdir in batch["value"].to_pylist()
            ):
                files = pyarrow.dataset.dataset(
                    f"{root}/{subdir}", schema, filesystem=store
                ).files
                yield pa.record_batch({"file": pa.array(files, pa.string())})

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file in (
                file for batch in batches for file in batch["file"].to_pylist()
            ):
                dataset = pyarrow.dataset.dataset(file, schema, filesystem=store)
                yield from dataset.to_batches(batch_size=10_000, use_threads=False)

        files = repartition_for_io(
            markers.mapInArrow(list_files, "file string"), "file"
        )
        return files.mapInArrow(read_files, self.schema)

    def _load(self, reader) -> DataFrame:
        return (
            reader.format(self.file_format)
            .schema(self.schema)
            .option("recursiveFileLookup", True)
            .options(**self.options)
            .load(str(self.location))
        )
