"""Readers for a data directory with one Parquet table per pipeline stage.

``pin_source`` is a dump of the relational table, ``pin_requests`` is the log of request bodies,
``pin_messages`` is the topic and ``pin_archive`` is the packed archive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from corkboard.schema import PIN_FIELDS, PIN_SCHEMA, REQUEST_SCHEMA, SOURCE_ORDER
from corkboard.sources.archive import PackedArchive
from corkboard.sources.files import FileSource
from corkboard.sources.topic import FolderTopic

# INDEX is a reserved word in SQL, so the relational table uses a different column name.
SOURCE_INDEX = "pin_index"
SOURCE_SCHEMA = StructType(
    [
        StructField(SOURCE_INDEX, LongType()),
        *(PIN_SCHEMA[name] for name in SOURCE_ORDER[1:]),
    ]
)


def as_pins(source_df: DataFrame) -> DataFrame:
    """Rename and reorder the relational table's columns to match the pin schema."""
    return source_df.withColumnRenamed(SOURCE_INDEX, "index").select(*PIN_FIELDS)


def source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSource(f"{data_dir}/pin_source.parquet", SOURCE_SCHEMA).read(spark)


def source_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_pins(source_table(spark, data_dir))


def request_log(data_dir: str) -> FileSource:
    return FileSource(f"{data_dir}/pin_requests.parquet", REQUEST_SCHEMA)


def topic(data_dir: str) -> FolderTopic:
    return FolderTopic(f"{data_dir}/pin_messages.parquet")


def archive(data_dir: str) -> PackedArchive:
    return PackedArchive(f"{data_dir}/pin_archive.parquet")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_log(data_dir).read(spark)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic(data_dir).read(spark)


def read_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive(data_dir).read(spark)
