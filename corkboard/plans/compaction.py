"""Compaction of many small archive objects into a few large JSON Lines files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from corkboard.plans.curation import read_records
from corkboard.schema import OBJECT_SCHEMA, PIN_SCHEMA
from corkboard.workspace import materialize, scratch_scope

# About 300 MB of JSON.
RECORDS_PER_FILE = 500_000

_PACKED_SCHEMA = StructType(
    [
        OBJECT_SCHEMA["object_key"],
        StructField("element_no", IntegerType()),
        OBJECT_SCHEMA["modified_at"],
        *PIN_SCHEMA,
    ]
)
# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@scratch_scope()
def compact(
    objects: DataFrame,
    location: str,
    quarantine: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write all raw records and their lineage columns to a new directory as JSON Lines.

    Objects without records go to ``quarantine`` with their content. The source is not modified.
    """
    records = materialize(read_records(objects, quarantine))
    num_files = max(1, math.ceil(records.count() / records_per_file))
    # Coalescing avoids a shuffle. The records are already parsed and materialized, so it does not
    # reduce parsing parallelism.
    writer = records.coalesce(num_files).write.option(
        "maxRecordsPerFile", 2 * records_per_file
    )
    writer.options(**_JSON_OPTIONS).json(location)


def read_compacted(spark: SparkSession, location: str) -> DataFrame:
    """Read the records written by ``compact``."""
    return spark.read.schema(_PACKED_SCHEMA).json(location)
