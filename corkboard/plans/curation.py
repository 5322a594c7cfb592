"""Batch cleaning of the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corkboard.operators.cleaning import STANDARD_RULES, CleaningRules, clean, curate
from corkboard.operators.decoding import decode_documents, pin_schema
from corkboard.plans.schema_inference import infer_schema
from corkboard.schema import CURATED_FIELDS, OBJECT_SCHEMA, PIN_SCHEMA
from corkboard.sources.archive import DOCUMENT_PATTERN, key_matches
from corkboard.sources.outputs import BatchTable

LINEAGE_COLUMNS = ("object_key", "element_no")


def read_records(
    objects: DataFrame,
    quarantine: str,
    schema: StructType = PIN_SCHEMA,
    batch: int | None = None,
) -> DataFrame:
    """Decode ``objects`` into records, appending objects with none to the ``quarantine`` table.

    A syntax-only first pass finds those objects, which avoids materializing the records.
    """
    metadata_cols = ["object_key", "modified_at"]
    checked = decode_documents(
        objects, "body", metadata_cols, StructType(), keep_unreadable=True
    )
    quarantined = checked.filter(F.col("element_no").isNull()).select(
        *OBJECT_SCHEMA.names
    )
    BatchTable(objects.sparkSession, quarantine).append(quarantined, batch)
    records = decode_documents(objects, "body", metadata_cols, schema)
    return records.select(*LINEAGE_COLUMNS, "modified_at", *schema.names)


def curate_objects(
    objects: DataFrame,
    quarantine: str,
    pattern: str = DOCUMENT_PATTERN,
    infer: bool = False,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return curated pins from the objects whose key matches the glob ``pattern``.

    With ``infer``, an extra pass infers field types from the documents. For example, ``index``
    becomes a string if some documents quote it; the declared schema reads those values as null.
    """
    documents = objects.filter(key_matches(pattern))
    declared_schema = pin_schema(CURATED_FIELDS)
    if not infer:
        return curate(read_records(documents, quarantine, declared_schema), rules=rules)
    inferred_fields = {
        field.name: field for field in infer_schema(documents, CURATED_FIELDS)
    }
    schema = StructType(
        [inferred_fields.get(field.name, field) for field in declared_schema]
    )
    # The cleaners expect the declared types, so cast their inputs regardless of what was inferred.
    fields_to_clean = [
        field for field in declared_schema if field.name in rules.columns
    ]
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in fields_to_clean
    }
    return curate(
        read_records(documents, quarantine, schema).withColumns(casts), rules=rules
    )


def extract_follower_counts(objects: DataFrame, quarantine: str) -> DataFrame:
    """Return the parsed follower count of every record in ``objects``, regardless of object key."""
    records = read_records(objects, quarantine, pin_schema(["follower_count"]))
    return clean(records).select("follower_count")
