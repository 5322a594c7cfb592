"""Schema inference for archived JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from corkboard.functions.json_text import parse_records, decode_utf8
from corkboard.functions.json_values import escape_numbers, unescape_number
from corkboard.operators.decoding import allow_duplicate_keys, with_records

# Value types are inferred from variants, which have a maximum nesting depth.
_DESCRIBED_DEPTH = 1_010

# Maps the type prefix returned by ``schema_of_variant`` to the reported type name.
_KINDS = {
    "STRING": "string",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "struct",
}
_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}


def describe_fields(objects: DataFrame) -> DataFrame:
    """Return one row per top-level key in any record, to reveal unknown and mistyped fields.

    ``kinds`` lists the types of the key's non-null values and ``inferred_type`` is their narrowest
    common type. ``records`` counts the records containing the key, and ``first_seen`` is their
    earliest modification time.
    """
    observed_types = F.col("kinds")
    inferred_type = (
        F.when(observed_types.isin(*_KINDS.values()), observed_types)
        .when(observed_types == "bigint,double", "double")
        .otherwise("string")
    )
    return (
        _explode_fields(objects)
        .groupBy("field_name", _json_type(F.col("value")).alias("kind"))
        .agg(F.count("*").alias("records"), F.min("modified_at").alias("first_seen"))
        .groupBy("field_name")
        .agg(
            F.array_join(F.sort_array(F.collect_list("kind")), ",").alias("kinds"),
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(
            "field_name",
            inferred_type.alias("inferred_type"),
            observed_types,
            "records",
            "first_seen",
        )
    )


def infer_schema(objects: DataFrame, keys: Sequence[str]) -> StructType:
    """Infer a schema for the ``keys`` present in ``objects``, with fields sorted by name.

    Arrays and objects are read as JSON strings.
    """
    field_rows = sorted(
        describe_fields(objects).filter(F.col("field_name").isin(*keys)).collect()
    )
    return StructType(
        [
            StructField(r.field_name, _TYPES.get(r.inferred_type, StringType()))
            for r in field_rows
        ]
    )


def read_with_inferred_types(objects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record, with ``keys`` as columns of inferred types and the rest in a map.

    The ``other_fields`` map stores values as strings. It supports any number of keys, including
    those that differ from a column name only by case.
    """
    types = {field.name: field.dataType for field in infer_schema(objects, keys)}
    schema = StructType(
        [StructField(key, types.get(key, StringType())) for key in sorted(keys)]
    )
    body = escape_numbers(decode_utf8(F.col("body")))
    string_maps = parse_records(body, MapType(StringType(), StringType()))
    other_entries = F.filter(
        _deduplicated_entries(F.col("texts")), lambda entry: ~entry["key"].isin(*keys)
    )
    other_fields = F.transform_values(
        F.map_from_entries(other_entries), lambda _, text: unescape_number(text)
    )
    return (
        with_records(objects, "body", schema)
        .select(F.inline(F.arrays_zip("records", string_maps.alias("texts"))))
        .select(
            "records.*", F.coalesce(other_fields, F.create_map()).alias("other_fields")
        )
    )


def _explode_fields(objects: DataFrame) -> DataFrame:
    """Explode objects into one row per record and top-level key."""
    allow_duplicate_keys(objects.sparkSession)
    record_type = MapType(StringType(), VariantType())
    records = parse_records(decode_utf8(F.col("body")), record_type, _DESCRIBED_DEPTH)
    return objects.select("modified_at", F.explode(records).alias("record")).select(
        "modified_at",
        F.inline(_deduplicated_entries(F.col("record"))).alias("field_name", "value"),
    )


def _deduplicated_entries(record: Column) -> Column:
    """Return the last entry for each key, since parsed maps retain duplicate keys."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)
    last_entries = F.filter(
        entries,
        lambda e, i: i == F.size(keys) - F.array_position(F.reverse(keys), e["key"]),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, last_entries).otherwise(entries)


def _json_type(value: Column) -> Column:
    type_name = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.create_map(*(F.lit(text) for pair in _KINDS.items() for text in pair))[
        type_name
    ]
