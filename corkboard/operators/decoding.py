"""Decode JSON documents into typed, uncleaned pin records.

An object yields one record, an array of objects or nulls yields one per element, and anything else
yields none. Keys are case-sensitive, unknown keys are dropped, and duplicate keys keep the last
value. A missing field is null. An integer field is null unless it holds an in-range JSON integer,
and a non-string in a string field is serialized as compact JSON, with numbers as decimal text.
Strings, numbers and nesting have no limits, except that Spark cannot serialize a value nested over
1,000 levels deep into a string field; such a document is treated as unreadable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from corkboard.functions.json_text import (
    bind,
    starts_with_object,
    parse_records,
    decode_utf8,
)
from corkboard.functions.json_values import (
    may_be_respelled,
    mask_nested_values,
    escape_numbers,
    unescape_number,
)
from corkboard.operators.costly_columns import with_computed_once
from corkboard.schema import MESSAGE_POSITION, PIN_FIELDS, PIN_SCHEMA

# The variant types, as reported by ``schema_of_variant``, that each column type accepts.
_ACCEPTED_VARIANT_TYPES = {
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let variants keep the last value of a duplicate key, as structs do, instead of failing.

    Spark exposes this only as a session setting, not as an option on the parsing functions.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def pin_schema(fields: Sequence[str]) -> StructType:
    """Return the pin schema pruned to ``fields``, so the parser skips all other fields."""
    return StructType([PIN_SCHEMA[name] for name in fields])


def parsing_schema(schema: StructType) -> StructType:
    """Replace non-string types with variants, so a type mismatch cannot affect other fields."""
    return StructType(
        [
            f if f.dataType == StringType() else StructField(f.name, VariantType())
            for f in schema
        ]
    )


def _parse_payload(df: DataFrame, payload_col: str, schema: StructType) -> Column:
    allow_duplicate_keys(df.sparkSession)
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    non_string_fields = [name for name in schema.names if name not in string_fields]
    text = mask_nested_values(decode_utf8(F.col(payload_col)), non_string_fields)
    records = parse_records(text, parsing_schema(schema))
    if not string_fields:
        return records

    def needs_reparse(record: Column) -> Column:
        return F.exists(
            F.array(*(record[name] for name in string_fields)), may_be_respelled
        )

    exact = parse_records(escape_numbers(text), parsing_schema(schema))
    return bind(
        records, lambda arr: F.when(F.exists(arr, needs_reparse), exact).otherwise(arr)
    )


def _cast_value(value: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return unescape_number(value)
    target_type = data_type.simpleString()
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    converted = F.when(
        variant_type.isin(*_ACCEPTED_VARIANT_TYPES[target_type]),
        F.try_variant_get(value, "$", target_type),
    )
    if target_type != "double":
        return converted
    text = value.try_cast("string")
    return converted.when(
        unescape_number(text) != text, unescape_number(text).try_cast(target_type)
    )


def _cast_fields(record: Column, schema: StructType) -> list[Column]:
    return [_cast_value(record[f.name], f.dataType).alias(f.name) for f in schema]


def with_records(
    df: DataFrame, payload_col: str, schema: StructType = PIN_SCHEMA
) -> DataFrame:
    """Add a ``records`` array parsed from ``payload_col``; empty if there are no records."""
    parsed = _parse_payload(df, payload_col, schema)
    typed = F.transform(parsed, lambda record: F.struct(*_cast_fields(record, schema)))
    return with_computed_once(df, "records", F.coalesce(typed, F.array()))


def extract_string_field(df: DataFrame, payload_col: str, key: str) -> Column:
    """Return the string at ``key``, or null if the payload is not a JSON object that has one."""

    def string_or_null(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))

    record = F.get(
        _parse_payload(df, payload_col, StructType().add(key, VariantType())), 0
    )
    return F.when(
        starts_with_object(F.col(payload_col)), bind(record[key], string_or_null)
    )


def decode_documents(
    df: DataFrame,
    payload_col: str,
    keep_cols: Sequence[str],
    schema: StructType = PIN_SCHEMA,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Return one row per record: ``keep_cols``, a zero-based ``element_no`` and its fields.

    With ``keep_unreadable``, a document without records yields one row with a null ``element_no``.
    Only those rows retain their payload.
    """
    records = _parse_payload(df, payload_col, schema)
    columns = [*keep_cols, "element_no", *_cast_fields(F.col("record"), schema)]
    if not keep_unreadable:
        elements = F.posexplode(records).alias("element_no", "record")
        return df.select(*keep_cols, elements).select(*columns)
    # Null out the payload before exploding to avoid copying it once per record.
    unreadable_payload = F.when(F.array_size("records") > 0, None).otherwise(
        F.col(payload_col)
    )
    return (
        with_computed_once(df, "records", records)
        .withColumn(payload_col, unreadable_payload)
        .select(
            *keep_cols,
            payload_col,
            F.posexplode_outer("records").alias("element_no", "record")
        )
        .select(*columns, payload_col)
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = PIN_FIELDS
) -> DataFrame:
    """Decode topic messages into records, each with its message's position and timestamp."""
    keep_cols = [*MESSAGE_POSITION, "msg_ts"]
    records = decode_documents(messages, "msg_value", keep_cols, pin_schema(fields))
    return records.select(*MESSAGE_POSITION, "element_no", "msg_ts", *fields)


def decode_postings(
    messages: DataFrame, fields: Sequence[str] = PIN_FIELDS
) -> DataFrame:
    """Like ``decode_messages``, but return only records with a non-null ``unique_id``."""
    selected_fields = list(dict.fromkeys([*fields, "unique_id"]))
    return decode_messages(messages, selected_fields).filter(
        F.col("unique_id").isNotNull()
    )


def decode_objects(objects: DataFrame, fields: Sequence[str] = PIN_FIELDS) -> DataFrame:
    """Decode archive objects into records, each with its object's key and modification time."""
    return decode_documents(
        objects, "body", ["object_key", "modified_at"], pin_schema(fields)
    )
