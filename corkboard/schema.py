"""Schemas for pin records and the requests, messages and archive objects that contain them."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# The eleven fields of a raw pin, as posted and published.
PIN_SCHEMA = (
    StructType()
    .add("category", StringType())
    .add("index", LongType())
    .add("unique_id", StringType())
    .add("title", StringType())
    .add("description", StringType())
    .add("follower_count", StringType())
    .add("tag_list", StringType())
    .add("is_image_or_video", StringType())
    .add("image_src", StringType())
    .add("downloaded", IntegerType())
    .add("save_location", StringType())
)
PIN_FIELDS = tuple(PIN_SCHEMA.names)
INTEGER_FIELDS = ("index", "downloaded")

# The ten columns exposed to consumers of the curated table, in output order.
CURATED_FIELDS = (
    "index",
    "category",
    "title",
    "description",
    "tag_list",
    "follower_count",
    "downloaded",
    "is_image_or_video",
    "image_src",
    "save_location",
)

# Column order of the relational table, also used as the sort key for source rows.
SOURCE_ORDER = ("index", "unique_id", "category", *PIN_FIELDS[3:])

REQUEST_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("received_at", TimestampNTZType())
    .add("body", StringType())
)

MESSAGE_SCHEMA = (
    StructType()
    .add("msg_offset", LongType())
    .add("msg_partition", IntegerType())
    .add("topic", StringType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
    .add("msg_ts", TimestampNTZType())
    .add("msg_ts_type", IntegerType())
)
MESSAGE_POSITION = ("msg_partition", "msg_offset")

# Chronological sort key. Versions of a pin can share a timestamp, so the position breaks ties.
RECORD_ORDER = ("msg_ts", *MESSAGE_POSITION, "element_no")

OBJECT_SCHEMA = (
    StructType()
    .add("object_key", StringType())
    .add("modified_at", TimestampNTZType())
    .add("body", StringType())
)
