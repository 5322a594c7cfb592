"""Read and write raw pins as CSV files with a header (RFC 4180 quoting).

An empty field is null and ``""`` is the empty string. Values are never trimmed and may span lines.
"""

import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.schema import PIN_FIELDS, PIN_SCHEMA
from corkboard.sources.files import FileSource
from corkboard.sources.object_store import open_store

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_HEADER_BYTES = 1024


def write_pins_csv(pins: DataFrame, location: str) -> None:
    """Write raw pins to a new directory, one file per task."""
    pins.select(*PIN_FIELDS).write.options(**_CSV_OPTIONS).csv(location)


def read_pins_csv(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read raw pins using ``PIN_SCHEMA``, failing if a file's header does not match it.

    Multiline CSV files are not splittable, so there is at most one task per file. Each file may
    use LF or CRLF line endings.
    """
    read_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        # Spark reads "" as null unless nullValue is a sentinel that never occurs in the data.
        "nullValue": uuid.uuid4().hex,
    }
    settings = {**_CSV_OPTIONS, **read_options, **(options or {})}
    pins = FileSource(location, PIN_SCHEMA, settings, "csv").read(spark)
    if settings["lineSep"] != "\n" or not (
        crlf_files := _find_crlf_files(pins, location, options)
    ):
        return pins
    # With lineSep set to CRLF, the parser would also normalize CRLF to LF inside values. Split on
    # LF instead, which leaves a trailing CR on the last column name and on its unquoted values.
    last_col = F.col(f"{PIN_FIELDS[-1]}\r")
    schema = PIN_SCHEMA[:-1].add(f"{PIN_FIELDS[-1]}\r", PIN_SCHEMA[-1].dataType)
    stripped_col = F.when(last_col != "\r", F.regexp_replace(last_col, r"\r\z", ""))
    is_crlf_file = F.col("_metadata.file_path").isin(crlf_files)
    crlf_pins = (
        FileSource(location, schema, settings, "csv").read(spark).filter(is_crlf_file)
    )
    return pins.filter(~is_crlf_file).union(
        crlf_pins.select(*PIN_FIELDS[:-1], stripped_col)
    )


def _find_crlf_files(
    pins: DataFrame, location: str, options: Mapping[str, str] | None
) -> list[str]:
    """Return input files whose header ends in CRLF. Executors read the first bytes of each file."""
    store, root = open_store(location, options)

    def has_crlf_header(uri: str) -> bool:
        parts = urlsplit(uri)
        path = unquote(
            parts.path if root.startswith("/") else parts.netloc + parts.path
        )
        with store.open_input_stream(path) as stream:
            return stream.read(_HEADER_BYTES).partition(b"\n")[0].endswith(b"\r")

    def filter_crlf_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [has_crlf_header(uri) for uri in batch["uri"].to_pylist()]
            )

    files = pins.sparkSession.createDataFrame(
        [(uri,) for uri in pins.inputFiles()], "uri string"
    )
    crlf_files = files.mapInArrow(filter_crlf_files, "uri string").collect()
    # Match _metadata.file_path, which uses a single slash for URIs without a host.
    return [uri.replace(":///", ":/") for (uri,) in crlf_files]
