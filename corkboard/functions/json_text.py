"""Strict JSON parsing, ASCII encoding and pretty-printing, all inside the JVM."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

# Random key that should never collide with a document's own keys; see parse_json_strict.
_SENTINEL = uuid.uuid4().hex[:16]
_NO_LIMIT = 2**31 - 1
_STRICT_JSON_OPTIONS = {
    "maxStringLen": str(_NO_LIMIT),
    "maxNumLen": str(_NO_LIMIT),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_WHITESPACE = " \t\r\n"

STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# One pretty-printed line: an optional key; a bracket, empty container or scalar; an optional comma.
_LINE_PATTERN = (
    rf"\s*+(?:({STRING_PATTERN})\s*+(:)\s*+)?"
    rf"(?:([\[{{])\s*+([\]}}])?|({STRING_PATTERN}|[\]}}]|[^\s,\]}}]++))\s*+(,?)"
)
_BRACKET_NEWLINE_PATTERN = r"\n(?:(?<=[\[{]\n)|(?= [\]}]))"
_BLOCKS_PER_SEGMENT = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def starts_with_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(_WHITESPACE)).startswith("{")


def parse_json_strict(
    text: Column, value_type: DataType, max_depth: int = _NO_LIMIT
) -> Column:
    """Parse one JSON value into a single-element array, or null if malformed or of the wrong type.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed
    documents. The text is therefore wrapped as the first member of a two-member object, and
    accepted only if there is no parse error and the sentinel key directly follows it.

    Variants are built recursively. If ``value_type`` contains any, flatten their values first
    (``json_values.mask_nested_values``) or set ``max_depth``.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"value":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )
    schema = (
        StructType()
        .add(_SENTINEL, MapType(StringType(), value_type))
        .add("error", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed[_SENTINEL]) == F.lit(["value", _SENTINEL])
        return F.when(
            parsed["error"].isNull() & has_expected_keys,
            F.array(parsed[_SENTINEL]["value"]),
        )

    return bind(
        F.from_json(
            wrapped, schema, _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(max_depth)}
        ),
        unwrap,
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type. The result is never null."""

    def is_object(*parts: Column) -> Column:
        return parse_json_strict(F.concat(*parts), StructType()).isNotNull()

    # Only a single value is valid both as an object member and as the contents of an array.
    valid_in_object = is_object(F.lit('{"value":'), text, F.lit("}"))
    valid_in_array = is_object(F.lit('{"value":['), text, F.lit("]}"))
    return F.when(starts_with_object(text), is_object(text)).otherwise(
        valid_in_object & valid_in_array
    )


def parse_records(
    text: Column, record_type: StructType | MapType, max_depth: int = _NO_LIMIT
) -> Column:
    """Parse a JSON object or array of objects into an array with one record per object.

    Null elements become null records. Return null for any other document.
    """

    def parse(text: Column) -> Column:
        is_object = starts_with_object(text)
        json_array = F.when(
            is_object, F.concat(F.lit("["), text, F.lit("]"))
        ).otherwise(text)
        parsed = parse_json_strict(json_array, ArrayType(record_type), max_depth)[0]
        return bind(
            parsed, lambda records: F.when((F.size(records) == 1) | ~is_object, records)
        )

    return bind(text, parse)


def to_ascii_json(record: Column) -> Column:
    """Serialize a struct to JSON bytes, escaping non-ASCII characters and keeping null fields."""
    options = {"writeNonAsciiCharacterAsCodePoint": "true", "ignoreNullFields": "false"}
    return F.to_json(record, options).cast("binary")


def to_ascii_line(text: Column) -> Column:
    """Collapse well-formed JSON to a single line and escape all non-ASCII characters."""

    def escape_non_ascii(chunk: Column) -> Column:
        escaped = F.regexp_replace(F.hex(F.encode(chunk, "UTF-16BE")), "....", r"\\u$0")
        return F.when(F.ascii(chunk) < 0x80, chunk).otherwise(escaped)

    line = F.regexp_replace(text, r"[\r\n]\s*+", "")
    chunks = F.regexp_extract_all(line, F.lit(r"\p{ASCII}++|\P{ASCII}++"), 0)
    return F.array_join(F.transform(chunks, escape_non_ascii), "")


def indent_json(text: Column, width: int = 4) -> Column:
    """Pretty-print well-formed JSON with one member per line.

    Only whitespace changes, so numbers, escapes, key order and duplicate keys are preserved.
    """
    # Start every line with a newline, followed by a space unless the line has a key.
    lines = F.regexp_replace(text, _LINE_PATTERN, "\n$1$2 $3$4$5$6")

    def indent_blocks(blocks: Column) -> Column:
        # Each append copies the accumulated string, so build large documents in segments.
        def append_segment(acc: Column, start: Column) -> Column:
            return F.aggregate(
                F.slice(blocks, start, _BLOCKS_PER_SEGMENT),
                _build_accumulator(acc["depth"], F.lit("")),
                append_block,
                lambda segment: _build_accumulator(
                    segment["depth"], F.concat(acc["text"], segment["text"])
                ),
            )

        segment_starts = F.sequence(
            F.lit(1), F.size(blocks), F.lit(_BLOCKS_PER_SEGMENT)
        )
        return F.aggregate(
            segment_starts, _build_accumulator(F.lit(0), F.lit("")), append_segment
        )["text"]

    def append_block(acc: Column, block: Column) -> Column:
        """Indent and append a block of consecutive lines at the same nesting depth."""
        depth_decrement = F.left(block, F.lit(2)).isin(" }", " ]").cast("int")
        depth_increment = (block.endswith("{") | block.endswith("[")).cast("int")
        depth = acc["depth"] - depth_decrement
        unindented = F.replace(F.concat(F.lit("\n"), block), F.lit("\n "), F.lit("\n"))
        line_prefix = F.concat(F.lit("\n"), F.repeat(F.lit(" " * width), depth))
        indented = F.replace(unindented, F.lit("\n"), line_prefix)
        return _build_accumulator(
            depth + depth_increment, F.concat(acc["text"], indented)
        )

    return F.ltrim(
        bind(F.split(lines, _BRACKET_NEWLINE_PATTERN), indent_blocks), F.lit("\n")
    )


def _build_accumulator(depth: Column, text: Column) -> Column:
    return F.struct(depth.alias("depth"), text.alias("text"))
