"""Escaping and masking for values that Spark's JSON parser mishandles.

The parser converts numbers with a fraction or an exponent to doubles and reformats them as Java
does. It also builds variants recursively, so a deeply nested value can overflow the stack.
``escape_numbers`` and ``mask_nested_values`` rewrite such values before parsing, and
``unescape_number`` removes the markers afterwards. Malformed documents remain malformed.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from corkboard.functions.json_text import STRING_PATTERN, bind

# Random markers that should never collide with document content.
_NUMBER_MARKER = f"~{uuid.uuid4().hex[:16]}"
_OPEN = f"{_NUMBER_MARKER}<"
_CLOSE = f"{_NUMBER_MARKER}>"

_TOKEN_PATTERN = (
    rf'(?s)[-0-9][-+.0-9eE]*+(?:\s*+:)?|(?:{STRING_PATTERN}|[^"0-9-]++)++|".*'
)
_INEXACT_NUMBER_PATTERN = r"\A(?!-?[0-9]{1,19}\z)(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?\z"
_NESTED_VALUE_PATTERN = rf'\{{|\[(?:{STRING_PATTERN}|[^"\[\]{{]++)*+[\[{{]'
# Larger exponents are not expanded, since a few bytes of input could grow to gigabytes.
_MAX_EXPONENT = 9_999
# Documents up to this size cannot nest deeply enough to overflow the stack.
_SHALLOW_BYTES = 1_000


def may_be_respelled(parsed: Column) -> Column:
    """Check whether a parsed string may contain a number the parser reformatted as a double."""
    return parsed.rlike(r'\A(?:[\[{]|-?[0-9]++\.|"?-?Infinity)')


def escape_numbers(text: Column) -> Column:
    """Replace numbers that a long cannot hold with decimal strings wrapped in markers.

    This costs more than parsing, so use it only on documents flagged by ``may_be_respelled``.
    """

    def escape_token(token: Column) -> Column:
        escaped = F.concat(
            F.lit(f'"{_OPEN}'), _to_decimal_string(token), F.lit(f'{_CLOSE}"')
        )
        return F.when(token.rlike(_INEXACT_NUMBER_PATTERN), escaped).otherwise(token)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), escape_token),
        "",
    )


def mask_nested_values(text: Column, keys: Sequence[str]) -> Column:
    """Mask objects and arrays with nested values under ``keys`` so that they parse as ``{}``.

    The original value moves to a key outside the schema, which the parser skips without recursion.
    """
    if not keys:
        return text
    key_pattern = "|".join(map(_build_key_pattern, keys))
    masked = F.regexp_replace(
        text,
        rf'"(?:{key_pattern})"\s*+:\s*+(?={_NESTED_VALUE_PATTERN})',
        f'$0{{}},"{_NUMBER_MARKER}":',
    )
    return F.when(F.octet_length(text) > _SHALLOW_BYTES, masked).otherwise(text)


def unescape_number(parsed: Column) -> Column:
    """Strip escape and mask markers from a parsed string, leaving numbers in decimal notation."""
    marker_pattern = rf'"?{_OPEN}|{_CLOSE}"?|\{{\}},"{_NUMBER_MARKER}":'
    return F.when(
        parsed.contains(_NUMBER_MARKER), F.regexp_replace(parsed, marker_pattern, "")
    ).otherwise(parsed)


def _to_decimal_string(number: Column) -> Column:
    """Convert to plain decimal notation. Whole numbers below 1e16 keep ``.0``, as floats do."""
    sign, integer_part, fraction, exponent_text = (
        F.regexp_extract(number, _INEXACT_NUMBER_PATTERN, n) for n in range(1, 5)
    )
    exponent = F.when(exponent_text == "", 0).otherwise(exponent_text.try_cast("int"))

    def insert_decimal_point(position: Column) -> Column:
        zeros = F.repeat(F.lit("0"), F.abs(position) + 1)
        digits = F.concat(zeros, integer_part, fraction, zeros)
        padded_decimal = F.overlay(
            digits, F.lit("."), F.abs(position) + position + 2, 0
        )
        trimmed = F.regexp_replace(F.trim(padded_decimal, F.lit("0")), r"\A\.", "0.")
        return F.rtrim(
            F.regexp_replace(trimmed, r"\A([0-9]{1,16})\.\z", "$1.0"), F.lit(".")
        )

    expanded = F.concat(
        sign, bind(F.length(integer_part) + exponent, insert_decimal_point)
    )
    in_range = exponent.between(-_MAX_EXPONENT, _MAX_EXPONENT)
    return F.when(in_range, expanded).otherwise(number)


def _build_key_pattern(key: str) -> str:
    return "".join(rf"(?:\x{{{ord(c):x}}}|\\u(?i:{ord(c):04x}))" for c in key)
