"""Pure-Python reference implementation of the record rules, used to verify the Spark jobs."""

import json
import re
from decimal import Decimal

from corkboard.schema import PIN_FIELDS

NOT_JSON = object()
INTEGER_BITS = {"index": 64, "downloaded": 32}
NO_TAGS = "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"
PLACEHOLDERS = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "tag_list": NO_TAGS,
    "image_src": "Image src error.",
}


def load(payload: str | bytes | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def int_or_none_on_overflow(number: int, bits: int) -> int | None:
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


def decode(payload: str | bytes | None) -> list[dict]:
    def cast_field(name: str, value):
        if name in INTEGER_BITS:
            return (
                int_or_none_on_overflow(value, INTEGER_BITS[name])
                if type(value) is int
                else None
            )
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    document = load(payload)
    items = [document] if isinstance(document, dict) else document
    if not isinstance(items, list) or not all(
        isinstance(item, dict | None) for item in items
    ):
        return []
    return [
        {name: cast_field(name, (item or {}).get(name)) for name in PIN_FIELDS}
        for item in items
    ]


def validate(body: str | None) -> tuple[str, list[tuple[str, str]], dict]:
    """Validate a request body and return its status, errors and parsed fields."""
    document = load(body)
    if not isinstance(document, dict):
        status = "malformed" if document is NOT_JSON else "not_object"
        return status, [("", status)], {}
    errors, fields = [], {}
    for name in sorted(PIN_FIELDS):
        value = document.get(name)
        if value is None:
            errors.append((name, "null" if name in document else "missing"))
        elif isinstance(value, list | dict):
            errors.append((name, "nested"))
        elif name not in INTEGER_BITS:
            fields[name] = (
                f"{Decimal(repr(value)):f}" if type(value) is float else str(value)
            )
        elif (number := _parse_integer(value, INTEGER_BITS[name])) is None:
            errors.append((name, "not_integer"))
        else:
            fields[name] = number
    return ("invalid" if errors else "accepted"), errors, fields


def _parse_integer(value, bits: int) -> int | None:
    if isinstance(value, str) and not re.fullmatch(r" *[+-]?[0-9]+ *", value):
        return None
    try:
        return int_or_none_on_overflow(int(value), bits)
    except OverflowError:
        return None


def parse_follower_count(text: str | None) -> int | None:
    if re.fullmatch(r"[0-9]+", text or ""):
        return int_or_none_on_overflow(int(text), 32)
    if re.fullmatch(r" *[+-]?[0-9]+ *[kM]", text or ""):
        return int_or_none_on_overflow(
            int(text[:-1]) * {"k": 10**3, "M": 10**6}[text[-1]], 32
        )
    return None


def clean(pin: dict) -> dict:
    location = pin["save_location"]
    return pin | {
        **{name: None for name, text in PLACEHOLDERS.items() if pin[name] == text},
        "follower_count": parse_follower_count(pin["follower_count"]),
        "downloaded": {0: False, 1: True}.get(pin["downloaded"]),
        "save_location": location and location.replace("Local save in ", ""),
    }


def parse_tags(tag_list: str | None) -> set[str]:
    if tag_list in (None, NO_TAGS):
        return set()
    return {tag.strip(" ").lower() for tag in tag_list.split(",")} - {""}


def tags_by_pin(rows: list[dict]) -> dict[str, set[str]]:
    pin_tags = {}
    for row in rows:
        if row["unique_id"] is not None:
            pin_tags.setdefault(row["unique_id"], set()).update(
                parse_tags(row["tag_list"])
            )
    return pin_tags
