"""Test JSON decoding, validation, encoding and indentation against Python's json module."""

import json
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corkboard.functions.json_text import indent_json, is_json, to_ascii_json
from corkboard.operators.decoding import decode_documents, decode_messages, with_records
from corkboard.schema import MESSAGE_SCHEMA, PIN_FIELDS, REQUEST_SCHEMA
from tests import brute_force
from tests.odd_rows import MALFORMED, NOT_UTF8, TEXTS, WELL_FORMED
from tests.support import body, make_df, make_message, make_pin, make_request

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('{}[],: "\\\né'),
    lambda children: st.lists(children) | st.dictionaries(st.text(' ":{a'), children),
    max_leaves=12,
)


def make_corrupted_bodies(count: int) -> list[str]:
    """Generate JSON bodies with a few characters randomly inserted, deleted or replaced."""
    rng = random.Random(7)
    originals = [
        body(extra={"a": [1, "x"]}),
        f"[{body()}, null]",
        '{"index": 1}',
        "[{}]",
    ]
    bodies = []
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            fragment = rng.choice(["", *'{}[],:"\\ 1-\n', "null", '":"', "},{"])
            text = text[:position] + fragment + text[position + rng.randint(0, 1) :]
        bodies.append(text)
    return bodies


BODIES = MALFORMED + WELL_FORMED + make_corrupted_bodies(4_000)


def make_requests_df(spark, texts):
    return make_df(
        spark, (make_request(n, text) for n, text in enumerate(texts)), REQUEST_SCHEMA
    )


def evaluate_on_texts(spark, texts, column_fn) -> list:
    rows = (
        make_requests_df(spark, texts)
        .select("request_id", column_fn(F.col("body")))
        .collect()
    )
    return [value for _, value in sorted(rows)]


def test_is_json_accepts_only_strict_json(spark):
    for text, is_valid in zip(
        BODIES, evaluate_on_texts(spark, BODIES, is_json), strict=True
    ):
        assert is_valid == (brute_force.load(text) is not brute_force.NOT_JSON), text


def test_decoding_matches_reference(spark):
    payloads = BODIES + NOT_UTF8
    messages_df = make_df(
        spark, (make_message(*item) for item in enumerate(payloads)), MESSAGE_SCHEMA
    )
    for row in with_records(messages_df.repartition(4), "msg_value").collect():
        payload = payloads[row.msg_offset]
        assert [record.asDict() for record in row.records] == brute_force.decode(
            payload
        ), payload


def test_skipped_fields_are_still_checked_for_syntax(spark):
    messages_df = make_df(
        spark, (make_message(*item) for item in enumerate(BODIES)), MESSAGE_SCHEMA
    )
    decoded_df = decode_messages(messages_df, ["category"]).select(
        "msg_offset", "element_no", "category"
    )
    assert sorted(decoded_df.collect()) == [
        (offset, element_no, record["category"])
        for offset, text in enumerate(BODIES)
        for element_no, record in enumerate(brute_force.decode(text))
    ]


def test_encoding_is_ascii_and_lossless(spark):
    pins = [
        make_pin(index=n, title=text, category=None) for n, text in enumerate(TEXTS)
    ]
    rows = (
        make_df(spark, pins)
        .select("index", to_ascii_json(F.struct(*PIN_FIELDS)))
        .collect()
    )
    assert [json.loads(payload.decode("ascii")) for _, payload in sorted(rows)] == pins


@given(values=st.lists(JSON_VALUES, min_size=20, max_size=40))
def test_indent_json_matches_json_dumps(spark, values):
    formats = (
        {},
        {"separators": (",", ":")},
        {"indent": "\t", "separators": (" ,\r", "\n: ")},
    )
    texts = [json.dumps(value, **options) for value in values for options in formats]
    expected = [json.dumps(value, indent=4) for value in values for _ in formats]
    assert evaluate_on_texts(spark, texts, indent_json) == expected


def test_indent_json_preserves_values(spark):
    for text, indented in zip(
        WELL_FORMED, evaluate_on_texts(spark, WELL_FORMED, indent_json), strict=True
    ):
        lossless_options = {"object_pairs_hook": list, "parse_float": str}
        assert json.loads(indented, **lossless_options) == json.loads(
            text, **lossless_options
        )


def test_indents_and_decodes_large_documents(spark):
    value = [{"index": n, "sizes": [n]} for n in range(30_000)]
    assert evaluate_on_texts(spark, [json.dumps(value)], indent_json) == [
        json.dumps(value, indent=4)
    ]
    requests_df = make_requests_df(spark, [json.dumps(value)])
    records_df = decode_documents(requests_df, "body", [], keep_unreadable=True)
    assert records_df.filter("index = element_no AND body IS NULL").count() == len(
        value
    )
