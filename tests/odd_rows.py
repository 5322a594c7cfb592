"""Edge-case inputs. All of them, including the corrupted payloads, are synthetic test data."""

import json
from datetime import datetime

from corkboard.schema import PIN_FIELDS
from tests.brute_force import PLACEHOLDERS
from tests.support import (
    make_archive_object,
    time_at,
    body,
    body_with,
    make_message,
    make_pin,
    make_request,
    make_source_row,
)

# Raw follower counts mapped to their expected values under the default cleaning rules.
COUNTS = {
    "0": 0,
    "123": 123,
    "007": 7,
    "0" * 30 + "7k": 7_000,
    "12k": 12_000,
    "3M": 3_000_000,
    "-5k": -5_000,
    "+5k": 5_000,
    " 5k": 5_000,
    "5 k": 5_000,
    "2147M": 2_147_000_000,
    "2147483647": 2_147_483_647,
} | dict.fromkeys(
    [
        *(
            "2147483648",
            "2148M",
            "9" * 18 + "M",
            "9" * 40,
            "5K",
            "5m",
            "2B",
            "-5",
            "+5",
            "12 ",
        ),
        *(
            "12\n",
            "12k\n",
            "\t5k",
            "n/a",
            "1.5k",
            "1,300",
            "k",
            "",
            "1_0k",
            "٤٢k",
            "９５",
            None,
        ),
    ]
)

TEXTS = [
    *(
        "",
        " ",
        "  padded  ",
        "null",
        "true",
        "[1]",
        '{"a":1}',
        "\\N",
        "#hash",
        "a,b",
        "tab\there",
    ),
    *(
        '"',
        '""',
        'say "hi", \\"there\\"',
        "\\",
        "ends with \\",
        "}]",
        "{[",
        '": "',
        "\\u0041",
    ),
    *(
        "two\nlines",
        "\n",
        "\n\n",
        "carriage\rreturn",
        "both\r\nends\r\n",
        "\r",
        "nul\x00byte",
    ),
    *(
        "café",
        "cafe\u0301",
        "\xa0",
        "\ufeffmark",
        "\u2028",
        "\uffff",
        "🌿✨",
        "İΣ",
        "庭" * 3,
    ),
    'long \\ "text" ' * 3_000,
]

MALFORMED = [
    *(
        None,
        "",
        " ",
        "ping",
        "{",
        body()[:-1],
        body()[:40],
        str(make_pin()),
        body()[:-1] + ",}",
    ),
    *(
        body() + " x",
        body() + body(),
        f"{body()},{body()}",
        body() + "}",
        body() + "}}",
    ),
    *(
        f"[{body()}]]",
        f"[{body()},]",
        f'{body()},"value":{body()}',
        "1,2",
        "1 2",
        "\ufeff{}",
    ),
    *(
        "{a: 1}",
        '{"a": 1} // note',
        '{"a": "\\x"}',
        '{"a": "\\u12"}',
        '{"a": "raw\ttab"}',
    ),
    *(
        body_with("index", text)
        for text in ("NaN", "-Infinity", "01", "+1", "1.", ".5", "tru")
    ),
    *(
        body_with("title", text)
        for text in ("NaN", '"\\q"', '"raw\nbreak"', "[1,]", "'a'")
    ),
]

WELL_FORMED = [
    *(
        "5",
        "null",
        '"ok"',
        '""',
        "true",
        "{}",
        "[]",
        "[null]",
        "[1]",
        '[""]',
        "[[]]",
        "[{}, 5]",
    ),
    f"[{body(unique_id='twin')}, null, {body(unique_id='twin', title='Later')}]",
    f" \r\n\t{body()} \n",
    json.dumps(make_pin(), indent=4),
    json.dumps(make_pin(title="Über 🌿"), ensure_ascii=False),
    json.dumps(dict(reversed(make_pin().items()))),
    body(board="saved", client={"app": "web", "sizes": [1, [], {}, [2.5, None]]}),
    body(without="title", Title="Wrong case"),
    body(without="title").replace("{", '{"\\u0074itle": "Escaped key", '),
    body(without="is_image_or_video", is_img_or_video="video"),
    body(without="is_image_or_video", is_img_or_video="video", tag_list=[" a", "b,c"]),
    body(is_image_or_video=None, is_img_or_video="video"),
    body(title=None, category=None, index="x"),
    body()[:-1] + ', "title": "Last wins", "index": 2, "unique_id": "repeated"}',
    body()[:-1] + ', "title": null}',
    body(index="x")[:-1] + ', "index": 3}',
    *(body(without=field) for field in ("unique_id", "downloaded")),
    *(body(tag_list=value) for value in ([], ["a", 1], ["a", None], [["a"]], '["a"]')),
    *(
        body(title=value)
        for value in (840, -4.5, 100.0, True, False, {"z": 1, "a": ["é"]})
    ),
    *(body(unique_id=value) for value in ("", 7, "PIN-1", "pin-1 ")),
    *(
        body(index=value)
        for value in ("7", " +7 ", "-0", "7\n", "", "1.5", "1e3", "٤", True, [1])
    ),
    *(
        body(index=value)
        for value in (1.9, -1.9, 2**63 - 1, -(2**63), 2**63, str(2**63), 10**40)
    ),
    *(
        body_with("index", text)
        for text in ("1e3", "1E-30", "1e30", "1e999", '{"a": 1, "a": 2}')
    ),
    body(index="0" * 50 + "9"),
    *(
        body(downloaded=value)
        for value in (0, 2, -1, 1.0, "0", False, 2**31, 2**31 - 0.5)
    ),
    *(body(follower_count=value) for value in (840, "1k", "1000", "1.5k")),
    *(body(description=text) for text in TEXTS),
    body(**PLACEHOLDERS),
]

NOT_UTF8 = [
    b"\xff\xfe",
    b'{"title": "\xe9"}',
    b'"\xed\xa0\x80"',
    body().encode("utf-16"),
]

# A wall-clock time in the DST gap of New York, the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def source_rows() -> list[dict]:
    rows = [
        make_source_row(unique_id=f"c{n}", follower_count=text)
        for n, text in enumerate(COUNTS)
    ]
    rows += [
        make_source_row(index=n, category=t, title=t, tag_list=t)
        for n, t in enumerate(TEXTS[:-3])
    ]
    rows += [
        make_source_row(index=None, description=text, save_location=text)
        for text in TEXTS
    ]
    for field, text in PLACEHOLDERS.items():
        variants = (text, f" {text}", text.upper(), f"{text}..", f"{text} .", text[:-1])
        rows += [make_source_row(**{field: variant}) for variant in variants]
    for text in (
        "Local save in /a/Local save in b",
        "Local Local save in save in x",
        "local save",
    ):
        rows.append(
            make_source_row(save_location=text, downloaded=0, image_src="http://a")
        )
    rows += [
        make_source_row(downloaded=flag, index=2**63 - 1) for flag in (2, -1, None)
    ]
    rows += [make_source_row(**dict.fromkeys(PIN_FIELDS))] * 2 + [make_source_row()] * 3
    return rows + [make_source_row(**{field: None}) for field in PIN_FIELDS]


def _timed_messages() -> list[tuple[str, datetime]]:
    minutes = (0, 30, 60, 90.001, 100, 200, 260, 230, 400, 400)
    bursts = [(body(unique_id="bursty"), time_at(minutes=minute)) for minute in minutes]
    title_updates = [
        (body(unique_id="edited", title=title), time_at(hours=1))
        for title in "AABBAAAC"
    ]
    boundary_cases = [
        (body(unique_id="timed"), time_at(seconds=second)) for second in (90, 600, 659)
    ]
    return [
        *bursts,
        *title_updates,
        *boundary_cases,
        (body(), DST_GAP_TIME),
        (body(), datetime(1969, 12, 31, 23)),
    ]


def tables() -> dict[str, list[dict]]:
    """Return edge-case rows for all four tables, with keys not used by the sample tables."""
    payloads = MALFORMED + WELL_FORMED
    requests = [(text, time_at(hours=n)) for n, text in enumerate(payloads)]
    seconds = (29.999999, 30, 60, 90, 90.000001, 539, 540, 630, 659.5)
    requests += [
        (body(unique_id="timed"), time_at(seconds=second)) for second in seconds
    ]
    messages = [
        (value, time_at(hours=n % 50)) for n, value in enumerate(payloads + NOT_UTF8)
    ]
    objects = [
        make_archive_object(f"consumer{9000 + n}.json", text)
        for n, text in enumerate(payloads[1:])
    ]
    edge_case_keys = (
        "consumer.json",
        "consumer\n.json",
        "consumer1.json\n",
        "consumerX/y.json",
        "_x",
    )
    objects += [
        make_archive_object(key, body(), time_at(hours=3, microseconds=7))
        for key in edge_case_keys
    ]
    objects += [make_archive_object(f"consumer{'9' * 19}.json", body(), DST_GAP_TIME)]
    return {
        "pin_source": source_rows(),
        "pin_requests": [
            make_request(10**12 + n, *item) for n, item in enumerate(requests)
        ],
        "pin_messages": [
            make_message(10**6 + n * n * 40, *item, partition=n % 4)
            for n, item in enumerate(messages + _timed_messages())
        ],
        "pin_archive": objects,
    }
